"""Compression of vectors to one byte for each of a few parts, with codebooks fitted over metric trees.

Vectors are cut into consecutive parts, and each part gets a codebook of 256 entries: the code of a part is the
number of its nearest entry. Entries move to the middle of what they own, for a few rounds.

Each block of vectors grows one metric tree for each part, once. The trees are anchors hierarchies, built from the
middle out: anchors far from each other take the points that are nearest to them, every anchor's points grow a
tree of their own, and the closest balls are joined pairwise up to the root. A ball caches the sum and number of
its points. In a round the tree is walked from the root with the list of entries that may still own a point
of the ball. The list is inherited and shrinks on the way; once one entry is left, it takes the cached sum, and
the points aren't looked at. Pruning never changes a result: only entries that are farther than another one from
every point of the ball are dropped.

Components are whole numbers, floor(1024 * x), so sums are exact however the rows are dealt. The trees are written
to the checkpoint folder; a round sends the sums of each task, a few numbers for each entry, and the driver holds
the codebooks only.

Defined results for odd input: vectors that are null or hold null or non-finite components take no part, nor do
those whose length isn't the most frequent one; rows that repeat a vec_id each get a code; components beyond
131,072 in size count as that; fewer vectors than entries make shorter codebooks; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm.tables import read_embeddings
from freguesia.operators.joins import join_dimension
from freguesia.session import checkpoint_root

SCALE, LIMIT = 1024, 1 << 27
#: Points of a ball that isn't divided further, and vectors of a tree.
LEAF, BLOCK = 24, 4096


@dataclass(frozen=True)
class CodeShape:
    parts: int = 4
    entries: int = 256
    rounds: int = 4


def _squares(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return ((points - to) ** 2).sum(-1)


def anchored(points: np.ndarray, anchors: int) -> list[np.ndarray]:
    """Divides points among anchors: each new anchor is the point farthest from its own, and takes what is nearer to it.

    A point that is no farther from its anchor than half the way to the new one needn't be measured.
    """
    pivots, owner = [0], np.zeros(len(points), np.int64)
    reach = np.sqrt(_squares(points, points[0]))
    while len(pivots) < anchors and reach[far := int(reach.argmax())] > 0:
        between = np.sqrt(_squares(points[pivots], points[far]))
        near = np.flatnonzero(reach > between[owner] / 2)
        way = np.sqrt(_squares(points[near], points[far]))
        nearer = way < reach[near]
        owner[near[nearer]], reach[near[nearer]] = len(pivots), way[nearer]
        pivots.append(far)
    return [at for k in range(len(pivots)) if len(at := np.flatnonzero(owner == k))]


@dataclass
class Ball:
    """A ball of points, given by their places, and the two balls that it consists of."""

    at: np.ndarray
    inner: tuple[Ball, Ball] | tuple[()] = ()


def _grown(points: np.ndarray, at: np.ndarray) -> Ball:
    """A tree over the points at ``at``, from the middle out."""
    groups = anchored(points[at], isqrt(len(at)) + 1) if len(at) > LEAF else []
    if len(groups) < 2:
        return Ball(at)
    balls = dict(enumerate(_grown(points, at[g]) for g in groups))
    centres = {k: points[b.at].mean(0) for k, b in balls.items()}
    radius = {k: np.sqrt(_squares(points[b.at], centres[k]).max()) for k, b in balls.items()}
    width = lambda i, j: np.sqrt(_squares(centres[i], centres[j])) + radius[i] + radius[j]
    gaps = np.full((len(balls), len(balls)), np.inf)
    for i, j in combinations(balls, 2):
        gaps[i, j] = width(i, j)
    while len(balls) > 1:
        i, j = divmod(int(gaps.argmin()), len(gaps))
        one, other = balls[i], balls.pop(j)
        balls[i] = Ball(np.concatenate([one.at, other.at]), (one, other))
        centres[i] = (centres[i] * len(one.at) + centres[j] * len(other.at)) / len(balls[i].at)
        radius[i] = np.sqrt(_squares(points[balls[i].at], centres[i]).max())
        gaps[j], gaps[:, j] = np.inf, np.inf
        for k in balls.keys() - {i}:
            gaps[min(i, k), max(i, k)] = width(i, k)
    return balls.popitem()[1]


class MetricTree:
    """Balls in the order of a walk from the root; each holds a run of the points."""

    def __init__(self, points: np.ndarray):
        root = _grown(points.astype(np.float64), np.arange(len(points)))
        self.order = root.at
        self.points = points[root.at].astype(np.int32)
        spans, second, todo = [], [], [(root, 0, -1)]
        while todo:
            ball, begin, parent = todo.pop()
            if parent >= 0:
                second[parent] = len(spans)
            if ball.inner:
                todo.append((ball.inner[1], begin + len(ball.inner[0].at), len(spans)))
                todo.append((ball.inner[0], begin, -1))
            spans.append((begin, begin + len(ball.at)))
            second.append(-1)
        self.spans, self.second = spans, second
        whole = self.points.astype(np.int64)
        self.sums = np.stack([whole[a:b].sum(0) for a, b in spans])
        self.centres = self.sums / np.array([[b - a] for a, b in spans])
        self.radius = np.array([np.sqrt(_squares(whole[a:b], c).max()) for (a, b), c in zip(spans, self.centres)])

    def owned(self, book: np.ndarray) -> Iterator[tuple[int, int, int | np.ndarray]]:
        """The nearest entries: (begin, end, entry) of points that share one, or an entry for each point."""
        rough = book.astype(np.float64)
        # Whole numbers of this size are exact as floats too, and much faster.
        exact = np.float64 if max(np.abs(book).max(), np.abs(self.points).max(initial=0)) < 1 << 20 else np.int64
        book, points = book.astype(exact), self.points.astype(exact)
        lengths = (book**2).sum(1)
        # Of equal entries only the first can own anything.
        todo = [(0, np.sort(np.unique(book, axis=0, return_index=True)[1]))]
        while todo:
            ball, entries = todo.pop()
            begin, end = self.spans[ball]
            if len(entries) > 1:
                away = _squares(rough[entries], self.centres[ball])
                best = int(away.argmin())
                apart = np.sqrt(_squares(rough[entries], rough[entries[best]]))
                entries = entries[away - away[best] <= 2 * self.radius[ball] * apart + 1e-9 * (1 + away)]
            if len(entries) == 1:
                yield begin, end, int(entries[0])
            elif self.second[ball] < 0:
                yield begin, end, entries[(lengths[entries] - 2 * (points[begin:end] @ book[entries].T)).argmin(1)]
            else:
                todo += [(self.second[ball], entries), (ball + 1, entries)]

    def totals(self, book: np.ndarray) -> np.ndarray:
        """For each entry the sum of its points, and their number."""
        out = np.zeros((len(book), book.shape[1] + 1), np.int64)
        sums = {span: total for span, total in zip(self.spans, self.sums)}
        for begin, end, entry in self.owned(book):
            if isinstance(entry, int):
                out[entry, :-1] += sums[begin, end]
                out[entry, -1] += end - begin
            else:
                np.add.at(out, entry, np.append(self.points[begin:end], np.ones((end - begin, 1), np.int64), axis=1))
        return out

    def codes(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and squared distance, in the points' first order."""
        found = np.empty(len(self.order), np.int64)
        for begin, end, entry in self.owned(book):
            found[self.order[begin:end]] = entry
        away = np.empty(len(self.order), np.int64)
        away[self.order] = _squares(self.points.astype(np.int64), book[found[self.order]])
        return found, away


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def _planted(length: int, parts: int):
    """One row for each block: its trees, and the columns to keep as lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                block = batch.slice(begin, BLOCK)
                whole = _whole(block["embedding"].flatten().to_numpy().reshape(len(block), length))
                trees = pickle.dumps([MetricTree(part) for part in np.array_split(whole, parts, axis=1)])
                kept = [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block[c]) for c in block.schema.names[:-1]]
                yield pa.record_batch([*kept, pa.array([trees], pa.binary())], [*block.schema.names[:-1], "trees"])

    return run


def _summed(books: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for trees in batch["trees"]:
                for total, tree, book in zip(totals, pickle.loads(trees.as_py()), books):
                    total += tree.totals(book)
        for part, total in enumerate(totals):
            entry, place = np.indices(total.shape).reshape(2, -1)
            used = np.repeat(total[:, -1] > 0, total.shape[1])
            columns = (np.full(used.sum(), part), entry[used], place[used], total.reshape(-1)[used])
            yield pa.record_batch([pa.array(c) for c in columns], ["part", "entry", "place", "total"])

    return run


def _coded(books: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                codes, away = zip(*(tree.codes(book) for tree, book in zip(pickle.loads(row["trees"][0].as_py()), books)))
                kept = [row[c].flatten() for c in row.schema.names[:-1]]
                codes = pa.array(list(np.stack(codes, axis=1)), pa.list_(pa.int64()))
                yield pa.record_batch([*kept, codes, pa.array(sum(away))], [*row.schema.names[:-1], "codes", "error"])

    return run


def compress(vectors: DataFrame, keep: tuple[str, ...] = ("vec_id",), shape: CodeShape = CodeShape()) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    ``vectors`` has columns vec_id and embedding. The result has the columns ``keep``, codes (an entry for each
    part) and error (squared distance to them).
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("embedding").isNotNull() & finite)
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = "".join(f"`{c}` {kinds[c]}, " for c in keep)
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not usual or not usual["length"]:
        return spark.createDataFrame([], schema + "codes array<long>, error long"), []
    rows = rows.where(F.size("embedding") == usual["length"])
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(shape.entries).select("embedding").collect()
    books = np.array_split(_whole(np.array([r[0] for r in first])), shape.parts, axis=1)
    lists = "".join(f"`{c}` array<{kinds[c]}>, " for c in keep)
    trees = rows.select(*keep, "embedding").mapInArrow(_planted(usual["length"], shape.parts), lists + "trees binary").checkpoint()
    for _ in range(shape.rounds):
        sums = trees.mapInArrow(_summed(books), "part long, entry long, place long, total long")
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for part, entry, place, total in sums.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
            totals[part][entry, place] = total
        books = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b) for t, b in zip(totals, books)]
    return trees.mapInArrow(_coded(books), schema + "codes array<long>, error long"), books


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding with its error, the error of all that share its label, and a digest of the codebooks."""
    coded, books = compress(read_embeddings(spark, folder), ("vec_id", "label"))
    coded = coded.checkpoint()
    labels = coded.groupBy(F.struct("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.reshape(-1).tolist()).encode()).hexdigest()
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    rows = join_dimension(coded.withColumn("same", F.struct("label")), labels, "same")
    return rows.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
