"""Approximate nearest neighbours with a permutation index.

A fixed set of pivots describes each vector by the order in which it sees them, nearest first. Vectors
that are close see the pivots in nearly the same order. Each vector is posted in the inverted files of
its nearest pivots; a query reads the files of its own nearest pivots, ranks what it finds by the
footrule distance of the orders (the sum of the pivots' shifts in rank), and measures the better part
exactly.

The pivots are a sample of ``pivots`` vectors, the one thing that is sampled: every row is posted. A file
with many vectors or queries is cut into blocks, each pair of which is one task's work, so a third of
all rows around one pivot is no hot spot. Each block hands on its best for each query.

A query far from all others may find too few vectors in its files. It then reads all of them and measures
everything, so each query gets as many neighbours as there are.

Defined results for odd input: vectors that are null, zero, of another length than most, or hold null
or non-finite components take no part; repeated ids are one vector each; ties go to the smaller id; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.llm.tables import read_embeddings
from freguesia.session import checkpoint_root


@dataclass(frozen=True)
class IndexShape:
    """``posted`` files take each vector, a query reads ``probed``.

    Of the vectors found in a file, the share ``measured`` with the least footrule distance is measured
    exactly, but ``measured_least`` at least. ``block`` is the most vectors, or queries, of one task.
    """

    pivots: int = 64
    posted: int = 4
    probed: int = 24
    measured: float = 0.5
    measured_least: int = 256
    block: int = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: F.coalesce(x != 0, F.lit(False)))


def _vectors(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, dim)


def _placed(pivots: np.ndarray, shape: IndexShape):
    """Per vector the ranks of all pivots, and the files to post it in and to read for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-(_vectors(batch.column(1), pivots.shape[1]) @ pivots.T), axis=1, kind="stable")
                ranks = np.empty(order.shape, np.int16)
                np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None], 1)
                lists = [pa.array(list(order[:, :k].astype(np.int32)), pa.list_(pa.int32())) for k in (shape.posted, shape.probed)]
                yield pa.record_batch([*batch.columns, pa.array([r.tobytes() for r in ranks], pa.binary()), *lists], ["id", "vector", "is_query", "ranks", "posts", "probes"])

    return run


def best_of_file(ids, vectors, ranks, query_ids, query_vectors, query_ranks, k: int, shape: IndexShape) -> list[tuple]:
    """(query, id, score) of the k best of one file for each query, by rank order first and then exactly."""
    found = []
    most = max(shape.measured_least, ceil(shape.measured * len(ids)))
    for q, vector, order in zip(query_ids.tolist(), query_vectors, query_ranks):
        near = ids != q
        if len(ids) > most:
            shift = np.abs(ranks - order).sum(1, dtype=np.int32)
            near &= shift <= np.partition(shift, most - 1)[most - 1]
        at = np.flatnonzero(near)
        score = vectors[at] @ vector
        if len(at) > k:
            # Rounding differs between ways to sum, so what is close to the k-th is measured again in one way.
            least = np.partition(score, len(at) - k)[len(at) - k]
            at = at[score >= least - 1e-9 * (1 + abs(least))]
        score = (vectors[at] * vector).sum(1)
        best = np.lexsort((ids[at], -score))[:k]
        found += zip([q] * len(best), ids[at][best].tolist(), score[best].tolist())
    return found


def _searched(dim: int, k: int, shape: IndexShape):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        query = table["is_query"].to_numpy()
        ids, vectors = table["id"].to_numpy(), _vectors(table["vector"].combine_chunks(), dim)
        ranks = np.frombuffer(b"".join(table["ranks"].to_pylist()), np.int16).reshape(len(ids), -1)
        rows = best_of_file(ids[~query], vectors[~query], ranks[~query], ids[query], vectors[query], ranks[query], k, shape)
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def _found(placed: DataFrame, files: Column, k: int, dim: int, shape: IndexShape) -> DataFrame:
    """The best vectors of ``files`` for each query of ``placed``: query_id, vec_id, score."""
    posts = placed.select("id", "vector", "ranks", F.lit(False).alias("is_query"), F.explode("posts").alias("file"))
    probes = placed.where("is_query").select("id", "vector", "ranks", "is_query", F.explode(files).alias("file"))
    both = posts.union(probes)
    # At most two rows per pivot: how many blocks of vectors and of queries each file has.
    sizes = both.groupBy("file").agg(*[ceil_blocks(F.col("is_query") == side, shape.block).alias(c) for c, side in (("cuts", False), ("query_cuts", True))])
    cut = both.join(F.broadcast(sizes), "file")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n).cast("int") - 1)
    cut = cut.withColumn("part", F.explode(F.when(F.col("is_query"), every("cuts")).otherwise(F.array(own("cuts")))))
    cut = cut.withColumn("query_part", F.explode(F.when(F.col("is_query"), F.array(own("query_cuts"))).otherwise(every("query_cuts"))))
    found = cut.groupBy("file", "part", "query_part").applyInArrow(_searched(dim, k, shape), "query_id long, vec_id long, score double")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, shape: IndexShape = IndexShape()) -> DataFrame:
    """The k nearest rows found for each query by inner product: query_id, rank, vec_id, score.

    ``vectors`` has columns vec_id and embedding; ``is_query`` tells which rows are queries too.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("is_query"))
    usual = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if not usual:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim = usual["dim"]
    rows = rows.where(F.size("vector") == dim)
    pivots = np.array([r[0] for r in rows.orderBy(F.xxhash64("id"), "id").limit(shape.pivots).select("vector").collect()], np.float64)
    kind = dict(rows.dtypes)["vector"]
    schema = f"id long, vector {kind}, is_query boolean, ranks binary, posts array<int>, probes array<int>"
    placed = rows.mapInArrow(_placed(pivots, shape), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = lambda pairs: pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
    found = best(_found(placed, F.col("probes"), k, dim, shape)).checkpoint()
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.lit(True).alias("enough"))
    short = placed.join(enough, "id", "left").withColumn("is_query", F.col("is_query") & F.col("enough").isNull())
    if short.where("is_query").isEmpty():
        return found
    every_file = F.sequence(F.lit(0), F.lit(len(pivots) - 1))
    rest = best(_found(short, every_file, k, dim, replace(shape, measured=1.0)))
    return found.join(enough, F.col("query_id") == F.col("id"), "left_semi").unionByName(rest)


def ceil_blocks(rows: Column, block: int) -> Column:
    """Blocks that the rows of a group need, one at least."""
    return F.greatest(F.ceil(F.count_if(rows) / block), F.lit(1))


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest(read_embeddings(spark, folder), F.col("vec_id") % 20 == 0)
