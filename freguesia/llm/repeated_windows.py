"""Removal of word windows that an earlier document already holds.

Every run of 13 words gets a Rabin-Karp hash. Windows meet by hash, where the smallest doc_id that holds one
is found; in all other documents the window is repeated. Repeated windows that touch merge into maximal
intervals of words, which are removed.

There are as many windows as words, so they travel packed. Each task first settles the windows that repeat
within what it has read: only the smallest document's are sent on, so a passage in a third of all documents is
sent once for every few hundred thousand words. The groups are ranges of the hash and thus equally full. What they
find returns to the texts packed as well, in one piece for each group of documents.

A hash has 56 bits beside those that choose the group, at least 61 from 32 groups on; equal hashes count as
equal windows.

Defined results for odd input: null and empty texts have no words; rows that repeat a doc_id count as one
document and share what is removed; a row without a doc_id keeps its words and repeats nothing; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm.tables import limit_batches, read_documents
from freguesia.llm.word_arrays import WordBlock, window_hashes, word_blocks

WIDTH = 13
#: Windows that a task gathers before it sends them, and bytes of text for each group.
WINDOWS_AT_ONCE, GROUP_TEXT = 1_000_000, 16_000_000
HASH_BYTES = 7


def planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: small numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal intervals of spans of equal length that are in order of document and start."""
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(new)
    return docs[first], starts[first], ends[np.append(first[1:], len(docs)) - 1] if len(first) else ends


def repeated(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, whether a smaller document holds it too."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(order)])
    sizes = np.diff(np.append(first, len(order)))
    later = np.zeros(len(order), bool)
    # Most windows are the only ones of their kind.
    shared = np.repeat(sizes > 1, sizes)
    if shared.any():
        at, counts = order[shared], sizes[sizes > 1]
        least = np.minimum.reduceat(docs[at], np.cumsum(counts) - counts)
        later[at] = docs[at] > np.repeat(least, counts)
    return later


def _packed(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> dict[str, bytes]:
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[: len(docs)])
    return {
        "hashes": hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes(),
        "steps": planes(np.diff(starts, prepend=np.uint32(0))),
        "docs": planes(docs[first]),
        "counts": planes(np.diff(np.append(first, len(docs))).astype(np.uint32)),
    }


def _unpacked(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = from_planes(row["counts"], np.uint32)
    hashes = np.zeros((int(counts.sum()), 8), np.uint8)
    hashes[:, :HASH_BYTES] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, HASH_BYTES)
    starts = np.cumsum(from_planes(row["steps"], np.uint32), dtype=np.uint32)
    return hashes.view(np.uint64).reshape(-1), np.repeat(from_planes(row["docs"], np.int64), counts), starts


POSTED = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in ("hashes", "steps", "docs", "counts", "gone"))])


def _sent(parts: list[tuple], buckets: int, width: int) -> pa.RecordBatch:
    """A row for each group: its windows, and a share of the intervals that are settled already."""
    hashes, docs, starts = (np.concatenate(c) for c in zip(*parts))
    later = repeated(hashes, docs)
    gone = np.stack(merged(docs[later], starts[later].astype(np.int64), starts[later].astype(np.int64) + width), axis=1)
    hashes, docs, starts = hashes[~later], docs[~later], starts[~later]
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
    share = -(-len(gone) // buckets)
    rows = []
    for b in range(buckets):
        at, settled = order[cut[b] : cut[b + 1]], gone[b * share : (b + 1) * share]
        if len(at) or len(settled):
            rows.append({"bucket": b, **_packed(hashes[at], docs[at], starts[at]), "gone": planes(settled.reshape(-1))})
    return pa.RecordBatch.from_pylist(rows, POSTED)


def _posted(buckets: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in word_blocks(batch.column(1)):
                text = block.text_of_word()
                hashes = window_hashes(block.hashes(), width)
                at = np.flatnonzero(np.arange(len(hashes)) + width <= block.first[1:][text[: len(hashes)]])
                parts.append((hashes[at], ids[block.begin + text[at]], (at - block.first[text[at]]).astype(np.uint32)))
                n += len(at)
                if n >= WINDOWS_AT_ONCE:
                    yield _sent(parts, buckets, width)
                    parts, n = [], 0
        if n:
            yield _sent(parts, buckets, width)

    return run


def _settled(groups: int, width: int):
    """A row for each group of documents: the intervals that repeat a smaller one."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes, docs, starts = (np.concatenate(c) for c in zip(*map(_unpacked, rows)))
        later = repeated(hashes, docs)
        spans = np.stack([docs[later], starts[later].astype(np.int64), starts[later] + np.int64(width)])
        spans = np.concatenate([spans, *(from_planes(r["gone"], np.int64).reshape(-1, 3).T for r in rows)], axis=1)
        spans = spans[:, np.argsort(spans[0], kind="stable")]
        first = np.flatnonzero(np.append(True, spans[0, 1:] != spans[0, :-1])[: spans.shape[1]])
        group = np.fromiter((zlib.crc32(b"%d" % d) % groups for d in spans[0, first].tolist()), np.int64, len(first))
        group = np.repeat(group, np.diff(np.append(first, spans.shape[1])))
        order = np.argsort(group, kind="stable")
        spans, group = spans[:, order], group[order]
        cut = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)]).tolist()
        packed = [planes(np.ascontiguousarray(spans[:, i:j]).reshape(-1)) for i, j in zip(cut, [*cut[1:], len(group)])]
        return pa.table([pa.array(group[cut]), pa.array(packed, pa.binary())], ["part", "spans"])

    return run


def _left(block: WordBlock, ids: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    """What is left of the block's texts without ``spans`` (document, start, end), which are in order of document."""
    docs = ids[block.begin : block.end]
    begin, end = np.searchsorted(spans[0], docs), np.searchsorted(spans[0], docs, side="right")
    sizes = end - begin
    at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    # Spans open and close; a word is removed while one is open. Rows that share an id may be shorter than its spans.
    first, most = np.repeat(block.first[:-1], sizes), np.repeat(block.first[1:], sizes)
    change = np.zeros(len(block.starts) + 1, np.int64)
    np.add.at(change, np.minimum(first + spans[1, at], most), 1)
    np.add.at(change, np.minimum(first + spans[2, at], most), -1)
    keep = np.cumsum(change[:-1]) == 0
    words, text = np.diff(block.first), block.text_of_word()
    same = text[1:] == text[:-1]
    opens = np.flatnonzero(~keep & np.append(True, keep[:-1] | ~same)[: len(keep)])
    closes = np.flatnonzero(~keep & np.append(keep[1:] | ~same, True)[: len(keep)])
    runs = pa.StructArray.from_arrays([pa.array(x - block.first[text[opens]]) for x in (opens, closes + 1)], ["start", "end"])
    removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, block.first), pa.int32()), runs)
    left = np.diff(np.append(0, np.cumsum(keep))[block.first])
    columns = [pa.array(words), pa.array(words - left), removed, pa.array(block.joined(keep), pa.binary())]
    return pa.record_batch(columns, ["n_words", "n_removed", "removed", "kept"])


LEFT = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


def _without(texts: Iterator[pa.RecordBatch], spans: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        ids = batch["doc_id"].fill_null(0).to_numpy()
        for block in word_blocks(batch["text"]):
            left = _left(block, ids, spans)
            yield pa.record_batch([batch["doc_id"].slice(block.begin, len(left)), *left.columns], ["doc_id", *left.schema.names])


def _group_without(texts: pa.Table, found: pa.Table) -> pa.Table:
    parts = [from_planes(s.as_py(), np.int64).reshape(3, -1) for s in found["spans"]]
    spans = np.concatenate([np.empty((3, 0), np.int64), *parts], axis=1)
    left = list(_without(texts.to_batches(), spans[:, np.argsort(spans[0], kind="stable")]))
    return pa.Table.from_batches(left)


def without_repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What is left of each text: doc_id, n_words, n_removed, removed and kept.

    ``removed`` has the maximal intervals of words that are gone, ``kept`` the other words, joined by one space.
    """
    limit_batches(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    groups = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_TEXT) or 1
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    named = texts.where("doc_id IS NOT NULL")
    posted = named.mapInArrow(_posted(groups, width), "bucket long, hashes binary, steps binary, docs binary, counts binary, gone binary")
    found = posted.groupBy("bucket").applyInArrow(_settled(groups, width), "part long, spans binary")
    part = (F.crc32(F.col("doc_id").cast("string")) % groups).alias("part")
    left = named.groupBy(part).cogroup(found.groupBy("part")).applyInArrow(_group_without, LEFT)
    nothing = np.empty((3, 0), np.int64)
    nameless = texts.where("doc_id IS NULL").mapInArrow(lambda batches: _without(batches, nothing), LEFT)
    return left.union(nameless).withColumn("doc_id", F.col("doc_id").cast(kind))


def run_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word windows of earlier ones: word counts and a digest of the rest."""
    left = without_repeated_windows(read_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
