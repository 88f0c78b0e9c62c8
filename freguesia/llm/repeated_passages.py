"""Removal of repeated passages with a hash-compared suffix sort.

A byte is removed when a string of 100 bytes that covers it also starts earlier: in a document with a
smaller id, or earlier in the same one. Sorting every suffix of a corpus would multiply its size, so
suffixes are sorted only where texts really agree:

1. Each 100-byte string chooses one of its 32-byte substrings, the one with the least hash, as its
   anchor. Equal strings choose equal anchors, and neighbouring strings mostly share one. The strings
   of one anchor form a segment of text. A notice that stands in very many documents would gather a segment
   of each, so strings with such an anchor are their own anchors instead. Which anchors these are is
   estimated from a sample of documents; it decides only where strings meet, never what is a repeat.
2. Segments meet by their anchor's hash. An anchor without a second segment ends here. Of equal segments all
   but the earliest are repeats; equal means that two hashes of different kinds agree besides the anchor's. This
   happens within each task before anything is shuffled, so a passage in a third of all documents is posted
   once per task.
3. Where different segments share an anchor, their suffixes are sorted. Prefix hashes tell in one step
   whether two suffixes agree over a given length, so binary search finds their common extension, and a
   merge sort needs few and cheap comparisons. Neighbours that agree over 100 bytes are repeats once their
   bytes are compared as well.

Defined results for odd input: null and empty texts have no bytes; rows that repeat a doc_id count as one
document; a row without a doc_id keeps its text and repeats nothing; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm.tables import limit_batches, read_documents
from freguesia.llm.text_arrays import BASE, byte_values, mix, powers, prefix_hashes, range_hashes, text_blocks
from freguesia.session import checkpoint_root

#: Bytes of a repeated string, and of its anchor.
LENGTH, ANCHOR = 100, 32
#: Starts looked at in one go; positions within take 24 bits beside 40 bits of hash.
CHUNK = 1 << 18
PLACE = np.uint64((1 << 24) - 1)
#: Segments that a task gathers before it sends them, and bytes of text for each reduce group.
SEGMENTS_AT_ONCE, GROUP_TEXT = 400_000, 16_000_000
#: An anchor with more different segments than this is too frequent; one in so many documents is looked at to find
#: them, and the most frequent ones up to a limit are sent to all tasks (8 bytes each).
FREQUENT, SAMPLED, LISTED = 50_000, 64, 100_000
SEGMENT = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("check", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u4")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("end", "<u4")])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours."""
    n = len(values) - width + 1
    rows = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    rows.reshape(-1)[: len(values)] = values
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def text_segments(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Segments of all texts: strings that start next to each other and share an anchor.

    A string whose anchor is among ``frequent`` is a segment and an anchor of its own.
    """
    found, values = [], byte_values()
    for begin in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        part = data[begin : begin + CHUNK + LENGTH - 1]
        sums = prefix_hashes(part, values)
        at = np.arange(len(part) - ANCHOR + 1)
        hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(len(sums), inverse=True)[: len(at)])
        anchors = (_least(hashes & ~PLACE | at.astype(np.uint64), LENGTH - ANCHOR + 1) & PLACE).astype(np.int64)
        # A string over the end of a text is none.
        text = np.searchsorted(offsets, begin + np.arange(len(anchors)), side="right") - 1 if len(offsets) > 2 else np.zeros(len(anchors), np.int64)
        inside = begin + np.arange(len(anchors)) + LENGTH <= offsets[text + 1]
        change = np.ones(len(anchors), bool)
        change[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(change)
        count = np.diff(np.append(first, len(anchors)))
        first, count = first[inside[first]], count[inside[first]]
        # Anchors are least hashes, all near 0; mixed once more they spread over the groups.
        anchor = mix(hashes[anchors[first]] ^ BASE)
        split = np.isin(anchor, frequent) if len(frequent) else np.zeros(len(first), bool)
        if split.any():
            own = np.repeat(first[split], count[split]) + _counting(count[split])
            anchor = np.concatenate([anchor[~split], mix(range_hashes(sums, own, own + LENGTH))])
            first, count = np.concatenate([first[~split], own]), np.concatenate([count[~split], np.ones(len(own), np.int64)])
        rows = np.empty(len(first), SEGMENT)
        rows["anchor"] = anchor
        # The mixed hashes of all pieces as long as an anchor, added up, follow from the bytes in another way than the content's hash.
        pieces = np.append(np.uint64(0), np.cumsum(hashes))
        rows["check"] = pieces[first + count + LENGTH - ANCHOR] - pieces[first]
        rows["content"] = mix(range_hashes(sums, first, first + count + LENGTH - 1) + (anchors[first] - first).astype(np.uint64) * BASE)
        rows["doc"], rows["start"], rows["count"] = docs[text[first]], begin + first - offsets[text[first]], count
        found.append(rows)
    return np.concatenate(found) if found else np.empty(0, SEGMENT)


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """The union of spans, as maximal spans in order."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    # Ends only grow within a document once each is at least as far as all before it.
    number = np.cumsum(np.append(False, spans["doc"][1:] != spans["doc"][:-1])).astype(np.int64) << 32
    reach = np.maximum.accumulate(number + spans["end"])
    new = np.append(True, number[1:] + spans["start"][1:] > reach[:-1])
    first = np.flatnonzero(new)
    out = spans[first]
    out["end"] = reach[np.append(first[1:], len(spans)) - 1] & 0xFFFFFFFF
    return out


def _spans(segments: np.ndarray) -> np.ndarray:
    out = np.empty(len(segments), SPAN)
    out["doc"], out["start"] = segments["doc"], segments["start"]
    out["end"] = segments["start"] + segments["count"] + LENGTH - 1
    return out


def earliest(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of each set of equal segments, by anchor; and the spans of the others."""
    segments = segments[np.lexsort([segments[c] for c in ("start", "doc", "check", "content", "anchor")])]
    new = np.ones(len(segments), bool)
    new[1:] = np.any([segments[c][1:] != segments[c][:-1] for c in ("anchor", "content", "check")], axis=0)
    first = np.flatnonzero(new)
    source = np.repeat(first, np.diff(np.append(first, len(segments))))
    later = (segments["doc"] != segments["doc"][source]) | (segments["start"] != segments["start"][source])
    return segments[first], joined_spans(_spans(segments[later]))


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column(0)):
            segments = text_segments(data, offsets, np.zeros(last - first, np.int64), np.empty(0, np.uint64))
            yield pa.record_batch([pa.array(segments[c].view(np.int64)) for c in ("anchor", "content")], ["anchor", "content"])


def frequent_anchors(texts: DataFrame, frequent: int, sampled: int) -> np.ndarray:
    """Anchors with more than about ``frequent`` different segments, from one in ``sampled`` documents."""
    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(sampled)) == 0).select("text")
    counts = some.mapInArrow(_contents, "anchor long, content long").distinct().groupBy("anchor").count()
    found = counts.where(F.col("count") * sampled > frequent).orderBy(F.desc("count"), "anchor").limit(LISTED).collect()
    return np.array([r["anchor"] for r in found], np.int64).view(np.uint64)


def _posted(buckets: int, frequent: np.ndarray):
    def packed(parts: list) -> pa.RecordBatch:
        rows, repeats = earliest(np.concatenate(parts))
        bucket = (rows["anchor"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        cut = np.searchsorted(bucket, np.arange(buckets + 1))
        share = -(-len(repeats) // buckets)
        lists = [[b, rows[i:j].tobytes(), repeats[b * share : (b + 1) * share].tobytes()] for b, (i, j) in enumerate(zip(cut[:-1], cut[1:]))]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*lists), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "segments", "repeats"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for first, last, data, offsets in text_blocks(batch.column(1)):
                parts.append(text_segments(data, offsets, docs[first:last], frequent))
                n += len(parts[-1])
                if n >= SEGMENTS_AT_ONCE:
                    yield packed(parts)
                    parts, n = [], 0
        if n:
            yield packed(parts)

    return run


def _table(doc, start, end, anchor) -> pa.Table:
    return pa.table([pa.array(np.asarray(c).astype(np.int64)) for c in (doc, start, end, anchor)], ["doc", "start", "end", "anchor"])


def _met(table: pa.Table) -> pa.Table:
    """Repeats (anchor 0), and the segments that share an anchor with a different one."""
    segments, repeats = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("segments", SEGMENT), ("repeats", SPAN)))
    first, more = earliest(segments)
    same = first["anchor"][1:] == first["anchor"][:-1]
    open_ = first[np.append(False, same) | np.append(same, False)] if len(first) else first
    spans = joined_spans(np.concatenate([repeats, more]))
    wanted = _spans(open_)
    both = np.concatenate([spans, wanted])
    anchor = np.concatenate([np.zeros(len(spans), np.int64), (open_["anchor"] | np.uint64(1)).view(np.int64)])
    return _table(both["doc"], both["start"], both["end"], anchor)


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on for each of ``sizes``, joined."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Suffixes:
    """Suffixes of a text, compared over ``LENGTH`` bytes by hashes of their prefixes."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = prefix_hashes(data, byte_values())
        self.inverse = powers(len(self.sums), inverse=True)

    def agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        sums, inverse = self.sums, self.inverse
        return (sums[a + length] - sums[a]) * inverse[a] == (sums[b + length] - sums[b]) * inverse[b]

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray | bool) -> np.ndarray:
        """Whether a comes before b; binary search finds how far they agree."""
        result = np.broadcast_to(or_equal, len(a)).copy()
        at = np.flatnonzero(~self.agree(a, b, LENGTH))
        a, b = a[at], b[at]
        low, high = np.zeros(len(at), np.int64), np.full(len(at), LENGTH)
        for _ in range(LENGTH.bit_length()):
            middle = (low + high) // 2
            agree = self.agree(a, b, middle)
            low, high = np.where(agree, middle, low), np.where(agree, high, middle)
        result[at] = self.data[a + low] < self.data[b + low]
        return result

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Starts in the order of their suffixes; equal ones stay in the given order.

        The first eight bytes part most suffixes. Those that agree there are merged from runs of one,
        two, four and so on, in all groups at once. Two runs that are in order already stay; otherwise a
        suffix's place is its place in its own run plus its rank in the other, found by binary search.
        """
        head = np.zeros(len(starts), np.uint64)
        for k in range(8):
            head = head << np.uint64(8) | self.data[starts + k]
        order = np.argsort(head, kind="stable")
        starts, head = starts[order], head[order]
        first = np.flatnonzero(np.append(True, head[1:] != head[:-1])[: len(head)])
        size = np.diff(np.append(first, len(starts)))
        run = 1
        while (longer := size > run).any():
            first, size = first[longer], size[longer]
            pairs = (size + run - 1) // (2 * run)
            begin = np.repeat(first, pairs) + 2 * run * _counting(pairs)
            middle, end = begin + run, np.minimum(begin + 2 * run, np.repeat(first + size, pairs))
            mixed = ~self.before(starts[middle - 1], starts[middle], True)
            begin, middle, end = begin[mixed], middle[mixed], end[mixed]
            each = end - begin
            at = np.repeat(begin, each) + _counting(each)
            begin, middle, end = (np.repeat(x, each) for x in (begin, middle, end))
            left = at < middle
            beside = np.where(left, middle, begin)
            low, high = np.zeros(len(at), np.int64), np.where(left, end - middle, run)
            mine = starts[at]
            while (busy := np.flatnonzero(low < high)).size:
                half = (low[busy] + high[busy]) // 2
                other = starts[beside[busy] + half]
                passed = self.before(other, mine[busy], ~left[busy])
                low[busy] = np.where(passed, half + 1, low[busy])
                high[busy] = np.where(passed, high[busy], half)
            starts[np.where(left, at, at - run) + low] = mine
            run *= 2
        return starts

    def repeats(self, starts: np.ndarray) -> np.ndarray:
        """Those of ``starts`` that agree over the whole length with one given before them."""
        # A string whose hash is the only one of its kind repeats nothing and needs no place in the order.
        whole = range_hashes(self.sums, starts, starts + LENGTH)
        order = np.argsort(whole)
        same = whole[order][1:] == whole[order][:-1]
        again = np.zeros(len(starts), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        starts = self.sort(starts[again])
        one, next_ = starts[:-1], starts[1:]
        at = np.flatnonzero(self.agree(one, next_, LENGTH))
        windows = np.lib.stride_tricks.sliding_window_view(self.data, LENGTH)
        real = [(windows[one[part]] == windows[next_[part]]).all(1) for part in np.array_split(at, len(at) // 50_000 + 1)]
        return next_[at[np.concatenate(real)]]


def _open_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        lists = [(d, s["start"], s["anchor"], t.encode()[s["start"] : s["end"]]) for d, t, wanted in zip(rows["doc_id"], rows["text"], rows["wanted"]) for s in wanted if t]
        columns = list(zip(*lists)) or [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc", "start", "anchor", "bytes"])


def _sorted_repeats(table: pa.Table) -> pa.Table:
    """Spans of the repeated strings among segments that share anchors."""
    table = table.sort_by([("doc", "ascending"), ("start", "ascending")]).combine_chunks()
    docs, begins = table["doc"].to_numpy(), table["start"].to_numpy()
    parts = table["bytes"].to_pylist()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    at = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(parts)), counts)
    starts = at[row] + _counting(counts)
    again = Suffixes(np.frombuffer(b"".join(parts), np.uint8)).repeats(starts)
    row = np.searchsorted(at, again, side="right") - 1
    spans = np.empty(len(again), SPAN)
    spans["doc"], spans["start"] = docs[row], begins[row] + again - at[row]
    spans["end"] = spans["start"] + LENGTH
    spans = joined_spans(spans)
    return _table(spans["doc"], spans["start"], spans["end"], np.zeros(len(spans)))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data = (text or "").encode()
            runs: list[list[int]] = []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if runs and s["start"] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], s["end"])
                else:
                    runs.append([s["start"], s["end"]])
            left = b"".join(data[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data)]))
            rows.append((len(data), len(data) - len(left), runs, left))
        sizes, removed, runs, left = zip(*rows) if rows else [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
        yield pa.record_batch([batch["doc_id"], *[pa.array(c, t) for c, t in zip((sizes, removed, runs, left), kinds)]], ["doc_id", "n_bytes", "n_removed", "removed", "kept"])


def _identified(docs: DataFrame) -> DataFrame:
    # Without a needless cast, both joins read the same plan, and Spark shuffles the texts once for both.
    doc_id = F.col("doc_id") if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("long").alias("doc_id")
    return docs.where("doc_id IS NOT NULL").select(doc_id, "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans that repeated strings cover: doc, start, end. Spans of a document may overlap."""
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    texts = _identified(docs)
    buckets = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_TEXT) or 1
    posted = texts.mapInArrow(_posted(buckets, frequent_anchors(texts, FREQUENT, SAMPLED)), "bucket int, segments binary, repeats binary")
    columns = "doc long, start long, end long, anchor long"
    met = posted.groupBy("bucket").applyInArrow(_met, columns).checkpoint()
    wanted = met.where("anchor <> 0").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("start", "end", "anchor")).alias("wanted"))
    # Rows that repeat a doc_id give their segments twice, and the second is no repeat of the first.
    parts = texts.join(wanted, "doc_id").mapInArrow(_open_texts, "doc long, start long, anchor long, bytes binary")
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket")
    sorted_ = parts.dropDuplicates(["doc", "start", "anchor"]).groupBy(bucket).applyInArrow(_sorted_repeats, columns)
    return met.where("anchor = 0").union(sorted_).select("doc", "start", "end")


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text: doc_id, n_bytes, n_removed, removed (maximal byte runs) and kept (bytes)."""
    kind = dict(docs.dtypes)["doc_id"]
    spans = repeated_spans(docs).groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = _identified(docs)
    # Every id is on the right side, so rows with an id need an inner join only; rows without one skip it.
    every = texts.select("doc_id").distinct().join(spans, "doc_id", "left")
    joined = texts.join(every, "doc_id").select("doc_id", "text", "spans")
    nameless = docs.where("doc_id IS NULL").select(F.col("doc_id").cast("long"), "text", F.lit(None).cast(joined.schema["spans"].dataType).alias("spans"))
    left = joined.union(nameless).mapInArrow(_kept, "doc_id long, n_bytes long, n_removed long, removed array<array<long>>, kept binary")
    return left.withColumn("doc_id", F.col("doc_id").cast(kind))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated passages: sizes, runs removed and a digest of the rest."""
    left = without_repeats(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
