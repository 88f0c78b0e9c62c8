"""Token ids in wavelet matrices: compressed files that answer queries on tokens without unpacking them.

Texts are encoded in ascending doc_id order, each followed by an end id, and the ids are cut into
blocks of whole documents. A block stores its ids as a wavelet matrix: one plane of bits for each
binary digit, highest first, where every plane orders the ids by the digits before it. With counts of
ones at fixed steps, a block gives the id at a position, the number of times an id occurs before a
position, and the position of its k-th occurrence, each in one step per plane.

A shard is one Parquet file with one row per block. Spark writes and commits it like any other table, so
a lost executor only repeats its shards.

Defined results for odd input: null and empty texts hold the end id alone; repeated rows are written one
after the other; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.llm.tables import limit_batches, read_documents
from freguesia.llm.text_arrays import distinct_words, packed_ids, spread, text_blocks
from freguesia.session import fresh_folder

#: Ids of a block, if its documents allow; bits between two stored counts of ones.
BLOCK = 1 << 20
STEP = 512
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 500_000
PART = "\x01"


class WaveletMatrix:
    """Bit planes of a sequence of ids, highest digit first."""

    def __init__(self, n: int, planes: list[bytes], ones: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, np.uint32) for o in ones]

    @classmethod
    def of(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        planes, ones = [], []
        for digit in reversed(range(digits)):
            bit = (ids & ids.dtype.type(1 << digit)) != 0
            packed = np.packbits(np.append(bit, np.zeros(-len(bit) % STEP, bool)))
            steps = np.bitwise_count(packed).reshape(-1, STEP // 8).sum(1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(steps)]).astype(np.uint32).tobytes())
            ids = np.concatenate([np.compress(~bit, ids), np.compress(bit, ids)])
        return cls(len(ids), planes, ones)

    def _rank(self, plane: int, i: int) -> int:
        """Ones before position i."""
        step, rest = divmod(i, STEP)
        bits = np.unpackbits(self.planes[plane][step * STEP // 8 : (step + 1) * STEP // 8], count=rest) if rest else np.empty(0)
        return int(self.ones[plane][step]) + int(bits.sum())

    def _zeros(self, plane: int) -> int:
        return self.n - int(self.ones[plane][-1])

    def __getitem__(self, i: int) -> int:
        value = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[i >> 3] >> (7 - (i & 7)) & 1)
            ones = self._rank(k, i)
            i = self._zeros(k) + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def count(self, value: int, upto: int | None = None) -> int:
        """Occurrences of ``value`` before position ``upto``."""
        first, last = 0, self.n if upto is None else upto
        for k in range(len(self.planes)):
            first, last = self._down(k, value, first), self._down(k, value, last)
        return last - first

    def _down(self, k: int, value: int, i: int) -> int:
        ones = self._rank(k, i)
        return self._zeros(k) + ones if value >> (len(self.planes) - 1 - k) & 1 else i - ones

    def find(self, value: int, k: int) -> int:
        """Position of the occurrence number ``k``, from 0, of a value that occurs that often."""
        i = 0
        for plane in range(len(self.planes)):
            i = self._down(plane, value, i)
        i += k
        for plane in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - plane) & 1
            i = self._select(plane, bit, i - self._zeros(plane) if bit else i)
        return i

    def _select(self, plane: int, bit: int, k: int) -> int:
        ones = self.ones[plane].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * STEP - ones
        step = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][step * STEP // 8 : (step + 1) * STEP // 8])
        return step * STEP + int(np.flatnonzero(bits == bit)[k - int(before[step])])

    def values(self) -> np.ndarray:
        """All ids, from the lowest plane up: each plane puts back what it had ordered by its digit."""
        ids = np.zeros(self.n, np.uint32)
        for k in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[k], count=self.n).astype(bool)
            zeros, above = self._zeros(k), np.empty(self.n, np.uint32)
            above[~bit] = ids[:zeros]
            above[bit] = ids[zeros:] | np.uint32(1 << (len(self.planes) - 1 - k))
            ids = above
        return ids


class WordTokenizer:
    """A tokenizer that drops white space, applied to distinct words only."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.digits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.known: dict[str, bytes] = {}
        # Tables for bytes.translate, which is several times faster than an array as index.
        self.lower = bytes(range(256)).lower()
        self.blank = bytes(c in b" \t\n\v\f\r" for c in range(256))
        self.letter = bytes(chr(c).isascii() and chr(c).isalpha() for c in range(256))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encodes words many at a time, parted by a character that has one id and is in none of them."""
        alone = [w for w in words if PART in w]
        self.known.update(zip(alone, map(packed_ids, self._ids(alone))))
        words = [w for w in words if PART not in w]
        chunks = [words[i : i + 500] for i in range(0, len(words), 500)]
        (part,) = self._ids([PART])[0]
        for chunk, ids in zip(chunks, self._ids([f" {PART} ".join(c) for c in chunks])):
            ids = np.array(ids, np.int32)
            ends, whole = (np.append(np.flatnonzero(ids == part), len(ids)) * 4).tolist(), ids.tobytes()
            self.known.update(zip(chunk, (whole[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the offsets of each text's ids."""
        text = data.tobytes()
        if b"<|" not in text:  # names of special tokens are told apart by case
            text = text.translate(self.lower)
        data = np.frombuffer(text, np.uint8)
        begins = np.frombuffer(bytearray(text.translate(self.blank)), bool)
        # The tokenizer itself parts a letter from a full stop or comma.
        letter = np.frombuffer(text.translate(self.letter), bool)
        begins[1:] |= letter[:-1] & ((data[1:] == 44) | (data[1:] == 46))
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        words, codes = distinct_words(data, starts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self._learn(new)
        ids, upto = spread([self.known[w] for w in words], codes)
        return ids, upto[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a worker, kept with the words it knows from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)


def _blocks(definition: str, end_id: int):
    names = ["shard", "block", "doc_ids", "ends", "planes", "ones"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = word_tokenizer(definition), TaskContext.get().partitionId()
        docs, parts, sizes, block, n = [], [], [], 0, 0

        def packed() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(parts).astype(np.uint16 if tokenizer.digits <= 16 else np.uint32), tokenizer.digits)
            planes, ones = ([x.tobytes() for x in lists] for lists in (matrix.planes, matrix.ones))
            row = [[shard], [block], [pa.concat_arrays(docs)], [np.cumsum(np.concatenate(sizes))], [planes], [ones]]
            kinds = [pa.int32(), pa.int64(), pa.list_(docs[0].type), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
            return pa.record_batch([pa.array(c, t) for c, t in zip(row, kinds)], names)

        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1), 1 << 22):
                ids, at = tokenizer.encode(data, offsets)
                docs.append(batch.column(0)[first:last])
                parts.append(np.insert(ids, at[1:], end_id))
                sizes.append(np.diff(at) + 1)
                n += len(parts[-1])
                if n >= BLOCK:
                    yield packed()
                    docs, parts, sizes, block, n = [], [], [], block + 1, 0
        if n:
            yield packed()

    return run


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> None:
    """Writes the ids of all texts as shards, in ascending doc_id order over the files' names."""
    limit_batches(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"shard int, block long, doc_ids array<{kind}>, ends array<long>, planes array<binary>, ones array<binary>"
    ordered.mapInArrow(_blocks(definition, end_id), schema).write.option("compression", "zstd").parquet(folder)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ends = np.frombuffer(batch["ends"][row].values.to_numpy(), np.int64)
            planes, ones = (batch[c][row].as_py() for c in ("planes", "ones"))
            ids = WaveletMatrix(int(ends[-1]), planes, ones).values()
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            head = [pa.array([batch[c][row].as_py()] * len(ends), t) for c, t in (("shard", pa.int32()), ("block", pa.int64()))]
            columns = [*head, batch["doc_ids"][row].values, pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, ["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the files: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""
    files = spark.read.parquet(folder)
    kind = dict(files.dtypes)["doc_ids"][6:-1]
    blocks = files.select("shard", "block", F.element_at("ends", -1).alias("n"))
    # Shards are as many as files, so their totals are a small table; blocks are summed within a shard.
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("block_start", F.coalesce(F.sum("n").over(within), F.lit(0))).join(shards, "shard")
    docs = files.mapInArrow(_listed, f"shard int, block long, doc_id {kind}, at long, n_tokens long, ids_crc32 long")
    start = (F.col("shard_start") + F.col("block_start") + F.col("at")).alias("start")
    return docs.join(starts.drop("n"), ["shard", "block"]).select("doc_id", start, "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files in a new folder, with end id 1, and lists them from there."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    files = fresh_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder), definition, 1, files)
    return read_token_files(spark, files)
