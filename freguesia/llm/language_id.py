r"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes, with counts of the bytes that followed.
A language's code length for a text is what an arithmetic coder would need under its frozen counts:
a byte seen in the longest known context costs by its share there, and any other byte costs an escape
and then its length in the next shorter context, down to a uniform guess. The language with the shortest
code wins.

As the counts are frozen, the code length of a byte depends only on the three bytes before it. All
lengths are therefore worked out once, and scoring looks them up.

Bytes are folded first: ASCII letters to lower case, digits to 0, other ASCII characters to a space.
The model is trained on all labelled texts that are not held out. Its size has a documented bound for each
language: the ``contexts`` most frequent contexts of two and of three bytes. Frequent languages take no room from rare ones.

Defined results for odd input: a text that is null or has no letter is ``und`` with score 0; ties go to
the first language in alphabetical order; without training texts everything is ``und``; repeated rows
give repeated results; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.llm.tables import limit_batches, read_documents
from freguesia.llm.text_arrays import text_blocks

#: Symbols: 0 for a space, 1 for a digit, 2 to 27 for letters, then the bytes above 127.
SYMBOLS = 28 + 128


def _folded() -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[48:58] = 1
    table[65:91] = table[97:123] = np.arange(2, 28)
    table[128:] = np.arange(28, SYMBOLS)
    return table


FOLDED = _folded()


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each byte, and the three symbols before it as one number; a text begins after spaces."""
    symbols = FOLDED[data]
    history = np.zeros(len(data), np.int32)
    begins = offsets[:-1][np.diff(offsets) > 0]
    for back in (3, 2, 1):
        before = np.zeros(len(data), np.int32)
        before[back:] = symbols[:-back] if back < len(data) else 0
        # Beyond a text shorter than this lie the first bytes of the next, which see spaces as well.
        for k in range(back):
            at = begins + k
            before[at[at < len(data)]] = 0
        history = history * SYMBOLS + before
    return symbols, history


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four-byte windows by language."""
    tables: dict[str, list] = {}

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in set(langs.tolist()):
            for _, _, data, offsets in text_blocks(batch.column(0).filter(pa.array(langs == lang))):
                if len(data):
                    symbols, history = _windows(data, offsets)
                    parts = tables.setdefault(lang, [])
                    parts.append(np.unique(history.astype(np.int64) * SYMBOLS + symbols, return_counts=True))
                    if len(parts) > 16:
                        tables[lang] = [merged(parts)]
    for lang, parts in tables.items():
        grams, n = merged(parts)
        yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths of each language: the node of each history, and the bits of each next symbol there."""

    langs: list[str]
    node: list[np.ndarray]
    bits: list[np.ndarray]


def _lengths(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """P(symbol) in contexts with ``counts`` (context, symbol), given it in the shorter ones."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    whole = np.maximum(total + kinds, 1)
    escaped = np.where(total > 0, kinds / whole, 1.0) * shorter
    return np.where(counts > 0, counts / whole, escaped)


def context_tree(gram: np.ndarray, n: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and bits of one language from counts ``n`` of its windows ``gram``."""
    history, symbol = gram // SYMBOLS, gram % SYMBOLS

    def counts(context: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(context * SYMBOLS + symbol, n, size * SYMBOLS).reshape(size, SYMBOLS)

    p0 = _lengths(counts(np.zeros_like(symbol), 1), np.full((1, SYMBOLS), 1 / SYMBOLS))
    p1 = _lengths(counts(history % SYMBOLS, SYMBOLS), p0)
    bits, node = [p1], np.tile(np.arange(SYMBOLS, dtype=np.int32), SYMBOLS**2)
    for order in (2, 3):
        context = history % SYMBOLS**order
        total = np.bincount(context, n, SYMBOLS**order)
        kept = np.flatnonzero(total)
        kept = np.sort(kept[np.argsort(-total[kept], kind="stable")[:contexts]])
        number = np.full(SYMBOLS**order, -1)
        number[kept] = np.arange(len(kept))
        mine = number[context] >= 0
        own = np.bincount(number[context][mine] * SYMBOLS + symbol[mine], n[mine], len(kept) * SYMBOLS).reshape(-1, SYMBOLS)
        before = sum(map(len, bits))
        # The shorter context of a kept one is the node that its last symbols have so far.
        bits.append(_lengths(own, np.concatenate(bits)[node[kept]]))
        known = np.tile(number, SYMBOLS ** (3 - order))
        node = np.where(known >= 0, known + before, node).astype(np.int32)
    small = np.uint16 if node.max() < 1 << 16 else np.int32
    return node.astype(small), -np.log2(np.concatenate(bits)).astype(np.float32).ravel()


def train(labelled: DataFrame, contexts: int = 3000, windows: int = 300_000) -> ContextTrees | None:
    """Trees from columns text and lang; None without any text.

    ``windows`` bounds what reaches the driver: the most frequent four-byte windows of each language.
    """
    limit_batches(labelled.sparkSession)
    counted = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang").mapInArrow(_counts, "lang string, gram long, n long")
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    total = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(frequent))
    total = total.where(F.col("place") <= windows).select("lang", "gram", "n").toArrow()
    if not len(total):
        return None
    langs = sorted(pc.unique(total["lang"]).to_pylist())
    tables = [total.filter(pc.equal(total["lang"], lang)) for lang in langs]
    trees = [context_tree(t["gram"].to_numpy(), t["n"].to_numpy(), contexts) for t in tables]
    return ContextTrees(langs, [node for node, _ in trees], [bits for _, bits in trees])


def code_lengths(trees: ContextTrees, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits for each text in each language."""
    total = np.zeros((len(offsets) - 1, len(trees.langs)))
    if not len(data):
        return total
    filled = np.flatnonzero(np.diff(offsets))
    symbols, history = _windows(data, offsets)
    for k, (node, bits) in enumerate(zip(trees.node, trees.bits)):
        total[filled, k] = np.add.reduceat(bits[node[history].astype(np.int32) * SYMBOLS + symbols], offsets[:-1][filled], dtype=np.float64)
    return total


def predict(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Language of each text: doc_id, lang_pred and score, the language's share of the likelihood."""
    limit_batches(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if trees is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = np.array(trees.langs, object)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                bits = code_lengths(trees, data, offsets)
                score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                known = batch.column(2)[first:last].to_numpy(zero_copy_only=False)
                best = np.where(known, langs[bits.argmin(1)], "und")
                columns = [batch.column(0)[first:last], pa.array(best, pa.string()), pa.array(np.where(known, score, 0.0))]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, told by the id alone."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by trees trained on the documents that are not held out."""
    docs = read_documents(spark, folder)
    trees = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, trees).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
