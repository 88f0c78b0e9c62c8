r"""Quality rules with cross-document line frequency.

Web pages of one host repeat menus, footers and notices. A line that many different documents of
a host share says nothing about any of them, so it is removed, and a document that consists mostly
of such lines is rejected. The steps:

1. split each text at ``\n``, normalise each line (lower case, digits as 0, single spaces) and
   hash it;
2. count, per host and line, the different texts that hold it: exact copies of one text count once,
   or else every line of a popular page would look like a menu;
3. a line above both limits (``min_texts`` texts and a share of the host's texts) is boilerplate. The
   share is ``max_share`` on hosts of up to ``small_host`` texts and falls with the square root of the
   size beyond: a menu of one section is a small part of a large host, but still in many texts. It never
   falls under ``least_share``, or else common phrases of a very large host would count as menus;
4. a document is rejected when less than ``min_left_share`` of its characters remain.

Documents must also pass per-document rules: at least ``min_words`` words, and at most half of them
inside 3-word windows that occur twice or more.

Everything is column expressions, grouping and joins. Counts are combined before each shuffle, so a
host with a third of all documents, or a line that most of them hold, is no hot spot.

Defined results for odd input: a null text counts as empty and is rejected; a null host is a host of
its own; repeated rows give repeated results; an empty table gives an empty result; other columns
are ignored by ``judge_documents`` and kept by ``clean_documents``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm.tables import WHITE_SPACE, WORD, read_documents, text_or_empty


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; the defaults suit web text."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_texts: int = 10
    max_share: float = 0.1
    small_host: int = 100
    least_share: float = 0.001
    min_left_share: float = 0.3


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def _line_key(line: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]", "0"), WHITE_SPACE, " ")
    return F.xxhash64(F.trim(plain))


def _let(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``value`` evaluated once under ``name``, however the plan is rewritten."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _repeat_words() -> Column:
    """Words inside 3-word windows that occur twice or more, from column ``_words``.

    A window is one long: its hash in the high bits, its position in as many low bits as the text
    needs. After sorting, repeated windows are neighbours, and the words they cover are the length
    of the union of ``[position, position + 3)``.
    """
    windows = """sort_array(transform(sequence(0, size(ws) - 3),
                   i -> (xxhash64(ws[i], ws[i + 1], ws[i + 2]) & ~mask) | i))"""
    repeated = """sort_array(transform(
                    filter(keys, (w, i) ->
                      (i > 0 AND (w & ~mask) = (keys[greatest(i - 1, 0)] & ~mask)) OR
                      (i < size(keys) - 1 AND (w & ~mask) = (keys[least(i + 1, size(keys) - 1)] & ~mask))),
                    w -> w & mask))"""
    covered = f"""aggregate({repeated}, named_struct('upto', 0L, 'covered', 0L),
                   (s, p) -> named_struct('upto', p + 3L, 'covered', s.covered + p + 3L - greatest(p, s.upto)),
                   s -> s.covered)"""
    mask = "shiftleft(1L, length(bin(size(ws)))) - 1"
    return F.expr("CASE WHEN size(_words) < 3 THEN 0L ELSE " + _let("_words", "ws", _let(mask, "mask", _let(windows, "keys", covered))) + " END")


def _measures(docs: DataFrame) -> DataFrame:
    """Adds the per-document counts."""
    text = F.col("_text")
    words = docs.withColumns(
        {
            "_words": F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)),
            "_lines": _lines(text),
            "word_chars": (F.char_length(text) - F.char_length(F.regexp_replace(text, WORD, ""))).cast("long"),
            "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        }
    )
    return words.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeat_words(),
            "_chars": F.aggregate("_lines", F.lit(0).cast("long"), lambda total, line: total + F.char_length(line)),
            "text_key": F.xxhash64("_text"),
        }
    ).drop("_words", "_lines", "_text", "_host")


def _line_rows(docs: DataFrame) -> DataFrame:
    """One row per different line of a document: host, text_key, doc_id, line, chars (all its occurrences)."""
    lines = docs.select(
        "doc_id", F.col("_host"), F.xxhash64("_text").alias("text_key"),
        F.explode(F.transform(_lines(F.col("_text")), lambda x: F.struct(_line_key(x).alias("line"), F.char_length(x).alias("chars")))).alias("l"),
    )
    return lines.select("_host", "text_key", "doc_id", "l.line", "l.chars")


def most_texts(host_texts: Column, rules: QualityRules) -> Column:
    """In how many of a host's texts a line may stand before it counts as boilerplate."""
    falling = rules.max_share * F.sqrt(host_texts * F.least(host_texts, F.lit(rules.small_host)))
    return F.greatest(falling, rules.least_share * host_texts)


def boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Lines above the limits: _host, line."""
    lines = _line_rows(docs)
    per_text = lines.groupBy("_host", "line", "text_key").agg(F.count(F.lit(1)).alias("n"))
    texts = per_text.groupBy("_host", "line").agg(F.count(F.lit(1)).alias("n_texts")).where(F.col("n_texts") >= rules.min_texts)
    hosts = docs.groupBy("_host", F.xxhash64("_text").alias("text_key")).agg(F.count(F.lit(1)).alias("n"))
    hosts = hosts.groupBy("_host").agg(F.count(F.lit(1)).alias("host_texts"))
    return texts.join(hosts, "_host").where(F.col("n_texts") > most_texts(F.col("host_texts"), rules)).select("_host", "line")


def _prepared(docs: DataFrame, host_col: str) -> DataFrame:
    return docs.select("doc_id", text_or_empty().alias("_text"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("_host"))


def _shared_parts(prepared: DataFrame, rules: QualityRules) -> DataFrame:
    """Per document with boilerplate: its boilerplate lines and their characters."""
    found = _line_rows(prepared).join(boilerplate_lines(prepared, rules), ["_host", "line"])
    # Repeated rows of a document carry the same lines, so keys are grouped by text as well.
    return found.groupBy("doc_id", "text_key").agg(
        F.sum("chars").alias("_shared_chars"), F.count(F.lit(1)).alias("n_shared_lines"), F.collect_set("line").alias("_shared")
    )


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source") -> DataFrame:
    """Counts and verdict of each document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept
    and n_shared_lines (lines removed as boilerplate).
    """
    prepared = _prepared(docs, host_col)
    joined = _measures(prepared).join(_shared_parts(prepared, rules).drop("_shared"), ["doc_id", "text_key"], "left")
    return _verdict(joined, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce("n_shared_lines", F.lit(0)).cast("long").alias("n_shared_lines"),
    )


def _verdict(counts: DataFrame, rules: QualityRules) -> DataFrame:
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    left = F.col("_chars") - F.coalesce(F.col("_shared_chars"), F.lit(0))
    # One CASE rather than AND: a filter on it is evaluated once, after the join.
    kept = F.when(F.col("base_failed"), False).otherwise(left >= rules.min_left_share * F.col("_chars"))
    return counts.withColumn("base_failed", failed).withColumn("kept", kept)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source") -> DataFrame:
    """The accepted documents without their boilerplate lines, with the columns of ``docs``.

    A column ``n_chars`` is set to the length of the cleaned text.
    """
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row")
    kept_row = docs.select("doc_id", row, text_or_empty().alias("_text"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("_host"))
    judged = _verdict(_measures(kept_row).join(_shared_parts(_prepared(docs, host_col), rules), ["doc_id", "text_key"], "left"), rules).where("kept")
    own = F.filter(F.split(F.col("_row.text"), "\n", -1), lambda line: ~line.rlike(WORD) | ~F.array_contains("_shared", _line_key(line)))
    text = F.when(F.col("_shared").isNull(), F.col("_row.text")).otherwise(F.array_join(own, "\n"))
    cleaned = judged.withColumn("_text", text)
    made = {"text": F.col("_text"), "n_chars": F.char_length("_text")}
    types = {f.name: f.dataType for f in docs.schema.fields}
    return cleaned.select(*[(made[c].cast(types[c]) if c in made else F.col("_row").getField(c)).alias(c) for c in columns])


def run_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, by source as host."""
    return judge_documents(read_documents(spark, folder))
