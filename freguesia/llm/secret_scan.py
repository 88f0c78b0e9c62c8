r"""Secret scan: known credential patterns, and random strings told apart by character Markov models.

Three patterns find credentials that announce themselves:

- ``assign``: a value of 8 or more characters assigned to a name such as password or api_key;
- ``access``: access key ids, ``AKIA`` and capitals or digits, 16 or more characters;
- ``hex``: 32 or more hexadecimal digits.

Other secrets are just random strings. Two first-order Markov models, one of random strings and one of
ordinary identifiers, are trained from labelled samples. A string of 20 or more characters that is no
part of a pattern's match is reported as ``random`` when it is likelier under the first model by more
than a margin.

Everything is SQL functions: the models are one array of log-likelihood ratios by character pair, at
most 128 x 128 numbers, and a string's score is the sum over its pairs.

Defined results for odd input: a null text counts as empty; an empty table gives an empty result;
repeated rows give repeated results; without samples of either kind no random string is reported; other
columns are ignored by ``scan`` and kept by ``redact``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm.tables import read_documents, text_or_empty

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]+)"
HEX = r"(?<![0-9a-f])([0-9a-f]{32,})"
#: Kinds in the order in which spans with one start are listed.
KINDS = {"assign": (ASSIGN, 8), "access": (ACCESS, 16), "hex": (HEX, 32)}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,})"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])([A-Za-z_-]{8,})"
_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: str, rank: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches whose group 1 has ``least`` characters or more.

    Positions are code points: a match starts after all earlier matches and the text between them.
    """
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, 1))
    pieces = F.arrays_zip(found.alias("found"), values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.char_length(F.coalesce(piece["found"], F.lit("")))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        long_enough = F.char_length(piece["value"]) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pieces, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def base_spans(text: Column) -> Column:
    """Matches of the three patterns, by start and then kind."""
    return F.array_sort(F.concat(*[_matches(text, p, kind, rank, least) for rank, (kind, (p, least)) in enumerate(KINDS.items())]))


def labelled_samples(docs: DataFrame, most: int = 20_000) -> DataFrame:
    """Strings labelled by context: value, secret.

    Values that the patterns report are random strings; runs of letters elsewhere are ordinary
    identifiers. At most ``most`` different strings of each label are taken, those with the smallest
    hashes, so that the choice does not depend on the order of rows.
    """
    text = text_or_empty()
    secret = docs.select(F.explode(F.transform(base_spans(text), lambda s: s["value"])).alias("value"))
    ordinary = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(1)))).alias("value"))

    def chosen(values: DataFrame, label: bool) -> DataFrame:
        least = values.groupBy(F.xxhash64("value").alias("h")).agg(F.min("value").alias("value"))
        return least.orderBy("h").limit(most).select("value", F.lit(label).alias("secret"))

    return chosen(secret, True).union(chosen(ordinary, False))


def pair_ratios(samples: DataFrame) -> list[float]:
    """log P(next | character, random) - log P(next | character, ordinary), at 128 * character + next.

    The counts reach the driver as at most 2 x 128 x 128 rows. Every pair counts half a time more,
    so that unseen ones have a finite ratio.
    """
    pair = F.expr("explode(transform(sequence(1, char_length(value) - 1), i -> 128 * ascii(substr(value, i, 1)) + ascii(substr(value, i + 1, 1))))")
    plain = samples.where(F.col("value").rlike(r"^[\x00-\x7F]{2,}$"))
    rows = plain.select("secret", pair.alias("pair")).groupBy("secret", "pair").count().collect()
    counts = {True: [0.5] * 128 * 128, False: [0.5] * 128 * 128}
    for r in rows:
        counts[r["secret"]][r["pair"]] += r["count"]
    if len({r["secret"] for r in rows}) < 2:
        return [0.0] * 128 * 128
    from math import log

    totals = {label: [sum(c[k * 128 : k * 128 + 128]) for k in range(128)] for label, c in counts.items()}
    return [
        log(counts[True][k] / totals[True][k // 128]) - log(counts[False][k] / totals[False][k // 128]) for k in range(128 * 128)
    ]


def random_spans(text: Column, taken: Column, ratios: list[float], margin: float) -> Column:
    """Strings likelier random than ordinary by more than ``margin``, outside the spans ``taken``."""
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in ratios])), "array<double>")
    found = _matches(text, CANDIDATE, "random", len(KINDS), 20)

    def score(value: Column) -> Column:
        pairs = F.sequence(F.lit(1), F.char_length(value) - 1)
        code = lambda at: F.ascii(F.substring(value, at, F.lit(1)))
        return F.aggregate(pairs, F.lit(0.0), lambda total, i: total + F.get(table, 128 * code(i) + code(i + 1)))

    free = lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
    return F.filter(found, lambda s: free(s) & (score(s["value"]) > margin))


def _spans_of(docs: DataFrame, samples: DataFrame | None, margin: float) -> DataFrame:
    """Adds ``_base`` and ``_spans``, the latter with random strings."""
    ratios = pair_ratios(labelled_samples(docs) if samples is None else samples)
    with_base = docs.withColumn("_base", base_spans(text_or_empty()))
    found = random_spans(text_or_empty(), F.col("_base"), ratios, margin)
    return with_base.withColumn("_spans", F.array_sort(F.concat("_base", found)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame, samples: DataFrame | None = None, margin: float = 10.0) -> DataFrame:
    """All spans of each document: doc_id, base and spans (arrays of start, rank, kind, end, value).

    ``samples`` (value, secret) trains the models; without it, ``labelled_samples`` of the documents do.
    """
    return _spans_of(docs, samples, margin).select("doc_id", F.col("_base").alias("base"), F.col("_spans").alias("spans"))


def redact(docs: DataFrame, samples: DataFrame | None = None, margin: float = 10.0) -> DataFrame:
    """The documents with every span replaced by ``<kind>``, in the same columns; ``n_chars`` follows the text."""
    text = text_or_empty()
    start = F.struct(F.lit(0).alias("upto"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        # A span inside an earlier one is gone with it; one that reaches further only extends it.
        gap = F.substring(text, state["upto"] + 1, F.greatest(span["start"] - state["upto"], F.lit(0)))
        parts = F.when(span["start"] >= state["upto"], F.array(gap, F.concat(F.lit("<"), span["kind"], F.lit(">")))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["upto"], span["end"]).alias("upto"), F.concat(state["parts"], parts).alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["upto"] + 1, F.char_length(text)))
    clean = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, step, rest)).otherwise(F.col("text"))
    found = _spans_of(docs, samples, margin).withColumn("_clean", clean)
    made = {"text": F.col("_clean"), "n_chars": F.char_length("_clean")}
    types = {f.name: f.dataType for f in docs.schema.fields}
    return found.select(*[(made[c].cast(types[c]) if c in made else F.col(f"`{c}`")).alias(c) for c in docs.columns])


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    spans = scan(read_documents(spark, folder))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(_listed(F.col("base")), 256).alias("base_sha256")
    return spans.select("doc_id", *[count(k) for k in KINDS], digest, _listed(F.col("spans")).alias("spans"))
