"""Mixing sources to target weights with hierarchical token budgets.

The documents form a tree, for example domain, language, source. A token budget flows down it by
weight. No node gets more than ``max_epochs`` times its own tokens: what a node can't take goes to
its siblings by their weights, and only what all of them can't take goes back to the parent's
siblings. Each leaf then fills its budget with whole epochs and, from one more epoch, with the first
documents of a seeded random order.

The tree has one node per configured group, not per document, so its totals are summed by Spark and
divided on the driver. The prefix of a leaf is found without sorting it: tokens are summed by the high
bits of the order's hash, and only the documents in the one interval where the budget ends are ordered.
A source with a third of all documents is therefore no single task's work.

Defined results for odd input: documents without words are never chosen; a null group is a group of its
own; repeated rows are chosen together; an empty table gives an empty result; the columns of the input
are kept, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.llm.tables import WORD, read_documents, text_or_empty
from freguesia.session import checkpoint_root


@dataclass(frozen=True)
class Mixture:
    """Target weights.

    ``weights`` maps a path such as ``("long",)`` or ``("long", "de")`` to its weight among its siblings.
    A path that is not named weighs its tokens to the power ``temper``, which lifts small groups. Where only
    some siblings are named, the others keep the share they have without weights, and the named ones divide
    the rest, so a group that nobody thought of is neither lost nor takes over.
    ``budget_share`` is the budget as a share of all tokens.
    """

    weights: dict[tuple[str, ...], float] = field(default_factory=dict)
    temper: float = 0.7
    budget_share: float = 1.0
    max_epochs: int = 4
    seed: int = 17


#: Long texts before short ones, and about half of each in English.
DOCUMENT_MIXTURE = Mixture(
    weights={("long",): 0.7, ("short",): 0.3}
    | {(domain, lang): w for domain in ("long", "short") for lang, w in {"en": 0.5, "fr": 0.2, "de": 0.18, "es": 0.12}.items()}
)


def divide(budget: float, wants: dict, room: dict) -> dict:
    """Shares of ``budget`` by weight, none above its room; what one can't take goes to the others."""
    given, open_ = {}, {k for k in wants if wants[k] > 0}
    while open_:
        left, total = budget - sum(given.values()), sum(wants[k] for k in open_)
        full = {k for k in open_ if left * wants[k] / total >= room[k]}
        if not full:
            return given | {k: left * wants[k] / total for k in open_}
        given |= {k: room[k] for k in full}
        open_ -= full
    return given


def sibling_weights(totals: dict[tuple[str, ...], int], mixture: Mixture) -> dict[tuple[str, ...], float]:
    """Weight of each sibling, from the tokens it has; one without tokens weighs nothing."""
    plain = {n: t**mixture.temper if t else 0.0 for n, t in totals.items()}
    named = {n: mixture.weights[n] for n in totals if totals[n] and n in mixture.weights}
    scale = sum(plain[n] for n in named) / (sum(named.values()) or 1)
    return plain | {n: w * scale for n, w in named.items()}


def leaf_budgets(tokens: dict[tuple[str, ...], int], mixture: Mixture) -> dict[tuple[str, ...], int]:
    """Token budget of each leaf, from the tokens it has."""
    if not tokens:
        return {}
    depth = len(next(iter(tokens)))
    totals: dict[tuple[str, ...], int] = {}
    for leaf, n in tokens.items():
        for k in range(depth + 1):
            totals[leaf[:k]] = totals.get(leaf[:k], 0) + n
    budgets = {(): min(mixture.budget_share, mixture.max_epochs) * totals[()]}
    for k in range(1, depth + 1):
        families: dict[tuple[str, ...], list] = {}
        for node in totals:
            if len(node) == k:
                families.setdefault(node[:-1], []).append(node)
        for parent, nodes in families.items():
            wants = sibling_weights({n: totals[n] for n in nodes}, mixture)
            budgets |= divide(budgets.get(parent, 0), wants, {n: mixture.max_epochs * totals[n] for n in nodes})
    return {leaf: int(budgets.get(leaf, 0) + 1e-6) for leaf in tokens}


def _order(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def _cuts(sized: DataFrame, plan: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Per leaf where its partial epoch ends: keys, epochs, below, last.

    All hashes less than ``below`` belong to it, and those up to ``last`` unless that is null.
    """
    rows = sized.join(F.broadcast(plan), keys).select(*keys, "epochs", "rest", "tokens", _order(seed, F.col("epochs")).alias("h"))
    rows = rows.withColumn("slot", F.shiftright("h", 48))
    slots = rows.groupBy(*keys, "epochs", "rest", "slot").agg(F.sum("tokens").alias("n"))
    upto = slots.withColumn("upto", F.sum("n").over(Window.partitionBy(*keys).orderBy("slot")))
    ends = upto.where("upto > rest").groupBy(*keys, "epochs", "rest").agg(F.min_by(F.struct("slot", (F.col("upto") - F.col("n")).alias("before")), "slot").alias("end"))
    ends = ends.select(*keys, "epochs", "rest", "end.slot", "end.before")
    last = rows.select(*keys, "slot", "h", "tokens").join(ends, [*keys, "slot"])
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy(*keys).orderBy("h"))
    fitting = last.withColumn("fits", running <= F.col("rest")).groupBy(*keys, "epochs", "slot").agg(F.max(F.when(F.col("fits"), F.col("h"))).alias("h"))
    # The first interval starts at the least long, so its start can't be lowered by one to serve as a last hash.
    return fitting.select(*keys, "epochs", F.shiftleft(F.col("slot").cast("long"), 48).alias("below"), F.col("h").alias("last"))


def mix(docs: DataFrame, levels: dict[str, Column], mixture: Mixture = Mixture()) -> DataFrame:
    """The chosen documents, one row per epoch: columns ``row`` (of ``docs``), ``path``, ``tokens``, ``budget`` (of the leaf) and ``epoch``.

    ``levels`` names the levels of the tree from the top, each with the column expression of its group.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    keys = [f"level_{k}" for k in range(len(levels))]
    groups = [F.coalesce(e.cast("string"), F.lit("")).alias(k) for k, e in zip(keys, levels.values())]
    tokens = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("tokens")
    sized = docs.select(*groups, "doc_id", tokens).where("tokens > 0").checkpoint()
    totals = {tuple(r[k] for k in keys): r["n"] for r in sized.groupBy(*keys).agg(F.sum("tokens").alias("n")).collect()}
    plan = [(*leaf, n // totals[leaf], n % totals[leaf], n) for leaf, n in leaf_budgets(totals, mixture).items()]
    schema = ", ".join(f"{k} string" for k in keys) + ", epochs long, rest long, budget long"
    # The plan and the cuts have one row per leaf of the tree.
    budgets = spark.createDataFrame(plan, schema)
    cuts = F.broadcast(_cuts(sized, budgets.drop("budget"), keys, mixture.seed).join(F.broadcast(budgets.select(*keys, "budget")), keys))
    rows = docs.select(*groups, "doc_id", tokens, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(cuts, keys)
    h = _order(mixture.seed, F.col("epochs"))
    times = F.col("epochs") + F.coalesce(h <= F.col("last"), h < F.col("below")).cast("long")
    chosen = rows.where("tokens > 0").withColumn("times", times).where("times > 0")
    path = F.struct(*[F.col(k).alias(name) for k, name in zip(keys, levels)]).alias("path")
    return chosen.select("row", path, "tokens", "budget", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("epoch"))


def document_levels() -> dict[str, Column]:
    """Domain, language and source of table ``documents``; the domain tells long texts from short ones."""
    domain = F.when(F.char_length("text") >= 2000, "long").otherwise("short")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(docs: DataFrame, mixture: Mixture = DOCUMENT_MIXTURE) -> DataFrame:
    """The chosen documents in their own columns, repeated once per further epoch."""
    return mix(docs, document_levels(), mixture).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen to ``DOCUMENT_MIXTURE``, with their epochs and the token budget of their source's leaf."""
    chosen = mix(read_documents(spark, folder).select("doc_id", "text", "lang", "source"), document_levels(), DOCUMENT_MIXTURE)
    return chosen.select("row.doc_id", "path.domain", "path.lang", "path.source", "tokens", "epoch", "budget")
