"""Seeded stratified train/test split with exact class quotas.

``DataFrame.sampleBy`` draws each row independently, so the held-out count varies with the seed
and the partitioning. Here exactly t = ceil(fraction * n) rows are held out and shared between the classes in
proportion to their size. The rows of each class are taken in the order of a seeded hash of their values, so
the same seed and input give the same split at any partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.operators.ranking import global_rank
from freguesia.session import checkpoint_root


def class_quotas(class_counts: dict, test_fraction: float) -> dict:
    """Held-out rows per class: the whole part of its share of all held-out rows, and one more by largest remainder."""
    n = sum(class_counts.values())
    test_rows = math.ceil(Fraction(test_fraction).limit_denominator(1_000_000) * n)
    quotas = {c: test_rows * k // n for c, k in class_counts.items()}
    by_remainder = sorted(class_counts, key=lambda c: (-(test_rows * class_counts[c] % n), str(c)))
    for c in by_remainder[: test_rows - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label_col: str,
    id_col: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` = 'test' or 'train'. Fails when a class has fewer than two rows.

    Only the per-class row counts (one row per class) reach the driver. The rows are stored first, since counting, finding
    range bounds and ranking each go over all of them and ``df`` may be costly to make.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    counts = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2 or min(counts.values()) < 2:
        raise ValueError(f"stratified split needs two classes with at least two rows each, got {counts}")
    quotas = class_quotas(counts, test_fraction)
    others = [c for c in df.columns if c not in (label_col, id_col)]
    draw = F.xxhash64(F.lit(seed), F.col(id_col), *[F.col(c) for c in others])
    order = [F.col(label_col).asc(), F.col("__draw").asc(), F.col(id_col).asc(), *[F.col(c).asc() for c in others]]
    ranked = global_rank(df.withColumn("__draw", draw), order, "__rank")
    # Classes occupy consecutive ranks in label order; a row is held out within its class quota.
    offset, start, quota = 0, None, None
    for label in sorted(counts):
        cond = F.col(label_col) == F.lit(label)
        start = F.when(cond, F.lit(offset)) if start is None else start.when(cond, F.lit(offset))
        quota = F.when(cond, F.lit(quotas[label])) if quota is None else quota.when(cond, F.lit(quotas[label]))
        offset += counts[label]
    held_out = (F.col("__rank") - start) <= quota
    return ranked.withColumn(split_col, F.when(held_out, F.lit("test")).otherwise(F.lit("train"))).drop("__draw", "__rank")
