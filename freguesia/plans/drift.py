"""How far the churn features have moved since a model was trained."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.plans.churn import FEATURE_COLUMNS
from freguesia.plans.common import staged_tables
from freguesia.plans.forecast import snapshot
from freguesia.session import DEFAULT_AS_OF, as_of_text, checkpoint_root


def feature_drift(before: DataFrame, after: DataFrame, features: list[str]) -> DataFrame:
    """Both means of each feature, and the largest difference between its cumulative shares (Kolmogorov-Smirnov).

    NULL counts as 0; without rows on either side all three figures are NULL. Rows are counted by value before they
    are shuffled. The cumulative counts run over ranges of values side by side: each range is summed up on its own and
    then starts from the total of the ranges before it.
    """
    spark = before.sparkSession
    checkpoint_root(spark)

    def counted(rows: DataFrame, is_before: int) -> DataFrame:
        filled = rows.select([F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
        one = F.lit(1).cast("long")
        return filled.unpivot([], features, "feature", "value").select("feature", "value", (one * is_before).alias("before"), (one * (1 - is_before)).alias("after"))

    sides = ["before", "after"]
    values = counted(before, 1).unionByName(counted(after, 0)).groupBy("feature", "value").agg(*[F.sum(c).alias(c) for c in sides])
    # Range bounds come from a sample, so the ranges are kept rather than worked out twice.
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = values.repartitionByRange(n_ranges, "feature", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    totals = placed.groupBy("feature", "range").agg(*[F.sum(c).alias(f"{c}_n") for c in sides], *[F.sum(F.col(c) * F.col("value")).alias(f"{c}_sum") for c in sides])
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = totals.select(
        "feature",
        "range",
        *[F.coalesce(F.sum(f"{c}_n").over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in sides],
        *[F.sum(f"{c}_n").over(whole).alias(f"{c}_n") for c in sides],
        *[F.try_divide(F.sum(f"{c}_sum").over(whole), F.sum(f"{c}_n").over(whole)).alias(f"{c}_mean") for c in sides],
    )
    upto = Window.partitionBy("feature", "range").orderBy("value")
    share = lambda c: F.try_divide(F.col(f"{c}_earlier") + F.col(f"{c}_upto"), F.col(f"{c}_n"))
    found = (
        placed.select("feature", "range", *[F.sum(c).over(upto).alias(f"{c}_upto") for c in sides])
        .join(ranges, ["feature", "range"])
        .groupBy("feature")
        .agg(F.first("before_mean").alias("trained_mean"), F.first("after_mean").alias("current_mean"), F.max(F.abs(share("after") - share("before"))).alias("distance"))
    )
    both = F.col("distance").isNotNull()
    names = spark.createDataFrame([(c,) for c in features], "feature string")
    return names.join(found, "feature", "left").select("feature", *[F.when(both, F.col(c)).alias(c) for c in ("trained_mean", "current_mean", "distance")])


def run_churn_feature_drift(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, trained_at=None) -> DataFrame:
    """Drift between ``trained_at``, by default 30 days before ``as_of``, and ``as_of``."""
    staged = staged_tables(spark, tables_dir)
    trained_at = trained_at or _dt.datetime.fromisoformat(as_of_text(as_of)) - _dt.timedelta(days=30)
    return feature_drift(snapshot(staged, trained_at), snapshot(staged, as_of), FEATURE_COLUMNS)
