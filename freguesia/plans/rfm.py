"""RFM (recency, frequency, monetary) scoring, segmentation and its reports.

By default the recency score ranks ``recency_days`` ascending, so the most recent buyers get
score 1 while the segment rules treat 4-5 as good: a frequent buyer who ordered yesterday lands
in 'Em Risco'. That is the established definition of this mart and stays the default;
``recent_scores_high=True`` ranks descending instead, giving the most recent buyers score 5.

Quintiles are ranked with ties broken by customer id and NULLs last, so every run gives the same
scores. The three metrics are ranked together, distributed (see ``operators.ranking``).
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.labels import rfm_segment
from freguesia.functions.money import cent_sum
from freguesia.operators.customer_stats import rfm_base
from freguesia.operators.ranking import add_tiles
from freguesia.plans.common import staged_orders
from freguesia.session import DEFAULT_AS_OF, as_of_text
from freguesia.sources.sinks import overwrite_table

log = logging.getLogger(__name__)

RFM_COLUMNS = [
    "customer_id",
    "last_order_date",
    "frequency",
    "monetary",
    "recency_days",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "segment",
]


def score_rfm(base: DataFrame, recent_scores_high: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Quintile scores, their total and the segment for an ``rfm_base`` frame."""
    recency = F.col("recency_days")
    metrics = {
        "r_score": -recency if recent_scores_high else recency,
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scored = add_tiles(base, 5, metrics, "customer_id", num_partitions)
    return scored.select(
        "customer_id",
        "last_order_date",
        "frequency",
        "monetary",
        "recency_days",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("rfm_total"),
        rfm_segment("r_score", "f_score").alias("segment"),
    )


def mart_rfm(stg_orders: DataFrame, as_of, recent_scores_high: bool = False) -> DataFrame:
    """Every customer with a delivered order (known to the customer table or not), scored."""
    return score_rfm(rfm_base(stg_orders, as_of), recent_scores_high)


def segment_counts(mart: DataFrame) -> DataFrame:
    """Customers per non-empty segment, largest first."""
    return (
        mart.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("segment").asc())
    )


def score_matrix(mart: DataFrame) -> DataFrame:
    """Customers per (recency, frequency) score cell, with the segment the cell maps to."""
    return (
        mart.groupBy("r_score", "f_score")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("segment", rfm_segment("r_score", "f_score"))
    )


def segment_profile(mart: DataFrame) -> DataFrame:
    """Size, mean recency, frequency and spend, and total spend per segment."""
    return mart.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        cent_sum("monetary").alias("total_monetary"),
    )


def rfm_snapshot(stg_orders: DataFrame, at) -> DataFrame:
    """The RFM mart as it stood at ``at``: only orders placed by then, scored at that time."""
    cut = F.lit(as_of_text(at)).cast("timestamp_ntz")
    return mart_rfm(stg_orders.where(F.col("order_date") <= cut), at)


def segment_migration(stg_orders: DataFrame, t1, t2) -> DataFrame:
    """Customers per (segment at t1, segment at t2); a customer absent from a snapshot has NULL."""
    before = rfm_snapshot(stg_orders, t1).select("customer_id", F.col("segment").alias("from_segment"))
    after = rfm_snapshot(stg_orders, t2).select("customer_id", F.col("segment").alias("to_segment"))
    return (
        before.join(after, "customer_id", "full_outer")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def quintile_bounds(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 20/40/60/80% boundaries of recency, frequency and monetary value.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so the cost does not
    grow with a hot customer or with the number of distinct values. The rank error is at most
    1/accuracy of the row count.
    """
    quantiles = [0.2, 0.4, 0.6, 0.8]
    metrics = ["recency_days", "frequency", "monetary"]
    sketches = base.agg(*[F.percentile_approx(F.col(m).cast("double"), quantiles, accuracy).alias(m) for m in metrics])
    stacked = sketches.selectExpr(f"stack({len(metrics)}, {', '.join(f"'{m}', {m}" for m in metrics)}) AS (metric, values)")
    return stacked.select(
        "metric",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("values").alias("value"))),
    ).select("metric", F.col("col.quantile").alias("quantile"), F.col("col.value").alias("value"))


# Jobs over a folder of raw tables.


def run_rfm_base(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rfm_base(staged_orders(spark, tables_dir), as_of)


def run_mart_rfm(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, table: str = "mart_rfm") -> DataFrame:
    """Score all customers, overwrite the ``mart_rfm`` table as a snapshot at ``as_of``."""
    written = overwrite_table(mart_rfm(staged_orders(spark, tables_dir), as_of), table)
    log.info("RFM segments: %s", {r["segment"]: r["customers"] for r in segment_counts(written).collect()})
    return written


def run_mart_rfm_recent_high(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return mart_rfm(staged_orders(spark, tables_dir), as_of, recent_scores_high=True)


def run_rfm_segment_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_counts(mart_rfm(staged_orders(spark, tables_dir), as_of))


def run_rfm_score_matrix(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return score_matrix(mart_rfm(staged_orders(spark, tables_dir), as_of))


def run_rfm_segment_profile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_profile(mart_rfm(staged_orders(spark, tables_dir), as_of))


def run_rfm_segment_migration(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, t1=None) -> DataFrame:
    """Segment moves from ``t1`` (default 30 days before ``as_of``) to ``as_of``."""
    t2 = _dt.datetime.fromisoformat(as_of_text(as_of))
    start = t1 if t1 is not None else t2 - _dt.timedelta(days=30)
    return segment_migration(staged_orders(spark, tables_dir), start, t2)


def run_approx_rfm_quintile_bounds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quintile_bounds(rfm_base(staged_orders(spark, tables_dir), as_of))
