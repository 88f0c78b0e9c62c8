"""Churn features, the churn label and churn-rate reports.

One feature row per staged customer row (a re-registered id appears once per registration).
The label ``is_churned`` is a threshold on ``days_since_last_order``, which is also one of the
features: a model trained on all ten only relearns the threshold. ``plans.model`` therefore also
offers a model without that feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.dates import elapsed_days, month_start
from freguesia.functions.labels import churn_flag
from freguesia.operators.customer_stats import customer_item_stats, customer_order_stats
from freguesia.plans.common import staged_tables
from freguesia.plans.rfm import mart_rfm
from freguesia.session import DEFAULT_AS_OF

FEATURE_COLUMNS = [
    "customer_age_days",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "days_since_last_order",
    "cancelled_orders",
    "returned_orders",
    "completed_orders",
    "total_items",
    "unique_products",
]
CHURN_FEATURE_COLUMNS = ["customer_id", *FEATURE_COLUMNS, "is_churned"]

# Days since the last order for a customer who never ordered. A fill value, not a cap.
NO_ORDER_DAYS = 999


def churn_features(
    stg_customers: DataFrame,
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    as_of,
    churn_days: int = 30,
    keep: list[str] | None = None,
) -> DataFrame:
    """The ten churn features and the label for every staged customer row.

    Orders and lines are aggregated per customer first and joined afterwards (both aggregates
    come out hash-partitioned on ``customer_id``, so only the customer rows are shuffled for the
    joins). ``keep`` carries extra staged-customer columns through.
    """
    orders = customer_order_stats(stg_orders, as_of)
    items = customer_item_stats(stg_orders, stg_order_items)
    days = F.coalesce(F.col("days_since_last_order"), F.lit(NO_ORDER_DAYS).cast("long"))
    zero = F.lit(0).cast("long")
    return (
        stg_customers.select("customer_id", "signup_date", *[c for c in keep or [] if c != "signup_date"])
        .join(orders, "customer_id", "left")
        .join(items, "customer_id", "left")
        .select(
            "customer_id",
            elapsed_days("signup_date", as_of).alias("customer_age_days"),
            F.coalesce("total_orders", zero).alias("total_orders"),
            F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
            F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
            days.alias("days_since_last_order"),
            F.coalesce("cancelled_orders", zero).alias("cancelled_orders"),
            F.coalesce("returned_orders", zero).alias("returned_orders"),
            F.coalesce("completed_orders", zero).alias("completed_orders"),
            F.coalesce("total_items", zero).alias("total_items"),
            F.coalesce("unique_products", zero).alias("unique_products"),
            churn_flag(days, churn_days).alias("is_churned"),
            *(keep or []),
        )
    )


def _rate(churned: F.Column, rows: F.Column) -> F.Column:
    return F.try_divide(churned.cast("double") * 100.0, rows)


def churn_rate(features: DataFrame) -> DataFrame:
    """Customer rows, churned rows and the churn percentage (NULL without rows)."""
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("is_churned"), F.lit(0)).cast("long").alias("churned"),
    ).withColumn("churn_pct", _rate(F.col("churned"), F.col("customers")))


def churn_rate_by_threshold(features: DataFrame, thresholds: tuple[int, ...] = (30, 60, 90, 180)) -> DataFrame:
    """Churn share under several inactivity thresholds, all counted in one pass."""
    counted = features.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.col("days_since_last_order") > t).alias(f"over_{t}") for t in thresholds],
    )
    stacked = ", ".join(f"{t}, over_{t}" for t in thresholds)
    return counted.selectExpr("customers", f"stack({len(thresholds)}, {stacked}) AS (threshold_days, churned)").select(
        F.col("threshold_days").cast("int"),
        "customers",
        "churned",
        _rate(F.col("churned"), F.col("customers")).alias("churn_pct"),
    )


def with_rfm_segment(features: DataFrame, mart: DataFrame) -> DataFrame:
    """Churn feature rows with the segment and total score of their customer (NULL when unscored)."""
    return features.join(mart.select("customer_id", "segment", "rfm_total"), "customer_id", "left")


def churn_rate_by_segment(features: DataFrame, mart: DataFrame) -> DataFrame:
    """Churn rate of customer rows per RFM segment, unscored customers as the NULL segment."""
    return (
        with_rfm_segment(features, mart)
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("is_churned").cast("long").alias("churned"))
        .withColumn("churn_pct", _rate(F.col("churned"), F.col("customers")))
    )


def signup_cohort_churn(features_with_signup: DataFrame) -> DataFrame:
    """Per signup-month cohort: rows, churned rows, churn percentage and mean spend."""
    return (
        features_with_signup.withColumn("cohort_month", month_start("signup_date"))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("is_churned").cast("long").alias("churned"),
            F.sum(F.col("total_spent").cast("decimal(18,2)")).alias("__spent"),
        )
        .select(
            "cohort_month",
            "customers",
            "churned",
            _rate(F.col("churned"), F.col("customers")).alias("churn_pct"),
            F.try_divide(F.col("__spent").cast("double"), F.col("customers")).alias("avg_total_spent"),
        )
    )


# Jobs over a folder of raw tables.


def build_churn_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, keep: list[str] | None = None) -> DataFrame:
    staged = staged_tables(spark, tables_dir)
    return churn_features(staged.customers, staged.orders, staged.order_items, as_of, keep=keep)


def run_churn_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return build_churn_features(spark, tables_dir, as_of)


def run_churn_rate(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return churn_rate(build_churn_features(spark, tables_dir, as_of))


def run_churn_rate_by_threshold(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return churn_rate_by_threshold(build_churn_features(spark, tables_dir, as_of))


def run_churn_rate_by_rfm_segment(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    staged = staged_tables(spark, tables_dir)
    features = churn_features(staged.customers, staged.orders, staged.order_items, as_of)
    return churn_rate_by_segment(features, mart_rfm(staged.orders, as_of))


def run_customer_profile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    staged = staged_tables(spark, tables_dir)
    features = churn_features(staged.customers, staged.orders, staged.order_items, as_of)
    return with_rfm_segment(features, mart_rfm(staged.orders, as_of)).select(
        *CHURN_FEATURE_COLUMNS, "segment", "rfm_total"
    )


def run_signup_cohort_churn(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return signup_cohort_churn(build_churn_features(spark, tables_dir, as_of, keep=["signup_date"]))
