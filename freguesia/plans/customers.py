"""Per-customer statistics jobs and their approximate, sketch-based counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.operators.customer_stats import customer_item_stats, customer_order_stats, customer_product_units
from freguesia.plans.common import staged_order_items, staged_orders
from freguesia.session import DEFAULT_AS_OF

# Relative standard error of the distinct-count sketches (HyperLogLog++); the estimates stay
# within 5% of the exact counts with a wide margin.
DISTINCT_RSD = 0.01
# Logarithm of a full sketch's registers per customer (0.8% standard error); with few products a sketch is small.
SKETCH_SIZE = 14


def approx_unique_products(stg_orders: DataFrame, stg_order_items: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct products per customer with a matched line, from one sketch per customer.

    Unlike the exact count it needs no shuffle of (customer, product) pairs: the sketches are
    built map-side and merged per customer.
    """
    orders = stg_orders.select("order_id", "customer_id")
    lines = stg_order_items.select("order_id", "product_id")
    return (
        orders.join(lines, "order_id")
        .groupBy("customer_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", size)).alias("approx_unique_products"))
    )


def approx_order_total_quantiles(stg_orders: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the non-NULL order totals."""
    sketch = stg_orders.where(F.col("order_total").isNotNull()).agg(
        F.percentile_approx("order_total", list(quantiles), accuracy).alias("values")
    )
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("values").alias("value")))
    ).select(F.col("col.quantile").alias("quantile"), F.col("col.value").alias("value"))


def approx_monthly_active_customers(stg_orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per order month (all statuses)."""
    return (
        stg_orders.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )


def run_customer_order_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_order_stats(staged_orders(spark, tables_dir), as_of)


def run_customer_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_item_stats(staged_orders(spark, tables_dir), staged_order_items(spark, tables_dir))


def run_customer_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per (customer, product) over lines matched to staged orders of every status."""
    return customer_product_units(staged_orders(spark, tables_dir), staged_order_items(spark, tables_dir))


def run_approx_unique_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_products(staged_orders(spark, tables_dir), staged_order_items(spark, tables_dir))


def run_approx_order_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_order_total_quantiles(staged_orders(spark, tables_dir))


def run_approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_active_customers(staged_orders(spark, tables_dir))
