"""Data-quality and identity jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.labels import email_key
from freguesia.operators import quality as q
from freguesia.operators.graph import connected_components
from freguesia.plans.common import staged_tables
from freguesia.session import DEFAULT_AS_OF
from freguesia.sources.raw import read_raw, read_raw_tables


def customer_identity_clusters(stg_customers: DataFrame) -> DataFrame:
    """Customer ids grouped when linked, directly or through other ids, by a normalised email.

    ``cluster_id`` is the smallest id of the group and ``cluster_size`` its number of ids.
    """
    nodes = stg_customers.select(F.col("customer_id").alias("node")).distinct()
    edges = stg_customers.select(F.col("customer_id").alias("node"), email_key("email").alias("key"))
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def _raw_dict(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    raw = read_raw_tables(spark, tables_dir)
    return {
        "raw_customers": raw.customers,
        "raw_products": raw.products,
        "raw_orders": raw.orders,
        "raw_order_items": raw.order_items,
    }


def run_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.orphan_orders(read_raw(spark, tables_dir, "raw_orders"), read_raw(spark, tables_dir, "raw_customers"))


def run_orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.orphan_order_items(read_raw(spark, tables_dir, "raw_order_items"), read_raw(spark, tables_dir, "raw_orders"))


def run_items_unknown_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.items_unknown_product(read_raw(spark, tables_dir, "raw_order_items"), read_raw(spark, tables_dir, "raw_products"))


def run_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_keys(_raw_dict(spark, tables_dir))


def run_exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.exact_duplicate_rows(_raw_dict(spark, tables_dir))


def run_nonpositive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return q.nonpositive_amounts(raw.products, raw.orders, raw.order_items)


def run_raw_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.row_counts(_raw_dict(spark, tables_dir))


def run_raw_orders_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return q.stale_order_report(read_raw(spark, tables_dir, "raw_orders"), as_of)


def run_inactive_customer_count(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    return q.inactive_customers(read_raw(spark, tables_dir, "raw_orders"), as_of, days)


def run_order_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.status_distribution(read_raw(spark, tables_dir, "raw_orders"))


def run_order_timestamp_anomalies(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return q.timestamp_anomalies(read_raw(spark, tables_dir, "raw_orders"), as_of)


def run_shared_email_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.shared_emails(read_raw(spark, tables_dir, "raw_customers"))


def run_customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staged_tables(spark, tables_dir)
    return q.customers_without_orders(staged.customers, staged.orders)


def run_orders_before_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staged_tables(spark, tables_dir)
    return q.orders_before_signup(staged.orders, staged.customers)


def run_item_subtotal_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.subtotal_mismatches(read_raw(spark, tables_dir, "raw_order_items"))


def run_item_price_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.price_mismatches(read_raw(spark, tables_dir, "raw_order_items"), read_raw(spark, tables_dir, "raw_products"))


def run_raw_data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return q.quality_summary(raw.customers, raw.products, raw.orders, raw.order_items)


def run_customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_identity_clusters(staged_tables(spark, tables_dir).customers)
