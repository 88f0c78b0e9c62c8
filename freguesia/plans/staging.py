"""Staging jobs: publish the staged views and quarantine what staging drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.operators.staging import completed_orders, rejected_rows
from freguesia.plans.common import Staged, staged_tables
from freguesia.sources.raw import read_raw
from freguesia.sources.sinks import overwrite_table, publish_view


def publish_staging(spark: SparkSession, tables_dir: str) -> Staged:
    """Publish ``stg_customers``, ``stg_orders`` and ``stg_order_items`` as session views."""
    staged = staged_tables(spark, tables_dir)
    publish_view(staged.customers, "stg_customers")
    publish_view(staged.orders, "stg_orders")
    publish_view(staged.order_items, "stg_order_items")
    return staged


def run_stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_staging(spark, tables_dir).customers


def run_stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_staging(spark, tables_dir).orders


def run_stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_staging(spark, tables_dir).order_items


def run_completed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completed_orders(publish_staging(spark, tables_dir).orders)


def staging_rejects(raw_customers: DataFrame, raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Every raw row staging drops, with its table and the first failing rule."""
    return (
        rejected_rows(raw_customers, "raw_customers")
        .unionByName(rejected_rows(raw_orders, "raw_orders"))
        .unionByName(rejected_rows(raw_order_items, "raw_order_items"))
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def run_staging_rejects(spark: SparkSession, tables_dir: str, quarantine_table: str = "staging_quarantine") -> DataFrame:
    """Write the rejected raw rows to the quarantine table and count them per table and reason."""
    rejects = staging_rejects(
        read_raw(spark, tables_dir, "raw_customers"),
        read_raw(spark, tables_dir, "raw_orders"),
        read_raw(spark, tables_dir, "raw_order_items"),
    )
    return reject_counts(overwrite_table(rejects, quarantine_table))
