"""Loading the raw tables and their staged forms for a job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from freguesia.operators.staging import stage_customers, stage_order_items, stage_orders
from freguesia.sources.raw import read_raw


class Staged(NamedTuple):
    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame


def staged_tables(spark: SparkSession, tables_dir: str) -> Staged:
    """The three staged tables over the raw files in ``tables_dir``, lazily."""
    return Staged(
        customers=stage_customers(read_raw(spark, tables_dir, "raw_customers")),
        orders=stage_orders(read_raw(spark, tables_dir, "raw_orders")),
        order_items=stage_order_items(read_raw(spark, tables_dir, "raw_order_items")),
    )


def staged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_orders(read_raw(spark, tables_dir, "raw_orders"))


def staged_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_order_items(read_raw(spark, tables_dir, "raw_order_items"))


def staged_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_customers(read_raw(spark, tables_dir, "raw_customers"))
