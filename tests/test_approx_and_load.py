"""Approximate jobs stay within their error bounds; the raw load enforces declared types."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freguesia.operators.customer_stats import customer_item_stats, rfm_base
from freguesia.plans.common import staged_tables
from freguesia.plans.customers import approx_monthly_active_customers, approx_order_total_quantiles, approx_unique_products
from freguesia.plans.pipeline import load_raw_tables
from freguesia.plans.rfm import quintile_bounds
from freguesia.sources.raw import SchemaMismatchError


def test_distinct_estimates_within_five_percent(spark, sf001):
    staged = staged_tables(spark, sf001)
    exact = customer_item_stats(staged.orders, staged.order_items)
    approx = approx_unique_products(staged.orders, staged.order_items)
    joined = exact.join(approx, "customer_id", "full_outer").collect()
    for r in joined:
        allowed = max(round(0.05 * r["unique_products"]), 1)
        assert abs(r["approx_unique_products"] - r["unique_products"]) <= allowed
    monthly = approx_monthly_active_customers(staged.orders).join(
        staged.orders.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(F.countDistinct("customer_id").alias("n")),
        "order_month",
        "full_outer",
    )
    for r in monthly.collect():
        assert abs(r["approx_customers"] - r["n"]) <= 0.05 * r["n"]


def _rank_ok(values, q, v, tolerance):
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return v in values and upto >= (q - tolerance) * n and below <= (q + tolerance) * n


def test_quantiles_within_rank_error(spark, sf001):
    staged = staged_tables(spark, sf001)
    totals = [r[0] for r in staged.orders.where(F.col("order_total").isNotNull()).select("order_total").collect()]
    for r in approx_order_total_quantiles(staged.orders).collect():
        assert _rank_ok(totals, r["quantile"], r["value"], 0.001)
    base = rfm_base(staged.orders, "2025-01-01 00:00:00")
    bounds = quintile_bounds(base).collect()
    assert len(bounds) == 12
    for r in bounds:
        values = [float(x[0]) for x in base.select(r["metric"]).collect() if x[0] is not None]
        assert _rank_ok(values, r["quantile"], r["value"], 0.01)


def test_raw_load_rejects_a_mistyped_column(spark, scratch_dir, sf0001):
    folder = os.path.join(scratch_dir, "mistyped")
    for name in ("raw_customers", "raw_products", "raw_order_items"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    orders = spark.read.parquet(f"{sf0001}/raw_orders.parquet").withColumn("total", F.col("total").cast("string"))
    orders.write.mode("overwrite").parquet(f"{folder}/raw_orders.parquet")
    with pytest.raises(SchemaMismatchError):
        load_raw_tables(spark, folder, table_prefix="mistyped_")


def test_raw_load_counts_and_rerun(spark, sf0001):
    first = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in load_raw_tables(spark, sf0001, "load_").collect()}
    second = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in load_raw_tables(spark, sf0001, "load_").collect()}
    assert first == second
    assert all(a == b for a, b in first.values())
    assert spark.table("load_raw_orders").count() == first["raw_orders"][0]
