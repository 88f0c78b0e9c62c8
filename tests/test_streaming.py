"""Streaming jobs: arrival in several files, a stop and a restart give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freguesia.plans.common import staged_tables
from freguesia.operators.customer_stats import customer_item_stats, customer_order_stats
from freguesia.sources.raw import read_raw
from freguesia.sources.schemas import RAW_SCHEMAS
from freguesia.streaming import jobs, sinks

from compare import spark_rows
from fixtures import ts

AS_OF = "2025-01-01 00:00:00"


def split_into_files(spark, source_dir, target_dir, name, parts, first, after=0):
    """Cut a raw table into ``parts`` files and add those after number ``after`` and up to ``first``."""
    df = read_raw(spark, source_dir, name).withColumn("__part", F.abs(F.xxhash64(*[F.col(c) for c in read_raw(spark, source_dir, name).columns])) % parts)
    for p in range(after, first):
        df.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(f"{target_dir}/{name}.parquet")


@pytest.fixture()
def stream_dirs(scratch_dir, request):
    base = os.path.join(scratch_dir, "stream-" + request.node.name.replace("[", "-").rstrip("]"))
    return os.path.join(base, "input"), os.path.join(base, "state")


def test_customer_stats_resume_after_stop(spark, sf0001, stream_dirs):
    source, state = stream_dirs
    for name in ("raw_orders", "raw_order_items"):
        split_into_files(spark, sf0001, source, name, 4, 2)
    jobs._run(jobs.start_customer_order_stats(spark, source, state + "/orders", max_files_per_trigger=1))
    jobs._run(jobs.start_customer_item_stats(spark, source, state + "/items", max_files_per_trigger=1))
    # The rest of the data arrives after a stop; the jobs restart from their checkpoints.
    for name in ("raw_orders", "raw_order_items"):
        df = read_raw(spark, sf0001, name)
        df = df.withColumn("__part", F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % 4)
        for p in (2, 3):
            df.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")
    jobs._run(jobs.start_customer_order_stats(spark, source, state + "/orders", max_files_per_trigger=1))
    jobs._run(jobs.start_customer_item_stats(spark, source, state + "/items", max_files_per_trigger=1))
    staged = staged_tables(spark, sf0001)
    assert spark_rows(jobs.read_customer_order_stats(spark, state + "/orders", AS_OF)) == spark_rows(customer_order_stats(staged.orders, AS_OF))
    assert spark_rows(jobs.read_customer_item_stats(spark, state + "/items")) == spark_rows(customer_item_stats(staged.orders, staged.order_items))


def test_order_ingest_counts_each_row_once_after_restart(spark, sf0001, stream_dirs):
    source, state = stream_dirs
    split_into_files(spark, sf0001, source, "raw_orders", 3, 1)
    jobs._run(jobs.start_order_ingest(spark, source, state, max_files_per_trigger=1))
    jobs._run(jobs.start_order_ingest(spark, source, state, max_files_per_trigger=1))
    df = read_raw(spark, sf0001, "raw_orders")
    df = df.withColumn("__part", F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % 3)
    for p in (1, 2):
        df.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(f"{source}/raw_orders.parquet")
    jobs._run(jobs.start_order_ingest(spark, source, state, max_files_per_trigger=1))
    staged = staged_tables(spark, sf0001).orders
    assert spark_rows(jobs.read_ingested_orders(spark, state)) == spark_rows(staged)
    raw = df.drop("__part")
    assert jobs.read_quarantined_orders(spark, state).count() == raw.count() - staged.count()


@pytest.mark.parametrize(
    "table, start, read, whole",
    [
        ("raw_orders", jobs.start_daily_revenue, jobs.read_daily_revenue, jobs.run_streaming_daily_revenue),
        ("raw_orders", jobs.start_rfm_state, lambda s, b: jobs.read_rfm_segment_counts(s, b, AS_OF), jobs.run_streaming_rfm_segment_counts),
        ("raw_orders", jobs.start_order_pauses, lambda s, b: jobs.read_overdue_alerts(s, b, AS_OF), jobs.run_reorder_overdue_alerts),
        ("raw_orders", jobs.start_purchase_bursts, jobs.read_purchase_bursts, jobs.run_purchase_bursts),
        ("raw_order_items", jobs.start_item_enrichment, jobs.read_enriched_items, jobs.run_streaming_item_enrichment),
    ],
    ids=["daily_revenue", "rfm_state", "overdue_alerts", "purchase_bursts", "item_enrichment"],
)
def test_resumed_job_equals_one_run(spark, sf0001, stream_dirs, table, start, read, whole):
    source, state = stream_dirs
    read_raw(spark, sf0001, "raw_products").write.parquet(f"{source}/raw_products.parquet")
    for after, first in ((0, 1), (1, 3)):
        split_into_files(spark, sf0001, source, table, 3, first, after)
        jobs._run(start(spark, source, state, max_files_per_trigger=1))
    assert spark_rows(read(spark, state)) == spark_rows(whole(spark, sf0001))


def orders_file(spark, folder, rows):
    """Made-up orders (order, customer, time)."""
    whole = [(order, customer, None, None, ts(time)) for order, customer, time in rows]
    spark.createDataFrame(whole, RAW_SCHEMAS["raw_orders"]).coalesce(1).write.mode("append").parquet(f"{folder}/raw_orders.parquet")


def test_alerts_are_raised_and_corrected_by_late_orders(spark, stream_dirs):
    source, state = stream_dirs
    alerts = lambda as_of: {tuple(map(str, r)) for r in jobs.read_overdue_alerts(spark, state, as_of).drop("due_at").collect()}
    orders_file(spark, source, [(1, 1, "2024-01-01 00:00:00"), (2, 1, "2024-03-01 00:00:00"), (3, 2, "2024-01-01 00:00:00"), (4, 2, "2024-02-01 00:00:00"), (5, 3, None)])
    jobs._run(jobs.start_order_pauses(spark, source, state))
    first = {("1", "2024-01-01 00:00:00", "2024-03-01 00:00:00"), ("2", "2024-01-01 00:00:00", "2024-02-01 00:00:00")}
    assert alerts("2024-03-02 23:59:59") == first
    assert alerts("2024-03-03 00:00:00") == first | {("2", "2024-02-01 00:00:00", "None")}
    # A late order splits one pause, and another ends before it is an alert.
    orders_file(spark, source, [(6, 1, "2024-01-20 00:00:00"), (7, 2, "2024-01-31 23:59:59")])
    jobs._run(jobs.start_order_pauses(spark, source, state))
    assert alerts("2024-03-02 23:59:59") == {("1", "2024-01-20 00:00:00", "2024-03-01 00:00:00")}


def test_a_late_order_joins_two_bursts(spark, stream_dirs):
    source, state = stream_dirs
    orders_file(spark, source, [(1, 1, "2024-01-01 00:00:00"), (1, 1, "2024-01-01 09:00:00"), (2, 1, "2024-01-02 09:00:00"), (3, 1, "2024-01-04 00:00:00"), (4, 1, "2024-01-04 05:00:00"), (5, 2, "2024-01-04 05:00:00")])
    jobs._run(jobs.start_purchase_bursts(spark, source, state))
    bursts = lambda: {(str(r["burst_start"]), str(r["burst_end"]), r["orders"]) for r in jobs.read_purchase_bursts(spark, state).collect()}
    assert bursts() == {("2024-01-01 00:00:00", "2024-01-02 09:00:00", 2), ("2024-01-04 00:00:00", "2024-01-04 05:00:00", 2)}
    orders_file(spark, source, [(6, 1, "2024-01-03 05:00:00")])
    jobs._run(jobs.start_purchase_bursts(spark, source, state))
    assert bursts() == {("2024-01-01 00:00:00", "2024-01-04 05:00:00", 5)}


def test_snapshots_do_not_change_results(spark, sf0001, stream_dirs, monkeypatch):
    source, state = stream_dirs
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    for name in ("raw_orders", "raw_order_items"):
        split_into_files(spark, sf0001, source, name, 3, 3)
    jobs._run(jobs.start_customer_order_stats(spark, source, state + "/orders", max_files_per_trigger=1))
    jobs._run(jobs.start_customer_item_stats(spark, source, state + "/items", max_files_per_trigger=1))

    def results():
        return [spark_rows(jobs.read_customer_order_stats(spark, state + "/orders", AS_OF)), spark_rows(jobs.read_customer_item_stats(spark, state + "/items"))]

    assert sinks.latest_snapshot(spark, state + "/orders/output") == 1
    with_snapshots = results()
    monkeypatch.setattr(sinks, "latest_snapshot", lambda spark, out_dir: None)
    assert with_snapshots == results()


def test_state_is_kept_in_rocksdb(spark, sf0001, stream_dirs):
    _, state = stream_dirs
    before = spark.conf.get(sinks.STATE_STORE, None)
    query = jobs.start_daily_revenue(spark, sf0001, state)
    jobs._run(query)
    assert any(name.startswith("rocksdb") for name in query.lastProgress.stateOperators[0].customMetrics)
    assert spark.conf.get(sinks.STATE_STORE, None) == before


def test_tasks_of_the_joined_streams_grow_with_the_tables(spark, sf0001, stream_dirs, monkeypatch):
    _, state = stream_dirs
    before = spark.conf.get(sinks.SHUFFLE_PARTITIONS)
    monkeypatch.setattr(jobs, "STATE_BYTES", sum(os.path.getsize(f"{sf0001}/{name}.parquet") for name in ("raw_orders", "raw_order_items")) // 7)
    query = jobs.start_customer_item_stats(spark, sf0001, state)
    jobs._run(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 7
    assert spark.conf.get(sinks.SHUFFLE_PARTITIONS) == before
    staged = staged_tables(spark, sf0001)
    assert spark_rows(jobs.read_customer_item_stats(spark, state)) == spark_rows(customer_item_stats(staged.orders, staged.order_items))
