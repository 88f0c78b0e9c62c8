"""The size-checked dimension join broadcasts only under its row limit, with the same result."""

from __future__ import annotations

import os

from freguesia.operators.joins import join_dimension
from freguesia.sources import raw


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_both_paths_agree(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # A hot product on most lines, as on real order data.
        facts = spark.createDataFrame([(i, 7 if i % 3 else i % 11) for i in range(300)], "line long, product_id long")
        dim = spark.createDataFrame([(p, f"cat{p % 4}") for p in range(10)], "product_id long, categoria string")
        small = join_dimension(facts, dim, "product_id", "left")
        large = join_dimension(facts, dim, "product_id", "left", max_broadcast_rows=5)
        assert "BroadcastHashJoin" in plan_of(small)
        assert "BroadcastHashJoin" not in plan_of(large)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_larger_tables_get_more_tasks_not_larger_ones(spark, sf001, monkeypatch):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    before = {name: spark.conf.get(name, None) for name in names}
    monkeypatch.setattr(raw, "TASK_BYTES", 20_000)
    try:
        lines = raw.read_raw(spark, sf001, "raw_order_items")
        size = os.path.getsize(f"{sf001}/raw_order_items.parquet")
        assert lines.rdd.getNumPartitions() >= size // 20_000
        assert [spark.conf.get(name) for name in names] == ["20000", "20000", str(2 * size // 20_000)]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
