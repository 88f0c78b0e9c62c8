"""RFM and churn features on the hand-made edge tables, with expected rows worked out by hand."""

from __future__ import annotations

import os

import pytest

from freguesia.operators.quality import exact_duplicates
from freguesia.plans.churn import CHURN_FEATURE_COLUMNS, build_churn_features
from freguesia.plans.rfm import run_mart_rfm
from freguesia.plans.quality import run_orphan_order_items, run_raw_data_quality_summary

from fixtures import EDGE_AS_OF, edge_tables, write_tables


@pytest.fixture(scope="module")
def edge_dir(spark, scratch_dir):
    return write_tables(spark, os.path.join(scratch_dir, "edge"), edge_tables())


def test_mart_rfm_edge_rows(spark, edge_dir):
    got = {
        r["customer_id"]: (r["frequency"], r["monetary"], r["recency_days"], r["r_score"], r["f_score"], r["m_score"], r["rfm_total"], r["segment"])
        for r in run_mart_rfm(spark, edge_dir, EDGE_AS_OF, table="edge_mart_rfm").collect()
    }
    assert got == {
        1: (2, 150.0, 1, 1, 5, 2, 8, "Em Risco"),
        2: (1, 200.0, 30, 2, 1, 3, 6, "Perdido"),
        3: (1, 30.0, 31, 3, 1, 1, 5, "Potencial"),
        4: (1, 80.0, 180, 5, 2, 1, 8, "Cliente Recente"),
        5: (1, 500.0, 10, 1, 3, 4, 8, "Em Risco"),
        99: (1, None, 90, 4, 4, 5, 13, "Campiao"),
    }


def test_churn_features_edge_rows(spark, edge_dir):
    rows = build_churn_features(spark, edge_dir, EDGE_AS_OF).select(*CHURN_FEATURE_COLUMNS).collect()
    got = {r["customer_id"]: tuple(r)[1:] for r in rows}
    assert got == {
        1: (181, 2, 150.0, 75.0, 1, 0, 0, 2, 6, 2, 0),
        2: (181, 1, 200.0, 200.0, 30, 0, 0, 1, 1, 0, 0),
        3: (181, 1, 30.0, 30.0, 31, 0, 0, 1, 0, 0, 1),
        4: (181, 2, 100.0, 50.0, 5, 1, 0, 1, 2, 1, 0),
        6: (181, 0, 0.0, 0.0, 999, 0, 0, 0, 0, 0, 1),
        7: (181, 2, 10.0, 10.0, 29, 0, 1, 0, 0, 0, 0),
    }


def test_planted_violations_are_found(spark, edge_dir):
    orphans = [r["item_id"] for r in run_orphan_order_items(spark, edge_dir).collect()]
    assert orphans == [7]
    summary = {(r["check_name"], r["table_name"]): r["failing_rows"] for r in run_raw_data_quality_summary(spark, edge_dir).collect()}
    assert summary[("null_key", "raw_customers")] == 1
    assert summary[("null_key", "raw_orders")] == 1
    assert summary[("orphan_reference", "raw_orders")] == 1
    assert summary[("orphan_reference", "raw_order_items")] == 1
    assert summary[("bad_amount", "raw_orders")] == 2
    assert summary[("unknown_product", "raw_order_items")] == 0
    assert len(summary) == 13


def test_repeated_rows_are_grouped_after_the_shuffle_only(spark):
    """The task that reads a large row group must not hold all of its rows."""
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (None, None), (None, None), (None, None), (2, None)], "id long, name string")
    repeated = exact_duplicates(rows, "t")
    assert [tuple(r) for r in repeated.collect()] == [("t", 2, 3)]
    plan = repeated._jdf.queryExecution().executedPlan().toString().splitlines()
    steps = [line.strip(" :+-").split("(")[0].split(" ")[0] for line in reversed(plan)]
    shuffle = next(i for i, step in enumerate(steps) if step == "Exchange")
    assert not [step for step in steps[:shuffle] if "Aggregate" in step]
