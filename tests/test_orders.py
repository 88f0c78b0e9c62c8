"""Order jobs on a few made-up rows, with expected values worked out by hand."""

from __future__ import annotations

import pytest

from freguesia.operators.staging import stage_customers, stage_order_items, stage_orders
from freguesia.plans import model, orders
from freguesia.sources.schemas import RAW_SCHEMAS

from fixtures import ts


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


@pytest.fixture(scope="module")
def staged(spark):
    rows = [
        (1, 1, "processando", 10.0, ts("2024-01-01 00:00:00")),
        (1, 1, "entregue", 10.0, ts("2024-01-01 00:00:00")),
        (1, 1, "entregue", 10.0, ts("2024-01-01 00:00:00")),
        (2, 1, "entregue", 20.0, ts("2024-01-01 12:00:00")),
        (3, 1, "Entregue", 30.0, ts("2024-03-01 12:00:00")),
        (4, 2, "entregue", None, ts("2024-01-31 23:59:59")),
        (5, 2, None, 5.0, None),
    ]
    return stage_orders(raw(spark, "raw_orders", rows))


def test_furthest_status_wins(staged):
    got = {r["order_id"]: (r["status"], r["is_completed"]) for r in orders.current_orders(staged).collect()}
    assert got == {1: ("entregue", True), 2: ("entregue", True), 3: ("Entregue", False), 4: ("entregue", True), 5: (None, False)}


def test_gaps_within_and_between_days(staged):
    got = {r[0]: tuple(r)[1:] for r in orders.customer_order_gaps(staged).collect()}
    assert got == {1: (3, 30.25, 60.0), 2: (1, None, None)}


def test_retention_of_a_cohort(staged):
    got = {r["months_since"]: tuple(r)[2:] for r in orders.cohort_retention(staged).collect()}
    assert got == {0: (2, 2, 100.0), 2: (2, 1, 50.0)}


def test_pairs_share_a_delivered_order(spark, staged):
    lines = [(1, 1, 7, 1, 1.0, 1.0), (2, 1, 8, 1, 1.0, 1.0), (3, 1, 8, 1, 1.0, 1.0), (4, 2, 7, 1, 1.0, 1.0), (5, 3, 7, 1, 1.0, 1.0), (6, 3, 9, 1, 1.0, 1.0), (7, 4, None, 1, 1.0, 1.0)]
    got = orders.product_affinity_pairs(staged, stage_order_items(raw(spark, "raw_order_items", lines))).collect()
    assert [tuple(r) for r in got] == [(7, 8, 1, 0.5, 1.0)]


def test_facts_take_the_residence_at_order_time(spark, staged):
    home = lambda city, state, since: (1, "Cliente", "c@exemplo.test", city, state, since, True)
    customers = [home("Natal", "RN", ts("2024-01-01 06:00:00")), home("Recife", "PE", ts("2024-02-01 00:00:00")), home("Olinda", "PE", ts("2024-02-01 00:00:00"))]
    lines = [(1, 1, 7, 1, 1.0, 1.0), (1, 1, 7, 1, 1.0, 1.0), (2, 2, 8, 1, 1.0, 1.0), (3, 3, 7, 1, 1.0, 1.0), (4, 5, 7, 1, 1.0, 1.0), (5, 99, 7, 1, 1.0, 1.0)]
    facts = orders.sales_facts(
        stage_customers(raw(spark, "raw_customers", customers)),
        staged,
        stage_order_items(raw(spark, "raw_order_items", lines)),
        raw(spark, "raw_products", [(7, "Bola", "Esporte", 1.0), (7, "Bola", "Casa", 1.0)]),
    )
    got = sorted((r["item_id"], r["categoria"], r["city"]) for r in facts.collect())
    assert got == [(1, "Casa", "Natal"), (2, None, "Natal"), (3, "Casa", "Olinda"), (4, "Casa", None)]


def test_calibration_by_decile(spark):
    rows = [(i, i / 20, int(i >= 6), "test") for i in range(12)] + [(99, 1.0, 1, "train")]
    scored = spark.createDataFrame(rows, "customer_id long, churn_probability double, is_churned int, split string")
    got = {r["decile"]: (r["rows"], round(r["mean_probability"], 6), r["churned_share"]) for r in model.calibration(scored).collect()}
    assert len(got) == 10 and sum(r[0] for r in got.values()) == 12
    assert got[1] == (2, 0.025, 0.0) and got[2] == (2, 0.125, 0.0) and got[10] == (1, 0.55, 1.0)
