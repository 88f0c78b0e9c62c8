"""Forecasts, recommendations and the customer dimension on made-up rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freguesia.operators.staging import stage_customers, stage_order_items, stage_orders
from freguesia.plans import demand, forecast, identity, orders, recommend
from freguesia.plans.common import Staged, staged_tables
from freguesia.plans.model import ModelSettings
from freguesia.plans.rfm import run_mart_rfm
from freguesia.sources.schemas import RAW_SCHEMAS

from fixtures import ts


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def customer(i, name="Ana Souza", city="Recife", state="PE", signup="2024-01-01", email="a@exemplo.test", active=True):
    return i, name, email, city, state, signup and ts(f"{signup} 00:00:00"), active


def test_survival_counts_those_who_still_wait(spark):
    rows = [
        # Customer 1 waits 1 day, 2 less than a day, 3 and 4 still wait after 9 and 1 days, 5 orders after the cut-off only.
        (1, 1, "entregue", 1.0, ts("2024-01-01 00:00:00")), (2, 1, None, 1.0, ts("2024-01-02 23:00:00")), (3, 1, None, 1.0, ts("2024-01-09 00:00:00")),
        (4, 2, None, 1.0, ts("2024-01-05 00:00:00")), (5, 2, None, 1.0, ts("2024-01-05 00:00:00")),
        (6, 3, None, 1.0, ts("2024-01-01 00:00:00")), (7, 4, None, 1.0, ts("2024-01-08 12:00:00")), (8, 5, None, 1.0, ts("2024-02-01 00:00:00")),
    ]
    staged = stage_orders(raw(spark, "raw_orders", rows + rows))
    found = [tuple(r) for r in orders.second_order_survival(staged, "2024-01-10 00:00:00").orderBy("day").collect()]
    assert found == [(0, 4, 1, 0.75), (1, 3, 1, pytest.approx(0.5))]


def test_history_has_one_open_version(spark):
    rows = [customer(1, state="SP"), customer(1), customer(1), customer(1, signup="2024-03-01", city=None), customer(1, signup=None, name="Eva"), customer(2)]
    found = identity.customer_history(stage_customers(raw(spark, "raw_customers", rows))).orderBy("customer_id", "valid_from").collect()
    first, third = ts("2024-01-01 00:00:00"), ts("2024-03-01 00:00:00")
    assert [(r["customer_id"], r["valid_from"], r["valid_to"], r["state"], r["customer_name"]) for r in found] == [
        (1, None, first, "PE", "Eva"), (1, first, third, "PE", "Ana Souza"), (1, third, None, "PE", "Ana Souza"), (2, first, None, "PE", "Ana Souza"),
    ]


def test_one_typing_error_apart(spark):
    rows = [
        customer(1, "Ana Souza"), customer(2, " ANA  SOUZA"), customer(3, "Ana Sousa"), customer(4, "Anna Souza"), customer(5, "Anna Sousa"),
        customer(6, "Ana Souza", city="Olinda"), customer(7, None), customer(8, "Aná Souza", city="RECIFE "), customer(9, "na Souza"), customer(10, "x" * 400), customer(11, "x" * 399),
    ]
    found = {tuple(r) for r in identity.probable_same_customer(stage_customers(raw(spark, "raw_customers", rows + rows))).collect()}
    same = {(1, 2, 0), (1, 8, 0), (2, 8, 0)}
    close = {(min(a, b), max(a, b), 1) for a in (1, 2, 8) for b in (3, 4, 9)} | {(3, 5, 1), (4, 5, 1), (10, 11, 1)}
    assert found == same | close


def test_name_variants_are_not_broadcast(spark):
    pairs = identity.probable_same_customer(stage_customers(raw(spark, "raw_customers", [customer(1, "Ana Souza"), customer(2, "Ana Sousa")])))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def shop(spark, baskets):
    """One delivered order of one unit per product for each (customer, day, products)."""
    placed = [(i, c, "entregue", 1.0, ts("2024-01-01 00:00:00") + dt.timedelta(days=day)) for i, (c, day, _) in enumerate(baskets)]
    lines = [(i * 1000 + k, i, p, 1, 1.0, 1.0) for i, (_, _, products) in enumerate(baskets) for k, p in enumerate(products)]
    return stage_orders(raw(spark, "raw_orders", placed)), stage_order_items(raw(spark, "raw_order_items", lines))


def test_recommendations_stay_in_the_customers_own_set(spark):
    pick = random.Random(3)
    sets = [range(1, 41), range(41, 81)]
    baskets = [(c, day, pick.sample(sets[c % 2], 4)) for c in range(600) for day in (1, 2)]
    products = raw(spark, "raw_products", [(p, f"p{p}", "c", 1.0) for p in range(1, 82)])
    found, share = recommend.product_recommendations(*shop(spark, baskets), products)
    rows = found.collect()
    bought = {(c, p) for c, _, products_ in baskets for p in products_}
    assert len(rows) == 2 * 600 * 10 and share > 0.3
    assert sum((r["product_id"] > 40) == (r["customer_id"] % 2 == 1) for r in rows) > 0.9 * len(rows)
    assert not bought & {(r["customer_id"], r["product_id"]) for r in rows if not r["backtest"]}


def test_a_small_catalogue_gives_short_lists(spark):
    baskets = [(1, 1, [1, 2, 3]), (2, 1, [1, 2]), (3, 1, [4]), (4, 1, [99])]
    products = raw(spark, "raw_products", [(p, "p", "c", 1.0) for p in (1, 2, 3, 4, 4, None)])
    found, _ = recommend.product_recommendations(*shop(spark, baskets), products)
    counts = {r["customer_id"]: r["count"] for r in found.where("NOT backtest").groupBy("customer_id").count().collect()}
    assert counts == {1: 1, 2: 2, 3: 3} and found.where("backtest").count() == 0


def test_the_best_products_are_found_without_scoring_all(monkeypatch):
    draw = np.random.default_rng(5)
    products, customers = 20_000, 100
    # Factors with few different values give many equal scores.
    factors, users = draw.integers(0, 12, (products, 4)) / 4.0, draw.integers(-1, 5, (customers, 4)) / 4.0
    owner, bought = np.repeat(np.arange(customers), 30), draw.integers(0, products, customers * 30)
    scored, search = [], recommend.Cells.best

    def counted(self, rows, owner, bought, top, look=24):
        scored.append(len(rows) * min(look, len(self.places)) * self.size)
        return search(self, rows, owner, bought, top, look)

    monkeypatch.setattr(recommend.Cells, "best", counted)
    found = [r for part in recommend.Cells(np.arange(products) + 7, factors).best(users, owner, bought, 10) for r in zip(*map(np.ndarray.tolist, part))]
    scores = users @ factors.T
    scores[owner, bought] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert sorted(found) == [(c, k + 1, p + 7, scores[c, p]) for c in range(customers) for k, p in enumerate(best[c].tolist())]
    assert sum(scored) < customers * products / 2


def test_demand_follows_the_weeks_pattern(spark):
    start = ts("2024-01-01 00:00:00")
    rows = [(None if k % 2 else "a", start + dt.timedelta(days=d, hours=k), 30 if d % 7 == 5 else 10) for d in range(200) for k in range(2)]
    # A single bulk order doesn't move the level, and later orders don't change the backtest.
    rows += [("a", start + dt.timedelta(days=190), 900), ("late", start + dt.timedelta(days=195), 5)]
    facts = spark.createDataFrame(rows, "categoria string, order_date timestamp_ntz, quantity long")
    as_of = str(start + dt.timedelta(days=200, hours=7))
    found = {(r["forecast_at"], r["categoria"], r["day"]): r for r in demand.category_demand_forecast(facts, as_of).collect()}
    assert len(found) == 28 * 5
    backtest = start + dt.timedelta(days=172)
    for (at, category, day), r in found.items():
        assert (r["units"] is None) == (at != backtest)
        if category != "late":
            assert r["predicted_units"] == pytest.approx(30 if (day - start).days % 7 == 5 else 10, rel=0.01)
    assert found[backtest, "a", start + dt.timedelta(days=190)]["units"] == 910


def test_later_orders_never_change_the_backtest(spark, sf0001, scratch_dir):
    few, as_of = ModelSettings(trees=3), "2025-01-01 00:00:00"
    staged = staged_tables(spark, sf0001)
    cut = F.lit("2024-12-02 00:00:00").cast("timestamp_ntz")
    before = Staged(staged.customers, staged.orders.where(F.col("order_date") <= cut).repartition(3), staged.order_items)
    whole, auc = forecast.churn_forecast(staged, as_of, f"{scratch_dir}/forecast-whole", few)
    part, none = forecast.churn_forecast(before, as_of, f"{scratch_dir}/forecast-part", few)
    backtest = lambda rows: sorted((r["customer_id"], round(r["lapse_probability"], 9)) for r in rows.where(F.col("snapshot_at") == cut).collect())
    assert backtest(whole) == backtest(part) and len(backtest(whole)) > 100
    assert auc >= 0.55 and none != none
    assert whole.where("lapsed IS NULL").select("snapshot_at").distinct().collect()[0][0] == ts(as_of)


def test_lapse_labels_look_ahead_only(spark):
    rows = [(1, 1, None, 1.0, ts("2024-01-01 00:00:00")), (2, 1, None, 1.0, ts("2024-01-31 00:00:00")), (3, 2, None, 1.0, ts("2024-01-01 00:00:00")), (4, 2, None, 1.0, ts("2024-01-31 00:00:01"))]
    staged = stage_orders(raw(spark, "raw_orders", rows))
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    assert {tuple(r) for r in forecast.lapses(customers, staged, ts("2024-01-01 00:00:00")).collect()} == {(1, 0), (2, 1)}


def test_results_outlive_the_next_run(spark, sf0001):
    first = run_mart_rfm(spark, sf0001)
    before = first.exceptAll(first.limit(0)).count(), first.agg(F.sum("recency_days")).first()[0]
    second = run_mart_rfm(spark, sf0001, "2024-06-01 00:00:00")
    assert (first.count(), first.agg(F.sum("recency_days")).first()[0]) == before
    assert spark.table("mart_rfm").exceptAll(second).count() == 0 and second.agg(F.sum("recency_days")).first()[0] != before[1]
