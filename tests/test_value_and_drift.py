"""Value forecast, feature drift and incremental statistics, against plain calculations on small rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freguesia.operators.customer_stats import customer_order_stats
from freguesia.operators.staging import stage_orders
from freguesia.plans import drift, incremental, value
from freguesia.plans.common import staged_orders
from freguesia.plans.value import PurchaseModel
from freguesia.sources.schemas import RAW_SCHEMAS

from fixtures import ts


def expected_by_series(m, x, days, horizon):
    """Adds up, for each k, the probability that a k-th further order falls within the horizon."""
    q, shape = horizon / (m.alpha + days + horizon), m.r + x
    exactly, total, going_on = (1 - q) ** shape, 0.0, 1.0
    at_most = exactly
    for k in range(1, 2000):
        total += going_on * max(0.0, 1 - at_most)
        exactly *= (shape + k - 1) / k * q
        at_most += exactly
        going_on *= (m.b + x + k - 1) / (m.a + m.b + x + k - 1)
    return total


@pytest.mark.parametrize("m", [PurchaseModel(0.5, 30, 0.7, 2.5), PurchaseModel(1e5, 1e7, 1e-5, 1), PurchaseModel(3, 90, 200, 600), PurchaseModel(0.01, 2, 0.01, 0.01)])
def test_expected_orders_equal_the_series(m):
    again, days = np.array([0.0, 0.0, 3.0, 150.0]), np.array([0.0, 500.0, 200.0, 400.0])
    assert value.expected_further_orders(m, again, days, 90.0) == pytest.approx([expected_by_series(m, x, t, 90.0) for x, t in zip(again, days)], rel=1e-5)


def plain_log_likelihood(rows, m):
    r, alpha, a, b = m
    beta = lambda p, q: math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)
    total = 0.0
    for x, last, days in rows:
        shared = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        goes_on = beta(a, b + x) - beta(a, b) - (r + x) * math.log(alpha + days)
        stopped = beta(a + 1, b + x - 1) - beta(a, b) - (r + x) * math.log(alpha + last) if x else -math.inf
        total += shared + np.logaddexp(goes_on, stopped)
    return total


def test_fit_has_the_greatest_likelihood(spark):
    pick, rows = random.Random(5), []
    for _ in range(1500):  # made-up customers that behave as the model says
        rate, stop, days = pick.gammavariate(0.8, 1 / 20), pick.betavariate(1.0, 3.0), pick.uniform(100, 400)
        x, at, last = 0, pick.expovariate(rate), 0.0
        while at < days:
            x, last = x + 1, at
            if pick.random() < stop:
                break
            at += pick.expovariate(rate)
        rows.append((x, last, days))
    rows.append((5000, 299.0, 300.0))
    histories = spark.createDataFrame(rows, "again long, last_day double, days double")
    m = value.fit_purchase_model(histories)
    best = plain_log_likelihood(rows, m)
    counts = np.unique([x for x, _, _ in rows], return_counts=True)
    assert value.log_likelihoods(histories, *counts, [m])[0] == pytest.approx(best, rel=1e-9)
    for k in range(4):
        for factor in (0.97, 1.03):
            assert plain_log_likelihood(rows, m._replace(**{m._fields[k]: m[k] * factor})) < best


def test_value_of_odd_customers(spark):
    rows = [(1, 1, "entregue", None, ts("2024-01-01 00:00:00")), (2, 2, "entregue", 10.0, ts("2024-01-05 00:00:00")), (3, 2, "cancelado", 9.0, ts("2024-01-06 00:00:00")),
            (4, 3, "entregue", 9.0, None), (5, 4, "entregue", 9.0, ts("2024-03-01 00:00:00"))]
    histories = value.purchase_histories(stage_orders(spark.createDataFrame(rows + rows, RAW_SCHEMAS["raw_orders"])), "2024-02-01 00:00:00")
    assert value.fit_purchase_model(histories) is None and value.fit_purchase_model(histories.limit(0)) is None
    assert {tuple(r) for r in value.customer_value_forecast(histories, None).collect()} == {(1, 1, 1.0, 0.0, None), (2, 1, 1.0, 0.0, 0.0)}


def test_drift_equals_the_plain_distance(spark):
    pick = random.Random(2)
    sides = [[(pick.choice([None, 0.0, 1.5, 2.0, pick.random() * 3]), 7) for _ in range(n)] for n in (300, 170)]
    before, after = (spark.createDataFrame(rows, "x double, same int") for rows in sides)
    found = {r["feature"]: r for r in drift.feature_drift(before, after, ["x", "same"]).collect()}
    old, new = (np.array([x or 0.0 for x, _ in rows]) for rows in sides)
    far = max(abs((old <= v).mean() - (new <= v).mean()) for v in [*old, *new])
    assert tuple(found["x"])[1:] == pytest.approx((old.mean(), new.mean(), far))
    assert tuple(found["same"])[1:] == (7.0, 7.0, 0.0)
    assert [tuple(r) for r in drift.feature_drift(before, after.limit(0), ["x"]).collect()] == [("x", None, None, None)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_batches_add_up_and_count_once(spark, request, folder):
    tables_dir, name = request.getfixturevalue(folder), f"stats_{folder}"
    orders, since = staged_orders(spark, tables_dir), F.lit("2024-12-31 00:00:00").cast("timestamp_ntz")
    batch = orders.where(F.col("order_date") >= since)
    found = incremental.run_incremental_customer_stats(spark, tables_dir, table=name)
    columns = ["customer_id", "total_orders", "total_spent", "last_order_date", *incremental.COUNTS[1:]]
    whole = customer_order_stats(orders, "2025-01-01 00:00:00").join(orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date")), "customer_id")
    key = lambda row: row[0]
    assert sorted(map(tuple, spark.table(name).collect()), key=key) == sorted(map(tuple, whole.select(columns).collect()), key=key)
    first = sorted(map(tuple, found.collect()), key=key)
    assert sorted(map(tuple, incremental.add_order_batch(batch, since, name).collect()), key=key) == first
    assert sorted(map(tuple, spark.table(name).collect()), key=key) == sorted(map(tuple, whole.select(columns).collect()), key=key)
    earlier = {r[0]: r[1] for r in orders.where("order_date IS NULL OR order_date < TIMESTAMP_NTZ '2024-12-31 00:00:00'").groupBy("customer_id").count().collect()}
    assert {r[0]: r[1] for r in first} == {r[0]: earlier.get(r[0], 0) for r in batch.select("customer_id").distinct().collect()}


def test_untouched_parts_stay_unwritten(spark):
    orders = stage_orders(spark.createDataFrame([(i, i, "entregue", 1.0, ts("2024-01-01 00:00:00")) for i in range(200)], RAW_SCHEMAS["raw_orders"]))
    incremental.store_customer_stats(orders, "stats_parts", 8)
    files = lambda: {r[0] for r in spark.table("stats_parts_parts").select(F.input_file_name()).distinct().collect()}
    before, since = files(), F.lit("2024-01-02 00:00:00").cast("timestamp_ntz")
    assert incremental.add_order_batch(orders.where("customer_id = 7"), since, "stats_parts", 8).count() == 1
    assert len(before) == 8 and len(before & files()) == 7
    assert incremental.add_order_batch(orders.limit(0), since, "stats_parts", 8).count() == 0 and spark.table("stats_parts").count() == 200
