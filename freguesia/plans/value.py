"""Orders and spend to expect from each customer, from the rhythm of their past orders.

The BG/NBD model: while active, a customer orders again at a rate of their own, and after each further order they
stop for good with a probability of their own. Rates follow a gamma distribution (shape ``r``, scale ``alpha``) and
stopping probabilities a beta distribution (``a``, ``b``) over all customers.

The four parameters are those of the greatest likelihood. Every customer is reduced to three numbers first: further orders,
and the days from the first order to the last one and to the cut-off. Each step of the fit is one aggregation
over these, which gives the likelihood around the current parameters; only its sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.dates import as_of_lit, days_between
from freguesia.functions.money import cent_mean
from freguesia.operators.staging import completed_orders
from freguesia.plans.common import staged_orders
from freguesia.plans.orders import current_orders
from freguesia.session import DEFAULT_AS_OF, fresh_folder

HORIZON_DAYS = 90
#: Where the likelihood keeps growing towards infinity, the logarithm of a parameter stops here.
FARTHEST = 16.0
#: Points at which the probability of stopping is weighed for a customer.
NODES = 400


class PurchaseModel(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float


def purchase_histories(stg_orders: DataFrame, as_of) -> DataFrame:
    """One row per customer with a delivered order: further orders, days to the last one and to the cut-off, mean total."""
    delivered = completed_orders(current_orders(stg_orders)).where(F.col("order_date") <= as_of_lit(as_of))
    first, last = F.min("order_date"), F.max("order_date")
    return delivered.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("again"),
        days_between(first, last).alias("last_day"),
        days_between(first, as_of_lit(as_of)).alias("days"),
        cent_mean("order_total").alias("mean_total"),
    )


def stopped_odds(m: PurchaseModel, again: np.ndarray, last_day: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Logarithm of the odds that a customer has stopped after the last order; nobody stops after the first one."""
    silence = np.log1p(days / m.alpha) - np.log1p(last_day / m.alpha)
    odds = math.log(m.a) - np.log(m.b + np.maximum(again, 1) - 1) + (m.r + again) * silence
    return np.where(again > 0, odds, -np.inf)


def _model(point: np.ndarray) -> PurchaseModel:
    """The model at logarithms of r, of alpha / r, of the odds a / b and of a + b."""
    r, gap, odds, weight = point.tolist()
    return PurchaseModel(math.exp(r), math.exp(r + gap), math.exp(weight) / (1 + math.exp(-odds)), math.exp(weight) / (1 + math.exp(odds)))


def log_likelihoods(histories: DataFrame, again: np.ndarray, customers: np.ndarray, models: list[PurchaseModel]) -> np.ndarray:
    """The log likelihood of each model, in one pass; ``customers`` counts those with ``again`` further orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(models))
        for batch in batches:
            x, last_day, days = (column.to_numpy() for column in batch.columns)
            for k, m in enumerate(models):
                sums[k] += (np.logaddexp(0, stopped_odds(m, x, last_day, days)) - (m.r + x) * np.log1p(days / m.alpha)).sum()
        yield pa.record_batch([pa.array(range(len(models)), pa.int32()), pa.array(sums)], ["model", "part"])

    parts = histories.select("again", "last_day", "days").mapInArrow(run, "model int, part double")
    sums = np.array([row[1] for row in parts.groupBy("model").agg(F.sum("part")).orderBy("model").collect()])
    # The gamma functions depend on the number of orders alone: products over i, and whole functions for the few beyond.
    i = np.arange(min(int(again.max()), 4096))
    reaching = customers.sum() - np.concatenate([[0], np.cumsum(np.bincount(np.minimum(again, len(i)), customers, len(i) + 1))])[1 : len(i) + 1]
    for k, m in enumerate(models):
        sums[k] += reaching @ (np.log((m.r + i) / m.alpha) - np.log1p(m.a / (m.b + i)))
        for x, n in zip(again[again > len(i)].tolist(), customers[again > len(i)].tolist()):
            rising = [math.lgamma(z + x) - math.lgamma(z + len(i)) for z in (m.r, m.b, m.a + m.b)]
            sums[k] += n * (rising[0] + rising[1] - rising[2] - (x - len(i)) * math.log(m.alpha))
    return sums


def fit_purchase_model(histories: DataFrame, steps: int = 60) -> PurchaseModel | None:
    """The model of greatest likelihood, by Newton's method; None when nobody has ordered again.

    ``histories`` is read once per step. Slopes and curvatures come from likelihoods at nearby points.
    """
    counted = histories.groupBy("again").agg(F.count(F.lit(1)), F.sum("days")).collect()  # one row per number of orders
    again, customers = (np.array([row[k] for row in counted], np.int64) for k in (0, 1))
    if not again.any():
        return None
    near, one = 0.01, np.eye(4)
    pairs = [(i, j) for i in range(4) for j in range(i)]
    around = [np.zeros(4), *one, *-one, *(one[i] + one[j] for i, j in pairs)]
    gap = max(sum(row[2] for row in counted), 1.0) / (again @ customers)
    point, best, step = np.array([0.0, math.log(gap), -1.0, 0.0]), None, np.zeros(4)
    for _ in range(steps):
        tried = np.clip(point + step, -FARTHEST, FARTHEST)
        found = log_likelihoods(histories, again, customers, [_model(tried + near * d) for d in around])
        if best is not None and found[0] < best - 1e-12 * abs(best):
            step = step / 4
        else:
            moved, point, best = tried - point, tried, found[0]
            up, down = found[1:5], found[5:9]
            slope = (up - down) / (2 * near)
            curve = np.diag((up + down - 2 * best) / near**2)
            for (i, j), both in zip(pairs, found[9:]):
                curve[i, j] = curve[j, i] = (both - up[i] - up[j] + best) / near**2
            # Uphill along every axis of the curvature, also where it bends upwards.
            bend, axes = np.linalg.eigh(curve)
            step = axes @ ((axes.T @ slope) / np.maximum(np.abs(bend), 1e-12 * np.abs(bend).max() + 1e-300))
            step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        if np.abs(np.clip(point + step, -FARTHEST, FARTHEST) - point).max() < 1e-4:
            break
    return _model(point)


def expected_further_orders(m: PurchaseModel, again: np.ndarray, days: np.ndarray, horizon: float) -> np.ndarray:
    """Orders within ``horizon`` days of customers who are still active.

    For a given probability p of stopping the number is known. It is averaged over p, on even steps of p's log odds; beyond
    them p is as good as 0 or 1.
    """
    shape, ahead = (m.r + again)[:, None], (horizon / (m.alpha + days))[:, None]
    a, c = m.a, (m.b + again)[:, None]
    middle, spread = np.log(a / c), 12 * np.sqrt(1 / a + 1 / c)
    low = np.maximum(middle - spread - 40 / a, -np.log(np.maximum(1 + shape * ahead, a + c)) - 14)
    high = np.minimum(middle + spread + 40 / c, math.log1p(a) + 14)
    width = (high - low) / NODES
    z = low + width * np.arange(NODES + 1)
    log_weight = a * z - (a + c) * np.logaddexp(0, z)
    top = log_weight.max(1, keepdims=True)
    weight = np.exp(log_weight - top) * width
    weight[:, [0, -1]] /= 2
    p = 1 / (1 + np.exp(-z))
    orders = -np.expm1(-shape * np.log1p(p * ahead)) / p
    below, above = np.exp(log_weight[:, :1] - top) / a, np.exp(log_weight[:, -1:] - top) / c
    total = (weight * orders).sum(1, keepdims=True) + below * shape * ahead - above * np.expm1(-shape * np.log1p(ahead))
    return (total / (weight.sum(1, keepdims=True) + below + above))[:, 0]


def customer_value_forecast(histories: DataFrame, m: PurchaseModel | None, horizon: float = HORIZON_DAYS) -> DataFrame:
    """Probability of being active, and orders and spend within ``horizon`` days, for each customer.

    Without a model, as nobody has ever ordered again, no order is expected.
    """
    if m is None:
        active, further = F.lit(1.0), F.lit(0.0)
    else:

        @F.pandas_udf("double")
        def is_active(again: pd.Series, last_day: pd.Series, days: pd.Series) -> pd.Series:
            return pd.Series(np.exp(-np.logaddexp(0, stopped_odds(m, again.to_numpy(), last_day.to_numpy(), days.to_numpy()))))

        @F.pandas_udf("double")
        def if_active(again: pd.Series, days: pd.Series) -> pd.Series:
            parts = [slice(i, i + 1000) for i in range(0, len(again), 1000)]
            x, t = again.to_numpy(float), days.to_numpy(float)
            return pd.Series(np.concatenate([np.empty(0), *(expected_further_orders(m, x[s], t[s], horizon) for s in parts)]))

        active, further = is_active("again", "last_day", "days"), if_active("again", "days")
    return histories.select("customer_id", (F.col("again") + 1).alias("orders"), active.alias("active_probability"), further.alias("__further"), "mean_total").select(
        "customer_id",
        "orders",
        "active_probability",
        (F.col("active_probability") * F.col("__further")).alias("expected_orders"),
        (F.col("active_probability") * F.col("__further") * F.col("mean_total")).alias("expected_spend"),
    )


def run_customer_value_forecast(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the histories once, fit the model to them, and forecast every customer."""
    folder = fresh_folder(spark, "purchase-histories")
    purchase_histories(staged_orders(spark, tables_dir), as_of).write.parquet(folder)
    histories = spark.read.parquet(folder)
    return customer_value_forecast(histories, fit_purchase_model(histories))
