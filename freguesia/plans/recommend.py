"""Products that a customer hasn't bought yet but probably would, learned from what all customers buy.

The customer-product matrix is factorised by alternating least squares for implicit feedback. Every customer then gets
the best of the whole catalogue. Products are grouped by their factors, and groups that cannot hold one of the best are
skipped, so the work grows more slowly than customers times products. Products already bought are left out before the
best are taken, so each customer gets a full list.

The backtest hides each customer's last order and counts how many customers buy something there that was recommended.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.operators.ranking import global_rank
from freguesia.plans.common import staged_order_items, staged_orders
from freguesia.plans.orders import current_orders
from freguesia.session import checkpoint_root
from freguesia.sources.raw import read_raw

log = logging.getLogger(__name__)

#: Products whose factors every task may hold; a few bytes each.
MOST_PRODUCTS = 2_000_000
#: Scores that a task holds at once.
SCORES_AT_ONCE = 100_000
#: Purchases in a block of the factorisation, at most.
BLOCK_PURCHASES = 2_000_000


def purchases(orders: DataFrame, stg_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct products of each customer that the catalogue knows."""
    lines = stg_order_items.select("order_id", "product_id").join(F.broadcast(products), "product_id", "left_semi")
    return orders.select("order_id", "customer_id").join(lines, "order_id").select("customer_id", "product_id").distinct()


class Cells:
    """Products in groups of close factors, so that a customer needs the scores of a few groups only.

    No product of a group scores higher than the best corner of the box around the group's factors.
    """

    def __init__(self, ids: np.ndarray, factors: np.ndarray):
        self.ids = ids
        groups = list(self._halves(factors, np.arange(len(ids)), max(16, math.isqrt(len(ids)) // 4)))
        self.size = max(map(len, groups))
        self.low, self.high = (np.stack([edge(factors[g], axis=0) for g in groups]) for edge in (np.min, np.max))
        # Groups are filled up to one size with places of no product, -1.
        self.places = np.full((len(groups), self.size), -1)
        self.group, self.offset = np.empty((2, len(ids)), np.int64)
        for n, g in enumerate(groups):
            self.places[n, : len(g)], self.group[g], self.offset[g] = g, n, np.arange(len(g))
        self.factors = np.where(self.places >= 0, factors.T[:, self.places], 0.0)

    def _halves(self, factors: np.ndarray, at: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Halves products along their widest factor until groups have at most ``size``."""
        if len(at) <= size:
            yield at
            return
        at = at[np.argsort(factors[at, np.ptp(factors[at], axis=0).argmax()], kind="stable")]
        yield from self._halves(factors, at[: len(at) // 2], size)
        yield from self._halves(factors, at[len(at) // 2 :], size)

    def best(self, users: np.ndarray, owner: np.ndarray, bought: np.ndarray, top: int, look: int = 24) -> Iterator[tuple[np.ndarray, ...]]:
        """The ``top`` products of each row of ``users`` but those bought: parts of (row, rank, product, score).

        ``owner`` holds the rows, in order, and ``bought`` the places in ``ids`` of what they bought. Rows for which any
        group outside the ``look`` most promising ones might hold a better product are searched again in more groups.
        """
        look = min(look, len(self.places))
        step = max(1, SCORES_AT_ONCE // (look * self.size))
        for begin in range(0, len(users), step):
            some = users[begin : begin + step]
            mine = slice(*np.searchsorted(owner, [begin, begin + len(some)]))
            row, item = owner[mine] - begin, bought[mine]
            limits = np.maximum(some, 0) @ self.high.T + np.minimum(some, 0) @ self.low.T
            order = np.argpartition(-limits, min(look, limits.shape[1] - 1), axis=1)
            groups = order[:, :look]
            scores = sum(some[:, d, None, None] * f[groups] for d, f in enumerate(self.factors))
            scores[self.places[groups] < 0] = -np.inf
            slot = np.full(limits.shape, -1)
            np.put_along_axis(slot, groups, np.arange(look)[None], axis=1)
            at = slot[row, self.group[item]]
            seen = at >= 0
            scores[row[seen], at[seen], self.offset[item[seen]]] = -np.inf
            scores = scores.reshape(len(some), -1)
            k = min(top, scores.shape[1])
            last = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
            done = np.ones(len(some), bool)
            if look < limits.shape[1]:
                # Equal scores elsewhere may belong to smaller ids; the margin covers rounding.
                beyond = np.take_along_axis(limits, order[:, look : look + 1], axis=1)[:, 0]
                done = beyond + 1e-12 * np.abs(limits).max(axis=1) < last
            r, c = np.nonzero((scores >= last[:, None]) & (scores > -np.inf) & done[:, None])
            product, score = self.ids[self.places[groups[r, c // self.size], c % self.size]], scores[r, c]
            ranked = np.lexsort((product, -score, r))
            r, product, score = r[ranked], product[ranked], score[ranked]
            rank = np.arange(len(r)) - np.searchsorted(r, r) + 1
            keep = rank <= top
            yield r[keep] + begin, rank[keep], product[keep], score[keep]
            if not done.all():
                again = np.flatnonzero(~done)
                open_ = ~done[row]
                for r, *found in self.best(some[again], np.searchsorted(again, row[open_]), item[open_], top, 4 * look):
                    yield again[r] + begin, *found


def _best(cells: Cells, top: int):
    """The ``top`` products of each customer that aren't among ``bought``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                customers = batch["customer_id"].to_numpy()
                owner = np.repeat(np.arange(len(batch)), batch["bought"].map(len))
                bought = np.searchsorted(cells.ids, np.concatenate(batch["bought"].to_numpy()))
                users = np.stack(batch["features"].to_numpy()).astype(float)
                row, rank, product, score = map(np.concatenate, zip(*cells.best(users, owner, bought, top)))
                yield pd.DataFrame({"customer_id": customers[row], "rank": rank, "product_id": product, "score": score})

    return run


def recommend(bought: DataFrame, products: DataFrame, top: int = 10, factors: int = 4, seed: int = 42) -> DataFrame:
    """The ``top`` products outside each customer's purchases: customer_id, rank, product_id, score."""
    spark = bought.sparkSession
    schema = "customer_id long, rank int, product_id long, score double"
    catalogue = sorted(r[0] for r in products.limit(MOST_PRODUCTS + 1).collect())
    if len(catalogue) > MOST_PRODUCTS:
        raise ValueError(f"the catalogue has more than {MOST_PRODUCTS} products; recommend within categories instead")
    # The factorisation wants small numbers for customers and products.
    numbered = global_rank(bought.select("customer_id").distinct(), [F.col("customer_id")], "user").checkpoint()
    if not catalogue or numbered.isEmpty():
        return spark.createDataFrame([], schema)
    ids = np.array(catalogue, np.int64)
    items = spark.createDataFrame(pd.DataFrame({"product_id": ids, "item": np.arange(len(ids))}))
    matrix = bought.join(F.broadcast(items), "product_id").join(numbered, "customer_id")
    matrix = matrix.select(F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).cast("float").alias("rating"))
    blocks = max(10, math.ceil(bought.count() / BLOCK_PURCHASES))
    als = ALS(rank=factors, maxIter=10, regParam=0.3, alpha=10.0, implicitPrefs=True, userCol="user", itemCol="item", seed=seed)
    model = als.setNumBlocks(blocks).fit(matrix)
    known = np.zeros((len(ids), factors), np.float64)
    sold = np.zeros(len(ids), bool)
    for item, row in model.itemFactors.collect():
        known[item], sold[item] = row, True
    # Products that nobody bought all score 0, so only the first of them can be recommended.
    useful = np.sort(np.concatenate([np.flatnonzero(sold), np.flatnonzero(~sold)[:top]]))
    # No more products for a customer than the catalogue has.
    baskets = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("bought"))
    users = model.userFactors.withColumnRenamed("id", "user").join(numbered, "user").join(baskets, "customer_id")
    return users.select("customer_id", "features", "bought").mapInPandas(_best(Cells(ids[useful], known[useful]), top), schema)


def product_recommendations(stg_orders: DataFrame, stg_order_items: DataFrame, raw_products: DataFrame, top: int = 10) -> tuple[DataFrame, float]:
    """Recommendations from all orders and from all but each customer's last, and the share of customers the latter hit."""
    checkpoint_root(stg_orders.sparkSession)
    products = raw_products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    orders = current_orders(stg_orders).where("is_completed").select("order_id", "customer_id", "order_date").checkpoint()
    last = orders.groupBy("customer_id").agg(F.max(F.struct("order_date", "order_id")).alias("last")).select(F.col("last.order_id").alias("order_id"))
    earlier = orders.join(last, "order_id", "left_anti")
    rounds = []
    for backtest, known in ((False, orders), (True, earlier)):
        found = recommend(purchases(known, stg_order_items, products).checkpoint(), products, top)
        rounds.append(found.select(F.lit(backtest).alias("backtest"), *found.columns))
    found = rounds[0].unionByName(rounds[1]).checkpoint()
    tested = found.where("backtest")
    hits = tested.join(purchases(orders.join(last, "order_id", "left_semi"), stg_order_items, products), ["customer_id", "product_id"], "left_semi")
    share = hits.select("customer_id").distinct().count() / max(1, tested.select("customer_id").distinct().count())
    log.info("the backtest hits %.4f of all customers", share)
    return found, share


def run_product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_recommendations(staged_orders(spark, tables_dir), staged_order_items(spark, tables_dir), read_raw(spark, tables_dir, "raw_products"))[0]
