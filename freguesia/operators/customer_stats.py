"""Per-customer aggregates over staged orders and lines.

Orders and lines are reduced separately and only then joined to customers, so several lines can
never multiply an order's total. All aggregates are plain sums, counts and maxima, which Spark
combines map-side before the shuffle; a customer holding a large share of the orders (a reseller
account) therefore costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.dates import elapsed_days
from freguesia.functions.money import cent_mean, cent_sum
from freguesia.operators.staging import completed_orders
from freguesia.sources.schemas import CANCELLED, RETURNED

RFM_BASE_COLUMNS = ["customer_id", "last_order_date", "frequency", "monetary", "recency_days"]


def rfm_base(stg_orders: DataFrame, as_of) -> DataFrame:
    """Per customer over delivered orders: latest time, order rows, cent-exact spend, days since."""
    return (
        completed_orders(stg_orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("frequency"),
            cent_sum("order_total").alias("monetary"),
        )
        .withColumn("recency_days", elapsed_days("last_order_date", as_of))
        .select(*RFM_BASE_COLUMNS)
    )


def customer_order_stats(stg_orders: DataFrame, as_of) -> DataFrame:
    """Per customer over orders of every status: counts, spend, mean, recency and status counts."""
    return (
        stg_orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            cent_sum("order_total").alias("total_spent"),
            cent_mean("order_total").alias("avg_order_value"),
            F.max("order_date").alias("__last"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"),
            F.count_if(F.col("status") == RETURNED).alias("returned_orders"),
            F.count_if(F.col("is_completed")).alias("completed_orders"),
        )
        .select(
            "customer_id",
            "total_orders",
            "total_spent",
            "avg_order_value",
            elapsed_days("__last", as_of).alias("days_since_last_order"),
            "cancelled_orders",
            "returned_orders",
            "completed_orders",
        )
    )


def customer_product_units(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Units per (customer, product) over lines matched to staged orders.

    A line counts once for every staged order row with its order id, so a repeated order row
    repeats its lines. The pairs are reduced map-side before they are shuffled.
    """
    orders = stg_orders.select("order_id", "customer_id")
    lines = stg_order_items.select("order_id", "product_id", "quantity")
    return (
        orders.join(lines, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )


def customer_item_stats(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Per customer with a matched line: units bought and exact distinct non-NULL products."""
    return (
        customer_product_units(stg_orders, stg_order_items)
        .groupBy("customer_id")
        .agg(
            F.sum("units").alias("total_items"),
            # One row per distinct product; the NULL product row is not counted.
            F.count("product_id").alias("unique_products"),
        )
    )
