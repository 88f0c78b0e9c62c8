"""Staging: raw rows with their keys, renamed to English column names.

Staging only drops rows that lack a key. It does not trim, re-case, normalise or deduplicate:
repeated rows and repeated ids pass through, so every later count sees them as the raw data does.
Each filter is a plain predicate on a scan, so Spark pushes it into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.dates import month_start
from freguesia.functions.labels import is_delivered

STG_CUSTOMERS_COLUMNS = ["customer_id", "customer_name", "email", "city", "state", "signup_date", "is_active"]
STG_ORDERS_COLUMNS = ["order_id", "customer_id", "status", "order_total", "order_date", "order_month", "is_completed"]
STG_ORDER_ITEMS_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal"]

# Rejection rules per raw table, checked in order; the first failing rule names the reason.
REJECT_RULES: dict[str, list[tuple[str, str]]] = {
    "raw_customers": [("null_customer_id", "customer_id"), ("null_email", "email")],
    "raw_orders": [("null_order_id", "order_id"), ("null_customer_id", "customer_id")],
    "raw_order_items": [("null_item_id", "item_id"), ("null_order_id", "order_id")],
}


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with an id and an email (an empty email is kept)."""
    return raw_customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).select(
        "customer_id",
        F.col("nome").alias("customer_name"),
        "email",
        F.col("cidade").alias("city"),
        F.col("estado").alias("state"),
        F.col("signup_date").cast("timestamp_ntz").alias("signup_date"),
        "is_active",
    )


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with both ids, with the order month and a delivered flag."""
    return raw_orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "status",
        F.col("total").alias("order_total"),
        F.col("created_at").cast("timestamp_ntz").alias("order_date"),
        month_start("created_at").alias("order_month"),
        is_delivered("status").alias("is_completed"),
    )


def stage_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order lines with an item id and an order id; a NULL product id is kept."""
    return raw_order_items.where(F.col("item_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "item_id",
        "order_id",
        "product_id",
        F.col("quantidade").alias("quantity"),
        F.col("preco_unit").alias("unit_price"),
        "subtotal",
    )


def completed_orders(stg_orders: DataFrame) -> DataFrame:
    """Delivered staged orders, the input of RFM scoring."""
    return stg_orders.where(F.col("is_completed"))


def reject_reason(table_name: str) -> F.Column:
    """The reason the first failing staging rule gives for a raw row, NULL when it is staged."""
    reason = None
    for label, column in REJECT_RULES[table_name]:
        reason = F.when(F.col(column).isNull(), F.lit(label)) if reason is None else reason.when(F.col(column).isNull(), F.lit(label))
    return reason


def rejected_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Raw rows that staging drops, packed with their table and reason.

    The raw row is kept whole as a JSON string so one quarantine table can hold every table.
    """
    return (
        raw.withColumn("reason", reject_reason(table_name))
        .where(F.col("reason").isNotNull())
        .select(
            F.lit(table_name).alias("table_name"),
            "reason",
            F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"}).alias("raw_row"),
        )
    )
