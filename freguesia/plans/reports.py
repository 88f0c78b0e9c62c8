"""Sales reports over the staged tables: months, categories, products, states, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.functions.labels import state_key
from freguesia.functions.money import cent_sum, cents, line_amount
from freguesia.operators.joins import join_dimension
from freguesia.operators.staging import completed_orders
from freguesia.plans.common import staged_order_items, staged_orders, staged_tables
from freguesia.sources.raw import read_raw
from freguesia.sources.schemas import CANCELLED, RETURNED


def monthly_order_summary(stg_orders: DataFrame) -> DataFrame:
    """Per order month (NULL month included): orders by status, delivered revenue, buyers."""
    return stg_orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_completed")).alias("completed_orders"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"),
        F.count_if(F.col("status") == RETURNED).alias("returned_orders"),
        F.sum(F.when(F.col("is_completed"), cents("order_total"))).cast("double").alias("revenue"),
        F.count_distinct("customer_id").alias("buyers"),
    )


def product_categories(raw_products: DataFrame) -> DataFrame:
    """One category per product id: the smallest non-NULL ``categoria`` among its catalogue rows."""
    return (
        raw_products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("categoria").alias("categoria"))
    )


def category_sales_summary(stg_orders: DataFrame, stg_order_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Units, revenue, lines and orders per category over lines of delivered orders.

    A line counts once when its order has at least one delivered row (a semi join, so repeated
    order rows never repeat lines). The catalogue side is size-checked and broadcast, so the
    best-selling product's lines are never gathered into one task.
    """
    delivered_ids = completed_orders(stg_orders).select("order_id")
    lines = stg_order_items.join(delivered_ids, "order_id", "left_semi")
    categorised = join_dimension(lines, product_categories(raw_products), "product_id", "left")
    return categorised.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        cent_sum("subtotal").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_products_by_units(stg_order_items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by units sold (ties by product id), with their line counts.

    The ranking keeps only ``top`` rows per task before merging, so it never sorts the catalogue.
    """
    per_product = (
        stg_order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0).cast("long")).alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    leaders = per_product.orderBy(F.col("units").desc(), F.col("product_id").asc()).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("product_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "product_id", "units", "lines")


def state_order_summary(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Customers, orders and delivered revenue per normalised state code.

    Orders are reduced to one row per customer before they meet the customer rows, so a
    customer with many orders and several registrations costs one joined row per registration.
    """
    per_customer = stg_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__orders"),
        F.sum(F.when(F.col("is_completed"), cents("order_total"))).alias("__revenue"),
    )
    return (
        stg_customers.select("customer_id", state_key("state").alias("state_key"))
        .join(per_customer, "customer_id", "left")
        .groupBy("state_key")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.sum("__orders"), F.lit(0).cast("long")).alias("orders"),
            F.sum("__revenue").cast("double").alias("revenue"),
        )
    )


def basket_size_distribution(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """How many distinct staged orders have each number of staged lines (0 included)."""
    orders = stg_orders.select("order_id").distinct()
    lines = stg_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("__lines"))
    return (
        orders.join(lines, "order_id", "left")
        .select(F.coalesce("__lines", F.lit(0).cast("long")).alias("lines_per_order"))
        .groupBy("lines_per_order")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def order_item_totals(stg_order_items: DataFrame) -> DataFrame:
    """Per order: staged lines and the sum of price times quantity rounded to cents per line."""
    return stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_amount("unit_price", "quantity")).cast("double").alias("computed_total"),
    )


def order_total_reconciliation(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Distinct (order, total) pairs whose total differs from the cent sum of their line subtotals."""
    pairs = stg_orders.select("order_id", "order_total").distinct()
    lines = stg_order_items.groupBy("order_id").agg(F.sum(cents("subtotal")).alias("__lines"))
    difference = cents("order_total") - F.col("__lines")
    return (
        pairs.join(lines, "order_id", "left")
        .withColumn("__difference", difference)
        .where(F.col("__difference").isNull() | (F.col("__difference") != 0))
        .select(
            "order_id",
            "order_total",
            F.col("__lines").cast("double").alias("lines_total"),
            F.col("__difference").cast("double").alias("difference"),
        )
    )


# Jobs over a folder of raw tables.


def run_monthly_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_order_summary(staged_orders(spark, tables_dir))


def run_category_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_sales_summary(
        staged_orders(spark, tables_dir), staged_order_items(spark, tables_dir), read_raw(spark, tables_dir, "raw_products")
    )


def run_top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_units(staged_order_items(spark, tables_dir))


def run_state_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staged_tables(spark, tables_dir)
    return state_order_summary(staged.customers, staged.orders)


def run_basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_size_distribution(staged_orders(spark, tables_dir), staged_order_items(spark, tables_dir))


def run_order_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_item_totals(staged_order_items(spark, tables_dir))


def run_order_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_total_reconciliation(staged_orders(spark, tables_dir), staged_order_items(spark, tables_dir))
