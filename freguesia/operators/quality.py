"""Data-quality checks over the raw tables.

Each check returns the offending rows or their counts as a DataFrame, so it can be stored,
joined or alerted on. Repeated rows count each time they occur; comparisons are exact (no
trimming or case folding) unless a check says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.dates import as_of_lit, lookback_cutoff
from freguesia.functions.labels import email_key, is_known_status
from freguesia.functions.money import cent_line_amount, cents
from freguesia.operators.joins import join_dimension
from freguesia.sources.schemas import RAW_KEYS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _ids(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of a key column."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias or column)).distinct()


def missing_parent(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no non-NULL key of the parent (an anti join)."""
    parents = _ids(parent, parent_key or key, key)
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti").select(*child.columns)


def orphan_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    return missing_parent(raw_orders, "customer_id", raw_customers)


def orphan_order_items(raw_order_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    return missing_parent(raw_order_items, "order_id", raw_orders)


def items_unknown_product(raw_order_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Lines and units per product id that the catalogue does not list."""
    catalogue = _ids(raw_products, "product_id")
    unknown = join_dimension(raw_order_items.where(F.col("product_id").isNotNull()), catalogue, "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantidade").alias("units"))


def repeated_keys(raw: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values held by more than one row, with their row counts."""
    return (
        raw.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values of every raw table, labelled with the table name."""
    return _union(
        [
            repeated_keys(df, RAW_KEYS[name]).select(
                F.lit(name).alias("table_name"), F.col(RAW_KEYS[name]).cast("long").alias("key_value"), "copies"
            )
            for name, df in tables.items()
        ]
    )


def exact_duplicates(raw: DataFrame, table_name: str) -> DataFrame:
    """Distinct row values that occur more than once, and the rows beyond the first copies.

    Rows are shuffled before they are grouped. Hardly any are equal, so grouping them where they are read would only
    hold every row of a file's row group in memory, and a row group can't be divided between tasks.
    """
    copies = raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(F.col("__copies") > 1).alias("repeated_rows"),
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0).cast("long")).alias("extra_copies"),
    )


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([exact_duplicates(df, name) for name, df in tables.items()])


def amount_violations(raw: DataFrame, table_name: str, column: str) -> DataFrame:
    """NULL and non-positive values of one money column, in one row (zeros included)."""
    c = F.col(column)
    return raw.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.count_if(c.isNull()).alias("null_values"),
        F.count_if(c <= 0).alias("nonpositive_values"),
    ).withColumn("violations", F.col("null_values") + F.col("nonpositive_values"))


def nonpositive_amounts(raw_products: DataFrame, raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    return _union(
        [
            amount_violations(raw_products, "raw_products", "preco"),
            amount_violations(raw_orders, "raw_orders", "total"),
            amount_violations(raw_order_items, "raw_order_items", "preco_unit"),
            amount_violations(raw_order_items, "raw_order_items", "subtotal"),
        ]
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()])


def stale_order_report(raw_orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Orders strictly older than ``days`` before the cut-off, and the first and last order time."""
    return raw_orders.agg(
        F.count_if(F.col("created_at") < lookback_cutoff(as_of, days)).alias("stale_orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def inactive_customers(raw_orders: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Customers whose latest order time is strictly before ``days`` ahead of the cut-off."""
    latest = (
        raw_orders.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("created_at").alias("__latest"))
    )
    return latest.agg(F.count_if(F.col("__latest") < lookback_cutoff(as_of, days)).alias("inactive_customers"))


def status_distribution(raw_orders: DataFrame) -> DataFrame:
    """Each status as spelled (NULL as one group), its rows and whether it is a known status."""
    return (
        raw_orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("is_known", is_known_status("status"))
    )


def timestamp_anomalies(raw_orders: DataFrame, as_of) -> DataFrame:
    """Orders without a time or with a time after the cut-off."""
    problem = F.when(F.col("created_at").isNull(), F.lit("missing")).when(F.col("created_at") > as_of_lit(as_of), F.lit("future"))
    return (
        raw_orders.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("order_id", "customer_id", "created_at", "problem")
    )


def shared_emails(raw_customers: DataFrame) -> DataFrame:
    """Normalised emails used by two or more distinct customer ids."""
    keyed = raw_customers.where(F.col("customer_id").isNotNull()).select("customer_id", email_key("email").alias("email_key"))
    return (
        keyed.where(F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .where(F.col("customers") > 1)
    )


def customers_without_orders(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    return _ids(stg_customers, "customer_id").join(_ids(stg_orders, "customer_id"), "customer_id", "left_anti")


def orders_before_signup(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """(order, customer registration) pairs where the order is strictly earlier than the signup.

    Adaptive execution splits the partition of a customer with a large share of the orders.
    """
    orders = stg_orders.select("order_id", "customer_id", "order_date").where(F.col("order_date").isNotNull())
    signups = stg_customers.select("customer_id", "signup_date").where(F.col("signup_date").isNotNull())
    return (
        orders.join(signups, "customer_id")
        .where(F.col("order_date") < F.col("signup_date"))
        .select("order_id", "customer_id", "order_date", "signup_date")
    )


def subtotal_mismatches(raw_order_items: DataFrame) -> DataFrame:
    """Lines whose subtotal at cents differs from the cent price times quantity, rounded."""
    expected = cent_line_amount("preco_unit", "quantidade")
    checked = raw_order_items.where(
        F.col("preco_unit").isNotNull() & F.col("quantidade").isNotNull() & F.col("subtotal").isNotNull()
    )
    return (
        checked.withColumn("__expected", expected)
        .where(cents("subtotal") != F.col("__expected"))
        .select(
            "item_id",
            "order_id",
            "preco_unit",
            "quantidade",
            "subtotal",
            F.col("__expected").cast("double").alias("expected_subtotal"),
        )
    )


def price_mismatches(raw_order_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Per listed product: considered lines and lines charged at none of its catalogue prices."""
    prices = (
        raw_products.where(F.col("product_id").isNotNull() & F.col("preco").isNotNull())
        .select("product_id", cents("preco").alias("__price"))
        .distinct()
    )
    listed = prices.select("product_id").distinct()
    lines = (
        raw_order_items.where(F.col("product_id").isNotNull() & F.col("preco_unit").isNotNull())
        .select("product_id", cents("preco_unit").alias("__price"))
    )
    considered = join_dimension(lines, listed, "product_id", "left_semi")
    matched = join_dimension(considered, prices.withColumn("__listed", F.lit(True)), ["product_id", "__price"], "left")
    return (
        matched.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("__listed").isNull()).alias("off_price_lines"),
        )
        .where(F.col("off_price_lines") > 0)
    )


def key_and_amount_checks(raw: DataFrame, table_name: str, amount: str | None = None) -> DataFrame:
    """Rows with a NULL key, a repeated key or a bad amount, counted in one pass grouped by the key."""
    key = F.col(RAW_KEYS[table_name])
    bad = F.lit(False) if amount is None else F.col(amount).isNull() | (F.col(amount) <= 0)
    keys = raw.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("copies"), F.count_if(bad).alias("bad"))
    checks = {
        "null_key": F.when(F.col("key").isNull(), F.col("copies")),
        "repeated_key": F.when(F.col("key").isNotNull() & (F.col("copies") > 1), F.col("copies")),
    }
    if amount is not None:
        checks["bad_amount"] = F.col("bad")
    totals = keys.agg(*[F.coalesce(F.sum(rows), F.lit(0).cast("long")).alias(check) for check, rows in checks.items()])
    counts = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(table_name).alias("table_name"), F.col(check).alias("failing_rows")) for check in checks])
    return totals.select(F.inline(counts))


def quality_summary(
    raw_customers: DataFrame, raw_products: DataFrame, raw_orders: DataFrame, raw_order_items: DataFrame
) -> DataFrame:
    """Failing row counts per check and table, zero counts included."""

    def count_rows(df: DataFrame, check: str, table: str) -> DataFrame:
        return df.agg(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("failing_rows"))

    return _union(
        [
            key_and_amount_checks(raw_customers, "raw_customers"),
            key_and_amount_checks(raw_products, "raw_products"),
            key_and_amount_checks(raw_orders, "raw_orders", "total"),
            key_and_amount_checks(raw_order_items, "raw_order_items", "subtotal"),
            count_rows(orphan_orders(raw_orders, raw_customers), "orphan_reference", "raw_orders"),
            count_rows(orphan_order_items(raw_order_items, raw_orders), "orphan_reference", "raw_order_items"),
            count_rows(missing_parent(raw_order_items, "product_id", raw_products), "unknown_product", "raw_order_items"),
        ]
    )
