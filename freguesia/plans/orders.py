"""Orders across time and across products: current rows, facts, gaps, retention and affinity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.functions.dates import as_of_lit, days_between
from freguesia.operators.joins import join_dimension
from freguesia.operators.staging import STG_ORDERS_COLUMNS, completed_orders
from freguesia.plans.common import staged_order_items, staged_orders, staged_tables
from freguesia.plans.reports import product_categories
from freguesia.session import DEFAULT_AS_OF
from freguesia.sources.raw import read_raw
from freguesia.sources.schemas import CANCELLED, DELIVERED, PROCESSING, RETURNED
from freguesia.sources.sinks import overwrite_table


def status_progress(status: Column) -> Column:
    """How far an order has come; a return follows a delivery, unknown statuses come before all others."""
    progress = F.lit(0)
    for step, known in enumerate([PROCESSING, CANCELLED, DELIVERED, RETURNED], start=1):
        progress = F.when(status == known, step).otherwise(progress)
    return progress


def current_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per order id: the one with the furthest status, then the latest.

    Remaining ties go to the larger total, the larger customer id and the first status by name; NULL loses.
    Spark keeps one row per order in each task before the shuffle, so an order sent very often is no hot key.
    """
    best_first = Window.partitionBy("order_id").orderBy(
        status_progress(F.col("status")).desc(),
        F.col("order_date").desc_nulls_last(),
        F.col("order_total").desc_nulls_last(),
        F.col("customer_id").desc_nulls_last(),
        F.col("status").asc_nulls_last(),
    )
    return stg_orders.withColumn("__place", F.row_number().over(best_first)).where("__place = 1").select(*STG_ORDERS_COLUMNS)


def residences(stg_customers: DataFrame) -> DataFrame:
    """City and state of each customer by the time from which they hold: ``since`` to before ``until``.

    The earliest registration also holds for all time before it, so its ``since`` is NULL.
    """
    one_per_time = stg_customers.groupBy("customer_id", "signup_date").agg(
        F.min_by(F.struct("city", "state"), F.struct(F.col("state").isNull(), "state", F.col("city").isNull(), "city")).alias("home")
    )
    in_time = Window.partitionBy("customer_id").orderBy(F.col("signup_date").asc_nulls_first())
    return one_per_time.select(
        "customer_id",
        F.when(F.row_number().over(in_time) > 1, F.col("signup_date")).alias("since"),
        F.lead("signup_date").over(in_time).alias("until"),
        "home.city",
        "home.state",
    )


def sales_facts(stg_customers: DataFrame, stg_orders: DataFrame, stg_order_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """One row per distinct order line, with its order, its category and where the customer lived then.

    Residences are cut into spans that don't overlap, so an order meets one of them at most.
    """
    orders = current_orders(stg_orders).select("order_id", "customer_id", "status", "order_date").alias("o")
    homes = residences(stg_customers).alias("h")
    at = F.col("o.order_date")
    holds = F.when(at.isNull(), F.col("h.since").isNull()).otherwise(
        (F.col("h.since").isNull() | (at >= F.col("h.since"))) & (F.col("h.until").isNull() | (at < F.col("h.until")))
    )
    placed = orders.join(homes, (F.col("o.customer_id") == F.col("h.customer_id")) & holds, "left").select("o.*", "h.city", "h.state")
    lines = join_dimension(stg_order_items.distinct(), product_categories(raw_products), "product_id", "left")
    return lines.join(placed, "order_id").select(
        "item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "status",
        "categoria",
        "city",
        "state",
        "quantity",
        "subtotal",
    )


def customer_order_gaps(stg_orders: DataFrame) -> DataFrame:
    """Mean and longest time between a customer's consecutive orders, in days; NULL for a single order.

    Orders are first reduced to one row per customer and day, so a customer with a large share of all
    orders is worked on in as many tasks as there are days.
    """
    orders = stg_orders.where(F.col("order_date").isNotNull()).groupBy("customer_id", "order_id").agg(F.min("order_date").alias("at"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("at")
    days = (
        orders.withColumn("day", F.to_date("at"))
        .withColumn("gap", days_between(F.lag("at").over(in_day), F.col("at")))
        .groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("orders"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
    )
    before = F.lag("last").over(Window.partitionBy("customer_id").orderBy("day"))
    per_customer = (
        days.withColumn("gap", F.greatest("gap", days_between(before, F.col("first"))))
        .groupBy("customer_id")
        .agg(F.sum("orders").alias("orders"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("gap").alias("gap"))
    )
    mean = F.try_divide(days_between(F.col("first"), F.col("last")), F.col("orders") - 1)
    return per_customer.select("customer_id", "orders", mean.alias("mean_gap_days"), F.col("gap").alias("longest_gap_days"))


def cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again, by months since then.

    Orders become one row per customer and month before anything else.
    """
    months = stg_orders.where(F.col("order_month").isNotNull()).select("customer_id", "order_month").distinct()
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    since = lambda part: part("order_month") - part("cohort_month")
    active = (
        months.withColumn("cohort_month", cohort)
        .withColumn("months_since", (since(F.year) * 12 + since(F.month)).cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer of a cohort orders in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") * 100.0 / F.col("cohort_size")).cast("double").alias("retention_pct"),
    )


def product_affinity_pairs(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Support and lift of every two products that share a delivered order.

    Pairs are formed within an order only and counted before they are shuffled.
    """
    delivered = completed_orders(stg_orders).select("order_id")
    lines = stg_order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    baskets = lines.join(delivered, "order_id", "left_semi").distinct()
    n = F.lit(float(baskets.select("order_id").distinct().count()))
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("baskets"))
    first, second = (baskets.withColumnRenamed("product_id", c) for c in ("product_a", "product_b"))
    pairs = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for c in ("product_a", "product_b"):
        pairs = join_dimension(pairs, holding.select(F.col("product_id").alias(c), F.col("baskets").alias(f"{c}_baskets")), c, "inner")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        (F.col("orders_together") / n).alias("support"),
        (F.col("orders_together") * n / (F.col("product_a_baskets") * F.col("product_b_baskets"))).alias("lift"),
    )


def second_order_survival(stg_orders: DataFrame, as_of) -> DataFrame:
    """How long customers take to order again, with those who haven't yet counted up to ``as_of``.

    One row per day of waiting on which second orders came; ``still_waiting`` is the Kaplan-Meier estimate. Only each
    customer's first two orders leave a task, and there are no more rows than days in the data.
    """
    orders = current_orders(stg_orders).where(F.col("order_date") <= as_of_lit(as_of)).select("customer_id", "order_date")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    first_two = orders.withColumn("__place", place).where("__place <= 2").groupBy("customer_id")
    waits = first_two.agg(F.min("order_date").alias("first"), F.max("order_date").alias("second"), (F.count(F.lit(1)) > 1).alias("again"))
    wait = F.timestamp_diff("DAY", F.col("first"), F.when(F.col("again"), F.col("second")).otherwise(as_of_lit(as_of)))
    days = waits.groupBy(wait.cast("int").alias("day")).agg(F.count(F.lit(1)).alias("waits"), F.count_if("again").alias("second_orders"))
    longest_first, in_order = Window.orderBy(F.desc("day")), Window.orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("waits").over(longest_first)).where("second_orders > 0")
    still = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(in_order)
    return at_risk.select("day", "at_risk", "second_orders", still.alias("still_waiting"))


# Jobs over a folder of raw tables.


def run_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_orders(staged_orders(spark, tables_dir))


def run_sales_facts(spark: SparkSession, tables_dir: str, table: str = "sales_facts") -> DataFrame:
    """Build the facts and overwrite table ``sales_facts``."""
    staged = staged_tables(spark, tables_dir)
    return overwrite_table(sales_facts(*staged, read_raw(spark, tables_dir, "raw_products")), table)


def run_customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_order_gaps(staged_orders(spark, tables_dir))


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(staged_orders(spark, tables_dir))


def run_product_affinity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_affinity_pairs(staged_orders(spark, tables_dir), staged_order_items(spark, tables_dir))


def run_second_order_survival(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return second_order_survival(staged_orders(spark, tables_dir), as_of)
