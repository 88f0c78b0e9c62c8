"""Structured Streaming versions of the order ingest and the core aggregates.

Every job reads the raw tables as file streams with their declared schemas, keeps its progress
in a checkpoint folder and can be stopped and restarted at any point: restarting with the same
folders gives the same final result. No watermark is set where the result must count rows
however late they arrive; the state kept is then one row per key (customer, day or order).

``start_*`` functions start a query; ``read_*`` functions give the current result from its
output folder. ``run_*`` functions run a job to the end of the available input in fresh folders
under the session's checkpoint folder and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freguesia.functions.dates import as_of_lit, day_start, elapsed_days, month_start
from freguesia.functions.labels import is_delivered
from freguesia.functions.money import cents
from freguesia.operators.islands import MICROS_PER_DAY, cell, joined_cells
from freguesia.operators.staging import (
    STG_ORDERS_COLUMNS,
    reject_reason,
    stage_order_items,
    stage_orders,
)
from freguesia.plans.reports import product_categories
from freguesia.plans.rfm import score_rfm, segment_counts
from freguesia.session import DEFAULT_AS_OF, fresh_folder
from freguesia.sources.raw import raw_path, read_raw, stored_bytes, stream_raw
from freguesia.sources.schemas import CANCELLED, RETURNED
from freguesia.streaming.sinks import current_rows, latest_rows, start_append, start_merged, summed_rows

# Catalogues up to this many products are broadcast to the line stream.
MAX_BROADCAST_PRODUCTS = 2_000_000

# Bytes of stored orders and lines for each part of the joined state. A task holds the matches of one part.
STATE_BYTES = 16_000_000

BY_CUSTOMER = latest_rows("customer_id")
BY_DAY = latest_rows("day_start")
UNITS = summed_rows("customer_id", "product_id")
BY_CELL = latest_rows("customer_id", "cell")
BY_ORDER = latest_rows("customer_id", "cell", "order_id")

# A customer is overdue once the days since the last order exceed 30.
OVERDUE_DAYS = 31
BURST_GAP_HOURS = 24


def _paths(base: str) -> tuple[str, str]:
    return f"{base}/output", f"{base}/checkpoint"


# Order ingest: staged rows and quarantined rows, through one exactly-once file sink.


def start_order_ingest(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    raw = stream_raw(spark, tables_dir, "raw_orders", max_files_per_trigger)
    reason = reject_reason("raw_orders")
    routed = raw.select(
        "order_id",
        "customer_id",
        "status",
        F.col("total").alias("order_total"),
        F.col("created_at").alias("order_date"),
        month_start("created_at").alias("order_month"),
        is_delivered("status").alias("is_completed"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("staged")).otherwise(F.lit("quarantine")).alias("route"),
    )
    out, ckpt = _paths(base)
    return start_append(routed, out, ckpt, partition_by=["route"], available_now=available_now)


def read_ingested_orders(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(_paths(base)[0]).where(F.col("route") == "staged").select(*STG_ORDERS_COLUMNS)


def read_quarantined_orders(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(_paths(base)[0]).where(F.col("route") == "quarantine").drop("route")


# Per-customer order statistics.


def start_customer_order_stats(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    orders = stage_orders(stream_raw(spark, tables_dir, "raw_orders", max_files_per_trigger))
    updates = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(cents("order_total")).alias("spent_cents"),
        F.count("order_total").alias("priced_orders"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"),
        F.count_if(F.col("status") == RETURNED).alias("returned_orders"),
        F.count_if(F.col("is_completed")).alias("completed_orders"),
    )
    out, ckpt = _paths(base)
    return start_merged(updates, out, ckpt, BY_CUSTOMER, available_now=available_now)


def read_customer_order_stats(spark: SparkSession, base: str, as_of) -> DataFrame:
    state = current_rows(spark, _paths(base)[0], BY_CUSTOMER)
    spent = F.col("spent_cents").cast("double")
    return state.select(
        "customer_id",
        "total_orders",
        spent.alias("total_spent"),
        F.try_divide(spent, F.col("priced_orders")).alias("avg_order_value"),
        elapsed_days("last_order_date", as_of).alias("days_since_last_order"),
        "cancelled_orders",
        "returned_orders",
        "completed_orders",
    )


# Per-customer units and distinct products from the joined order and line streams.


def start_customer_item_stats(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Join the two streams on order id; a line may arrive before or after its order.

    Each micro-batch emits only new (order row, line) matches, reduced to units per
    (customer, product) before they are written. The number of tasks grows with the tables that are there at the start.
    """
    orders = stage_orders(stream_raw(spark, tables_dir, "raw_orders", max_files_per_trigger)).select(
        "order_id", "customer_id"
    )
    lines = stage_order_items(stream_raw(spark, tables_dir, "raw_order_items", max_files_per_trigger)).select(
        F.col("order_id").alias("line_order_id"), "product_id", "quantity"
    )
    pairs = orders.join(lines, F.col("order_id") == F.col("line_order_id")).select(
        "customer_id", "product_id", F.col("quantity").alias("units"), F.lit(1).alias("lines")
    )
    out, ckpt = _paths(base)
    partitions = sum(stored_bytes(spark, raw_path(tables_dir, name)) for name in ("raw_orders", "raw_order_items")) // STATE_BYTES
    return start_merged(pairs, out, ckpt, UNITS, mode="append", available_now=available_now, partitions=partitions)


def read_customer_item_stats(spark: SparkSession, base: str) -> DataFrame:
    per_product = current_rows(spark, _paths(base)[0], UNITS)
    return per_product.groupBy("customer_id").agg(
        F.sum("units").alias("total_items"), F.count("product_id").alias("unique_products")
    )


# Daily order counts and delivered revenue.


def start_daily_revenue(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    orders = stage_orders(stream_raw(spark, tables_dir, "raw_orders", max_files_per_trigger))
    updates = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(day_start("order_date").alias("day_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("is_completed")).alias("completed_orders"),
            F.sum(F.when(F.col("is_completed"), cents("order_total"))).alias("revenue_cents"),
        )
    )
    out, ckpt = _paths(base)
    return start_merged(updates, out, ckpt, BY_DAY, available_now=available_now)


def read_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    state = current_rows(spark, _paths(base)[0], BY_DAY)
    return state.select("day_start", "orders", "completed_orders", F.col("revenue_cents").cast("double").alias("revenue"))


# RFM segment sizes from the delivered-order stream.


def start_rfm_state(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each customer's delivered-order summary (latest time, rows, cent sum) current."""
    delivered = stage_orders(stream_raw(spark, tables_dir, "raw_orders", max_files_per_trigger)).where(F.col("is_completed"))
    updates = delivered.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(cents("order_total")).alias("monetary_cents"),
    )
    out, ckpt = _paths(base)
    return start_merged(updates, out, ckpt, BY_CUSTOMER, available_now=available_now)


def read_rfm_segment_counts(spark: SparkSession, base: str, as_of) -> DataFrame:
    """Segment sizes scored over the current customer summaries, as the batch mart scores them."""
    state = current_rows(spark, _paths(base)[0], BY_CUSTOMER)
    base_rows = state.select(
        "customer_id",
        "last_order_date",
        "frequency",
        F.col("monetary_cents").cast("double").alias("monetary"),
        elapsed_days("last_order_date", as_of).alias("recency_days"),
    )
    return segment_counts(score_rfm(base_rows))


# Order lines enriched with their product category.


def start_item_enrichment(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Left-join each arriving line to the catalogue's category; lines are never dropped."""
    lines = stage_order_items(stream_raw(spark, tables_dir, "raw_order_items", max_files_per_trigger))
    categories = product_categories(read_raw(spark, tables_dir, "raw_products"))
    if categories.count() <= MAX_BROADCAST_PRODUCTS:
        categories = F.broadcast(categories)
    enriched = lines.join(categories, "product_id", "left").select(
        "item_id", "order_id", "product_id", "quantity", "subtotal", "categoria"
    )
    out, ckpt = _paths(base)
    return start_append(enriched, out, ckpt, available_now=available_now)


def read_enriched_items(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(_paths(base)[0])


# Customers who have gone too long without an order.


def start_order_pauses(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the first and last order of each customer in every stretch of 31 days."""
    orders = stage_orders(stream_raw(spark, tables_dir, "raw_orders", max_files_per_trigger)).where(F.col("order_date").isNotNull())
    updates = orders.groupBy("customer_id", cell("order_date", OVERDUE_DAYS * MICROS_PER_DAY).alias("cell")).agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    out, ckpt = _paths(base)
    return start_merged(updates, out, ckpt, BY_CELL, available_now=available_now)


def read_overdue_alerts(spark: SparkSession, base: str, as_of) -> DataFrame:
    """Every pause between orders that had lasted 31 days by ``as_of``, and the order that ended it, if any.

    An alert depends on the clock only, not on a further row of the customer. A late order withdraws or corrects it.
    """
    runs = joined_cells(current_rows(spark, _paths(base)[0], BY_CELL), "customer_id", OVERDUE_DAYS * MICROS_PER_DAY, including=False)
    runs = runs.groupBy("customer_id", "run_start").agg(F.max("last").alias("last_order_date"))
    next_run = F.lead("run_start").over(Window.partitionBy("customer_id").orderBy("run_start"))
    due = F.col("last_order_date") + F.make_dt_interval(F.lit(OVERDUE_DAYS))
    return runs.select("customer_id", "last_order_date", due.alias("due_at"), next_run.alias("returned_at")).where(F.col("due_at") <= as_of_lit(as_of))


# Orders placed in quick succession.


def start_purchase_bursts(
    spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None = None, available_now: bool = True, gap_hours: int = BURST_GAP_HOURS
) -> StreamingQuery:
    """Keep when each order of a customer was placed: its first and last time in every stretch of ``gap_hours``."""
    orders = stage_orders(stream_raw(spark, tables_dir, "raw_orders", max_files_per_trigger)).where(F.col("order_date").isNotNull())
    updates = orders.groupBy("customer_id", cell("order_date", gap_hours * MICROS_PER_DAY // 24).alias("cell"), "order_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    out, ckpt = _paths(base)
    return start_merged(updates, out, ckpt, BY_ORDER, available_now=available_now)


def read_purchase_bursts(spark: SparkSession, base: str, gap_hours: int = BURST_GAP_HOURS) -> DataFrame:
    """Runs of orders at most ``gap_hours`` apart that hold two orders or more.

    A customer's runs are found from one row for each stretch of time; orders are then counted by run.
    """
    orders = current_rows(spark, _paths(base)[0], BY_ORDER)
    cells = orders.groupBy("customer_id", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count(F.lit(1)).alias("__orders"))
    runs = joined_cells(cells, "customer_id", gap_hours * MICROS_PER_DAY // 24, including=True)
    # Single orders, most of all, need no second look.
    whole = Window.partitionBy("customer_id", "run_start")
    busy = runs.withColumns({"burst_end": F.max("last").over(whole), "__orders": F.sum("__orders").over(whole)}).where("__orders > 1")
    found = orders.select("customer_id", "cell", "order_id").join(busy.select("customer_id", "cell", "run_start", "burst_end"), ["customer_id", "cell"])
    bursts = found.groupBy("customer_id", F.col("run_start").alias("burst_start"), "burst_end").agg(F.count_distinct("order_id").alias("orders"))
    return bursts.where(F.col("orders") > 1)


# Whole runs in fresh folders.


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_streaming_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_folder(spark, "order-ingest")
    _run(start_order_ingest(spark, tables_dir, base))
    return read_ingested_orders(spark, base)


def run_streaming_customer_order_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    base = fresh_folder(spark, "customer-order-stats")
    _run(start_customer_order_stats(spark, tables_dir, base))
    return read_customer_order_stats(spark, base, as_of)


def run_streaming_customer_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_folder(spark, "customer-item-stats")
    _run(start_customer_item_stats(spark, tables_dir, base))
    return read_customer_item_stats(spark, base)


def run_streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_folder(spark, "daily-revenue")
    _run(start_daily_revenue(spark, tables_dir, base))
    return read_daily_revenue(spark, base)


def run_streaming_rfm_segment_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    base = fresh_folder(spark, "rfm-state")
    _run(start_rfm_state(spark, tables_dir, base))
    return read_rfm_segment_counts(spark, base, as_of)


def run_streaming_item_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_folder(spark, "item-enrichment")
    _run(start_item_enrichment(spark, tables_dir, base))
    return read_enriched_items(spark, base)


def run_reorder_overdue_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    base = fresh_folder(spark, "order-pauses")
    _run(start_order_pauses(spark, tables_dir, base))
    return read_overdue_alerts(spark, base, as_of)


def run_purchase_bursts(spark: SparkSession, tables_dir: str, gap_hours: int = BURST_GAP_HOURS) -> DataFrame:
    base = fresh_folder(spark, "purchase-bursts")
    _run(start_purchase_bursts(spark, tables_dir, base, gap_hours=gap_hours))
    return read_purchase_bursts(spark, base, gap_hours)
