"""Customer statistics that are kept up to date batch by batch, without reading earlier orders again.

The statistics are stored in parts by a hash of the customer. A batch of new order rows is reduced to one row per customer,
added to the stored rows of the parts it touches, and written to a new folder; the catalogue then points those parts there.
All other parts stay as they are. Each stored row remembers the latest batch it includes, so a batch that was cut off or
is sent again adds nothing twice. Batches must come in order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.dates import lookback_cutoff
from freguesia.functions.money import cent_sum, cents
from freguesia.plans.common import staged_orders
from freguesia.session import DEFAULT_AS_OF, warehouse_folder
from freguesia.sources.schemas import CANCELLED, RETURNED

COUNTS = ["total_orders", "cancelled_orders", "returned_orders", "completed_orders"]
COLUMNS = ["customer_id", "total_orders", "total_spent", "last_order_date", *COUNTS[1:]]
STORED = (
    "customer_id long, total_orders long, total_spent double, last_order_date timestamp_ntz, cancelled_orders long, "
    "returned_orders long, completed_orders long, latest_batch timestamp_ntz"
)


def order_totals(stg_orders: DataFrame, parts: int) -> DataFrame:
    """Statistics of each customer that can be added up, and the part that holds the customer."""
    totals = stg_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        cent_sum("order_total").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"),
        F.count_if(F.col("status") == RETURNED).alias("returned_orders"),
        F.count_if("is_completed").alias("completed_orders"),
    )
    return totals.withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int"))


def _write_parts(rows: DataFrame, name: str) -> str:
    folder = warehouse_folder(rows.sparkSession, f"{name}-{uuid.uuid4().hex}")
    rows.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
    return folder


def _point(spark: SparkSession, name: str, folder: str, parts: list[int]) -> None:
    """Points the stored parts to their subfolders of ``folder``."""
    if parts:
        places = {f"PARTITION (part = {part})": f"LOCATION '{folder}/part={part}'" for part in parts}
        spark.sql(f"ALTER TABLE {name}_parts ADD IF NOT EXISTS {' '.join(f'{k} {v}' for k, v in places.items())}")
        for part, place in places.items():
            spark.sql(f"ALTER TABLE {name}_parts {part} SET {place}")


def store_customer_stats(stg_orders: DataFrame, name: str, parts: int = 64) -> None:
    """Starts view ``name`` afresh from all given orders, over table ``<name>_parts``."""
    spark = stg_orders.sparkSession
    totals = order_totals(stg_orders, parts).withColumn("latest_batch", F.lit(None).cast("timestamp_ntz"))
    folder = _write_parts(totals, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}_parts")
    spark.sql(f"CREATE TABLE {name}_parts ({STORED}, part int) USING parquet PARTITIONED BY (part) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name}_parts RECOVER PARTITIONS")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(COLUMNS)} FROM {name}_parts")


def add_order_batch(batch: DataFrame, since, name: str, parts: int = 64) -> DataFrame:
    """Adds the staged orders of a batch, named by its start ``since``, to the stored statistics.

    Returns every customer of the batch with the updated statistics and ``orders_before``, the order rows before it.
    ``parts`` must be the number that the table was stored with.
    """
    spark = batch.sparkSession
    new = order_totals(batch, parts)
    changed = sorted(row["part"] for row in new.select("part").distinct().collect())  # at most ``parts`` rows
    stored = spark.table(f"{name}_parts").where(F.col("part").isin(changed)).alias("s")
    added = F.coalesce(F.col("s.latest_batch") >= since, F.lit(False))
    zero = F.lit(0).cast("long")

    def total(column: str):
        return F.coalesce(f"s.{column}", zero) + F.when(added, zero).otherwise(F.coalesce(f"n.{column}", zero))

    old_money, new_money = cents("s.total_spent"), cents("n.total_spent")
    money = F.when(added, old_money).otherwise(F.coalesce(old_money + new_money, old_money, new_money))
    in_batch = F.col("n.total_orders").isNotNull()
    rows = stored.join(new.alias("n"), ["part", "customer_id"], "full").select(
        "part",
        "customer_id",
        *[total(c).alias(c) for c in COUNTS],
        money.cast("double").alias("total_spent"),
        F.greatest("s.last_order_date", "n.last_order_date").alias("last_order_date"),
        F.when(in_batch & ~added, since).otherwise(F.col("s.latest_batch")).alias("latest_batch"),
        F.when(in_batch, total("total_orders") - F.col("n.total_orders")).alias("orders_before"),
    )
    folder = _write_parts(rows, name)
    _point(spark, name, folder, changed)
    written = spark.read.schema(f"{STORED}, orders_before long, part int").parquet(folder)
    return written.where(F.col("orders_before").isNotNull()).select("customer_id", "orders_before", *COLUMNS[1:])


def run_incremental_customer_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, table: str = "incremental_customer_stats") -> DataFrame:
    """Store the statistics as they were a day before ``as_of``, then add the orders since."""
    orders, since = staged_orders(spark, tables_dir), lookback_cutoff(as_of, 1)
    is_new = F.coalesce(F.col("order_date") >= since, F.lit(False))
    store_customer_stats(orders.where(~is_new), table)
    return add_order_batch(orders.where(F.col("order_date") >= since), since, table)
