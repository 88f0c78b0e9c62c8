"""Exactly-once outputs for streaming jobs.

Append-only results use Spark's file sink, whose commit log makes every micro-batch land once.
Other results are written by micro-batch, each into a folder named after its batch id, which is
replaced if the batch is replayed after a failure. A merge function turns the batches into the current
rows: the latest row of each key, or sums.

So that reads don't grow with the age of a job, it also writes the merged rows to a snapshot every
``SNAPSHOT_EVERY`` batches. Readers take the latest finished snapshot and the batches after it. Older
folders are left to the storage's own retention rules.

State is kept in RocksDB on the executors' disks, so it may outgrow their memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from freguesia.sources.raw import limit_tasks

BATCH = "batch_id"
SNAPSHOT_EVERY = 50
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Merge = Callable[[DataFrame], DataFrame]


def latest_rows(*keys: str) -> Merge:
    """Of each key, the row of the highest batch."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
        return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])

    return merge


def summed_rows(*keys: str) -> Merge:
    """Of each key, the sums of the other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])

    return merge


def _snapshots(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}-snapshots"


def latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The last batch that a finished snapshot covers."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{_snapshots(out_dir)}/{BATCH}=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)


def current_rows(spark: SparkSession, out_dir: str, merge: Merge) -> DataFrame:
    """The merged rows of all batches so far."""
    limit_tasks(spark, out_dir)
    rows = spark.read.parquet(out_dir)
    upto = latest_snapshot(spark, out_dir)
    if upto is not None:
        snapshot = spark.read.parquet(f"{_snapshots(out_dir)}/{BATCH}={upto}").withColumn(BATCH, F.lit(upto))
        rows = rows.where(F.col(BATCH) > upto).unionByName(snapshot)
    return merge(rows)


def _start(writer: DataStreamWriter, spark: SparkSession, checkpoint_dir: str, available_now: bool, path: str | None = None, partitions: int = 0) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query copies the session's settings when it starts.
    settings = {STATE_STORE: ROCKSDB, SHUFFLE_PARTITIONS: str(max(partitions, int(spark.conf.get(SHUFFLE_PARTITIONS))))}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_merged(rows: DataFrame, out_dir: str, checkpoint_dir: str, merge: Merge, mode: str = "update", available_now: bool = True, partitions: int = 0) -> StreamingQuery:
    """Write each micro-batch to a folder of its own, for ``current_rows``.

    In mode ``append`` a batch is merged before it is written; in mode ``update`` its keys are distinct already.
    A new query keeps its state in at least ``partitions`` parts; one that is resumed keeps the number it began with.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = merge(batch) if mode == "append" else batch
        changed.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{BATCH}={batch_id}")
        spark = batch.sparkSession
        if (batch_id + 1) % SNAPSHOT_EVERY == 0 and latest_snapshot(spark, out_dir) != batch_id:
            current_rows(spark, out_dir, merge).write.mode("overwrite").parquet(f"{_snapshots(out_dir)}/{BATCH}={batch_id}")

    return _start(rows.writeStream.outputMode(mode).foreachBatch(write), rows.sparkSession, checkpoint_dir, available_now, partitions=partitions)


def start_append(rows: DataFrame, out_dir: str, checkpoint_dir: str, partition_by: list[str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet folder through the file sink (exactly once)."""
    writer = rows.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, rows.sparkSession, checkpoint_dir, available_now, out_dir)
