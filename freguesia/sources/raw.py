"""Reading the raw tables with their declared schemas, in batch and as streams."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from freguesia.sources.schemas import RAW_SCHEMAS

# Physical types that read losslessly as the declared type.
_WIDENINGS = {
    T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType()),
    T.DoubleType(): (T.FloatType(), T.ByteType(), T.ShortType(), T.IntegerType()),
}


#: Bytes of stored or shuffled rows that one task takes, at most. Compressed rows take many times that in memory.
TASK_BYTES = 8_000_000


class SchemaMismatchError(ValueError):
    """A raw file has a column that cannot be read as its declared type."""


class RawTables(NamedTuple):
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


def raw_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise when a declared column is missing or stored with a type it cannot be read as."""
    present = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        actual = present.get(field.name)
        if actual is None:
            problems.append(f"{field.name}: missing")
        elif actual != field.dataType and actual not in _WIDENINGS.get(field.dataType, ()):
            problems.append(f"{field.name}: stored as {actual.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{name} cannot be read as declared: " + "; ".join(problems))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or folder; 0 while there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(folder).getLength() if files.exists(folder) else 0


def limit_tasks(spark: SparkSession, path: str) -> None:
    """Lets the number of tasks grow with the table at ``path``, not the rows of each task.

    Lowers the session's limits for a task's share of files and shuffles, and raises the number of shuffle partitions
    that adaptive execution starts from. Settings that are already stricter stay.
    """
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if as_bytes(spark.conf.get(name)) > TASK_BYTES:
            spark.conf.set(name, str(TASK_BYTES))
    # Joined tables and the columns made on the way are shuffled too.
    needed, name = 2 * stored_bytes(spark, path) // TASK_BYTES, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if needed > int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(name, str(needed))


def read_raw(spark: SparkSession, tables_dir: str, name: str, validate: bool = True) -> DataFrame:
    """One raw table with its declared schema; the file's own schema is checked first."""
    declared = RAW_SCHEMAS[name]
    path = raw_path(tables_dir, name)
    if validate:
        check_schema(name, spark.read.parquet(path).schema, declared)
    limit_tasks(spark, path)
    return spark.read.schema(declared).parquet(path)


def read_raw_tables(spark: SparkSession, tables_dir: str, validate: bool = True) -> RawTables:
    """The four raw tables, lazily. Nothing is scanned until a job asks for columns."""
    return RawTables(
        customers=read_raw(spark, tables_dir, "raw_customers", validate),
        products=read_raw(spark, tables_dir, "raw_products", validate),
        orders=read_raw(spark, tables_dir, "raw_orders", validate),
        order_items=read_raw(spark, tables_dir, "raw_order_items", validate),
    )


def stream_raw(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream with its declared schema.

    New files that land in the table's folder arrive as new rows. The last character of the path
    is written as a one-letter class so the path is a pattern: the file source then accepts the
    table whether it is a folder of files or a single file.
    """
    path = raw_path(tables_dir, name)
    pattern = path[:-1] + f"[{path[-1]}]"
    limit_tasks(spark, path)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
