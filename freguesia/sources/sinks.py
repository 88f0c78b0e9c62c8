"""Writing results: catalogue tables, temporary views, Parquet folders and JDBC databases."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a catalogue table's schema and rows; returns the rows as written.

    Every call writes a new folder of the session warehouse and then points the table to it. Results of earlier
    calls thus stay as they were, and a job that fails leaves the table as it was. Folders that nobody reads any more
    are for the warehouse's owner to remove.
    """
    spark = df.sparkSession
    location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, location, "parquet")
    return spark.read.parquet(location)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy query under a session view name, replacing any earlier view."""
    df.createOrReplaceTempView(name)
    return df


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace a Parquet folder; returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Replace a database table with the rows of ``df``; every partition writes in parallel."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("overwrite").jdbc(url, table, properties=props)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table; with a numeric partition column the read is split into ranges.

    Times without zone are kept without zone.
    """
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
