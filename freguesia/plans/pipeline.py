"""End-to-end jobs: loading the raw layer, the full analytics run, and exporting the marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.plans.model import MART_CHURN_COLUMNS, ModelSettings, run_churn_model
from freguesia.plans.rfm import mart_rfm, segment_counts
from freguesia.plans.staging import publish_staging
from freguesia.session import DEFAULT_AS_OF
from freguesia.sources.raw import read_raw
from freguesia.sources.schemas import RAW_SCHEMAS
from freguesia.sources.sinks import overwrite_table, read_jdbc, write_jdbc

log = logging.getLogger(__name__)


def load_raw_tables(spark: SparkSession, tables_dir: str, table_prefix: str = "") -> DataFrame:
    """Load the four raw files with their declared schemas into catalogue tables.

    A file with a column that cannot be read as declared fails before anything is written.
    Rows are kept exactly as given. Each table is replaced whole, so rerunning after a stop
    leaves one complete copy. Returns rows read and written per table.
    """
    sources = {name: read_raw(spark, tables_dir, name, validate=True) for name in RAW_SCHEMAS}
    report = []
    for name, df in sources.items():
        rows_read = df.count()
        written = overwrite_table(df, f"{table_prefix}{name}")
        report.append((name, rows_read, written.count()))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint")


def run_raw_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_raw_tables(spark, tables_dir)


def run_analytics_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, settings=ModelSettings()) -> DataFrame:
    """Staging views, then the RFM mart, then the churn mart; segment sizes and held-out AUC.

    The cut-off is resolved once and used by every step. A rerun replaces every output.
    """
    staged = publish_staging(spark, tables_dir)
    rfm_table = overwrite_table(mart_rfm(staged.orders, as_of), "mart_rfm")
    run, _ = run_churn_model(spark, tables_dir, as_of, settings)
    segments = segment_counts(rfm_table).select(
        F.concat(F.lit("segment:"), F.col("segment")).alias("metric"), F.col("customers").cast("double").alias("value")
    )
    auc = spark.createDataFrame([("roc_auc", run.auc)], "metric string, value double")
    log.info("run summary: AUC %.4f", run.auc)
    return segments.unionByName(auc)


def export_marts(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    properties: dict | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Build both marts and replace the database tables ``mart_rfm`` and ``mart_churn`` over JDBC.

    Each table is read back and compared with the mart it came from; a difference fails the job.
    Returns rows written per table.
    """
    staged = publish_staging(spark, tables_dir)
    rfm_table = overwrite_table(mart_rfm(staged.orders, as_of), "mart_rfm")
    _, churn_table = run_churn_model(spark, tables_dir, as_of)
    report = []
    for name, mart in (("mart_rfm", rfm_table), ("mart_churn", churn_table.select(*MART_CHURN_COLUMNS))):
        write_jdbc(mart, url, name, properties)
        back = read_jdbc(spark, url, name, properties).select(*mart.columns)
        if back.exceptAll(mart).count() or mart.exceptAll(back).count():
            raise RuntimeError(f"{name} read back from the database differs from the mart")
        report.append((name, mart.count()))
    return spark.createDataFrame(report, "table_name string, rows_written bigint")
