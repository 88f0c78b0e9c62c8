"""Readers and small column helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Table ``documents``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Table ``embeddings``: vec_id, embedding, label."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def limit_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Lowers the session's limit of rows per Arrow batch to ``rows``.

    Texts are long and differ in length; at Spark's default of 10,000 rows a batch can outgrow an executor.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
