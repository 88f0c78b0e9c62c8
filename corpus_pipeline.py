"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the stage before it kept, in the columns of table ``documents``.
Its result is written as Parquet before the next stage reads it, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from freguesia.llm import ngram_join, piece_encoding, quality_rules, secret_scan, source_mixing, tables
from freguesia.session import checkpoint_root, shuffles_removed


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops rejected documents, and from the others the lines that their host repeats everywhere."""
    return quality_rules.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return ngram_join.first_of_each_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials and other random strings by the name of their kind."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Chooses documents to the target weights; one that is read for several epochs is repeated."""
    return source_mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns each text into piece ids."""
    return piece_encoding.encode(docs, piece_encoding.model_bytes())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to table ``documents`` and returns the encoded corpus.

    The stages' results stay in a new folder under the session's checkpoint folder.
    """
    docs = tables.read_documents(spark, sf_dir)
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        with shuffles_removed(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
