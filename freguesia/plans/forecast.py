"""Which customers will stop ordering: a forecast learned from the past and tested on later orders.

The churn label of ``plans.churn`` says who has been away for 30 days, which the features already show. Here the
label lies in the future of the features: it says who places no order in the 30 days after a snapshot. The model is
trained on a snapshot old enough for its label to be complete before the backtest's snapshot, so the backtest
is a true forecast.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.dates import as_of_lit
from freguesia.operators.evaluation import roc_auc
from freguesia.plans.churn import churn_features
from freguesia.plans.common import Staged, staged_tables
from freguesia.plans.model import LABEL, ModelSettings, fit_churn_pipeline, scaling_constants, score, training_partitions
from freguesia.session import DEFAULT_AS_OF, as_of_text, warehouse_folder

log = logging.getLogger(__name__)

LAPSE_DAYS = 30


def snapshot(staged: Staged, at) -> DataFrame:
    """The churn features as they were at ``at``, of customers who had ordered by then."""
    past = staged.orders.where(F.col("order_date") <= as_of_lit(at))
    return churn_features(staged.customers, past, staged.order_items, at).where(F.col("total_orders") > 0)


def lapses(features: DataFrame, stg_orders: DataFrame, at: _dt.datetime, days: int = LAPSE_DAYS) -> DataFrame:
    """``features`` with the label replaced: 1 when no order follows within ``days`` days after ``at``, else 0."""
    date = F.col("order_date")
    later = stg_orders.where((date > as_of_lit(at)) & (date <= as_of_lit(at + _dt.timedelta(days=days))))
    back = later.select("customer_id").distinct().withColumn("__back", F.lit(1))
    return features.join(back, "customer_id", "left").withColumn(LABEL, F.when(F.col("__back").isNull(), 1).otherwise(0)).drop("__back")


def fit_lapse_model(train: DataFrame, settings: ModelSettings) -> PipelineModel:
    """Scaler and trees over all rows of ``train``.

    Rows are dealt and ordered by their values, so the model doesn't depend on how the tables' files were cut.
    """
    rows = train.count()
    if not rows:
        raise ValueError("no customer had ordered by the training snapshot; choose a later as_of")
    partitions = training_partitions(rows, train.sparkSession.sparkContext.defaultParallelism)
    dealt = train.repartition(partitions, "customer_id").sortWithinPartitions("customer_id", *settings.features)
    constants = scaling_constants(dealt, settings.features).orderBy("position").collect()
    return fit_churn_pipeline(dealt, constants, settings)


def churn_forecast(staged: Staged, as_of, folder: str, settings: ModelSettings = ModelSettings()) -> tuple[DataFrame, float]:
    """The backtest's and today's lapse probabilities, and the backtest's ROC AUC.

    ``folder`` must be new; it receives the training rows, the model, the forecasts and the metrics. The AUC is NaN
    when the backtest's customers all lapsed or all came back.
    """
    spark = staged.orders.sparkSession
    now = _dt.datetime.fromisoformat(as_of_text(as_of))
    then, before = now - _dt.timedelta(days=LAPSE_DAYS), now - _dt.timedelta(days=2 * LAPSE_DAYS)
    lapses(snapshot(staged, before), staged.orders, before).write.parquet(f"{folder}/training")
    model = fit_lapse_model(spark.read.parquet(f"{folder}/training"), settings)
    model.save(f"{folder}/model")
    parts = []
    for at, features in ((then, lapses(snapshot(staged, then), staged.orders, then)), (now, snapshot(staged, now).withColumn(LABEL, F.lit(None).cast("int")))):
        scored = score(model, features)
        parts.append(scored.select(as_of_lit(at).alias("snapshot_at"), "customer_id", F.col(LABEL).alias("lapsed"), F.col("churn_probability").alias("lapse_probability")))
    parts[0].unionByName(parts[1]).write.parquet(f"{folder}/forecast")
    forecast = spark.read.parquet(f"{folder}/forecast")
    backtest = forecast.where(F.col("lapsed").isNotNull())
    auc = roc_auc(backtest, "lapsed", "lapse_probability") if backtest.select("lapsed").distinct().count() == 2 else float("nan")
    spark.createDataFrame([("backtest_roc_auc", auc)], "metric string, value double").write.parquet(f"{folder}/metrics")
    log.info("backtest ROC AUC %.4f", auc)
    return forecast, auc


def run_churn_forecast(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Forecast in a new folder under the warehouse, apart from the churn mart's models."""
    folder = warehouse_folder(spark, f"models/churn_forecast/{uuid.uuid4().hex}")
    return churn_forecast(staged_tables(spark, tables_dir), as_of, folder, settings)[0]
