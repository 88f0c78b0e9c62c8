"""The churn model: stratified split, standardisation, gradient-boosted trees, scoring.

Defaults: ten features in a fixed order (NULL as 0), an 80/20 split stratified by the label with
seed 42, standardisation with the training rows' mean and population deviation, and 200 trees of
depth 4 with learning rate 0.05 and seed 42.

The scaler is a ``SQLTransformer`` holding the fitted constants, so scaler and trees are saved and
loaded together as one ``PipelineModel`` and scoring later applies the same constants unchanged.

The label is a threshold on ``days_since_last_order``, one of the features, so the held-out AUC of
the default model measures how well the trees relearn that threshold, not predictive skill. The
nine-feature model (``WITHOUT_RECENCY``) measures the real signal.
"""

from __future__ import annotations

import hashlib
import logging
import math
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.functions.labels import HIGH_RISK, risk_band
from freguesia.operators.boosting import fit_boosted_trees
from freguesia.operators.evaluation import classification_report, roc_auc
from freguesia.operators.ranking import add_tile
from freguesia.operators.sampling import stratified_split
from freguesia.plans.churn import FEATURE_COLUMNS, build_churn_features
from freguesia.session import DEFAULT_AS_OF, as_of_text, warehouse_folder
from freguesia.sources.raw import raw_path
from freguesia.sources.sinks import overwrite_table

log = logging.getLogger(__name__)

LABEL = "is_churned"
WITHOUT_RECENCY = [c for c in FEATURE_COLUMNS if c != "days_since_last_order"]
MART_CHURN_COLUMNS = ["customer_id", "churn_probability", "churn_segment", "is_churned"]
# Training rows per partition: enough work per task, and the partition count grows with the data.
TRAIN_ROWS_PER_PARTITION = 200_000


@dataclass(frozen=True)
class ModelSettings:
    features: tuple[str, ...] = tuple(FEATURE_COLUMNS)
    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    seed: int = 42
    max_bins: int = 32
    test_fraction: float = 0.2


@dataclass
class ChurnRun:
    """Everything one training run produces."""

    model: PipelineModel
    folder: str
    split: DataFrame
    scaling: DataFrame
    scored: DataFrame
    auc: float
    report: DataFrame
    settings: ModelSettings = field(default_factory=ModelSettings)


def runs_folder(spark: SparkSession, tables_dir: str, as_of, settings: ModelSettings) -> str:
    """Where the runs over one input with one cut-off and one set of settings lie, each in a folder of its own."""
    key = hashlib.sha256(repr((tables_dir, as_of_text(as_of), settings)).encode()).hexdigest()[:16]
    return warehouse_folder(spark, f"models/churn/{key}")


def input_state(spark: SparkSession, tables_dir: str) -> str:
    """Digest of the paths, sizes and modification times of the files that the features are made of."""
    paths = [raw_path(tables_dir, name) for name in ("raw_customers", "raw_orders", "raw_order_items")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    rows = files.select("path", "length", F.unix_micros("modificationTime")).collect()
    return hashlib.sha256(repr(sorted(map(tuple, rows))).encode()).hexdigest()[:16]


def latest_run(spark: SparkSession, tables_dir: str, as_of, settings: ModelSettings, state: str = "") -> str | None:
    """Folder of the newest finished run, of those over the input in ``state`` if given; its metrics are written last."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{runs_folder(spark, tables_dir, as_of, settings)}/{state}*/metrics/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    newest = max(found, key=lambda f: (f.getModificationTime(), f.getPath().toString()), default=None)
    return newest and newest.getPath().getParent().getParent().toString()


def _filled(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def scaling_constants(train: DataFrame, features: list[str] | tuple[str, ...]) -> DataFrame:
    """Mean and population deviation of each feature over the training rows (NULL as 0).

    One aggregate pass; ``scale`` is the deviation, or 1 when the deviation is 0.
    """
    row = train.agg(
        *[F.avg(_filled(c)).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(_filled(c)).alias(f"s{i}") for i, c in enumerate(features)],
    )
    stacked = ", ".join(f"'{c}', {i + 1}, m{i}, s{i}" for i, c in enumerate(features))
    return row.selectExpr(f"stack({len(features)}, {stacked}) AS (feature, position, mean, std)").select(
        "feature",
        F.col("position").cast("int"),
        F.col("mean").cast("double"),
        F.col("std").cast("double"),
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).cast("double").alias("scale"),
    )


def _exact(value: float) -> str:
    return f"CAST('{value!r}' AS DOUBLE)"


def scaler(constants: list) -> SQLTransformer:
    """A pipeline stage that standardises the features with fixed constants."""
    parts = [
        f"(coalesce(CAST({r['feature']} AS DOUBLE), 0D) - {_exact(r['mean'])}) / {_exact(r['scale'])} AS z_{r['feature']}"
        for r in constants
    ]
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def training_partitions(rows: int, cores: int) -> int:
    """Partitions for ``rows``; beyond one for each core a multiple of the cores, since every tree waits for the last task."""
    needed = max(1, math.ceil(rows / TRAIN_ROWS_PER_PARTITION))
    return needed if needed <= cores else max(1, round(needed / cores)) * cores


def fit_churn_pipeline(train: DataFrame, constants: list, settings: ModelSettings) -> PipelineModel:
    """Scaler and trees, fitted on all rows of ``train``."""
    scaling = scaler(constants)
    inputs = [f"z_{c}" for c in settings.features]
    trees = fit_boosted_trees(scaling.transform(train), inputs, LABEL, settings.trees, settings.depth, settings.learning_rate, settings.max_bins)
    return PipelineModel([scaling, trees])


def fit_churn_model(train: DataFrame, constants: list, settings: ModelSettings) -> PipelineModel:
    rows = train.count()
    dealt = train.repartition(training_partitions(rows, train.sparkSession.sparkContext.defaultParallelism))
    return fit_churn_pipeline(dealt, constants, settings)


def score(model: PipelineModel, features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Positive-class probability and risk band for every feature row."""
    scored = model.transform(features).withColumn(
        "churn_probability", vector_to_array(F.col("probability")).getItem(1)
    )
    return scored.select(
        "customer_id",
        "churn_probability",
        risk_band("churn_probability").alias("churn_segment"),
        F.col(LABEL).cast("int").alias(LABEL),
        *(keep or []),
    )


def train_churn_model(features: DataFrame, folder: str, settings: ModelSettings = ModelSettings()) -> ChurnRun:
    """Split, fit scaler and trees on the training rows, evaluate on the held-out rows, score all.

    ``folder`` must be new; it receives the model, the scored rows and, last, the metrics.
    """
    split = stratified_split(features, LABEL, "customer_id", settings.test_fraction, settings.seed)
    train = split.where(F.col("split") == "train")
    scaling = scaling_constants(train, settings.features)
    constants = scaling.orderBy("position").collect()
    model = fit_churn_model(train, constants, settings)
    model.save(f"{folder}/model")
    spark = features.sparkSession
    score(model, split, keep=["total_spent", "split"]).write.parquet(f"{folder}/scored")
    # The stored scores are evaluated, so that no row goes through all trees again.
    scored = spark.read.parquet(f"{folder}/scored")
    held_out = scored.where("split = 'test'").withColumn("prediction", (F.col("churn_probability") >= 0.5).cast("int"))
    auc = roc_auc(held_out, LABEL, "churn_probability")
    report = classification_report(held_out, LABEL, "prediction")
    log.info("held-out ROC AUC %.4f", auc)
    log.info("classification report: %s", {r["metric"]: r["value"] for r in report.collect()})
    spark.createDataFrame([("roc_auc", auc)], "metric string, value double").unionByName(report).write.parquet(f"{folder}/metrics")
    return ChurnRun(model, folder, split, scaling, scored, auc, report, settings)


def risk_band_counts(mart: DataFrame) -> DataFrame:
    """Rows and churned rows per risk band (NULL band included)."""
    return mart.groupBy("churn_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(LABEL).cast("long").alias("churned")
    )


def calibration(scored: DataFrame, deciles: int = 10) -> DataFrame:
    """Mean predicted probability against the observed churn share, per decile of the held-out rows."""
    test = scored.where(F.col("split") == "test")
    ranked = add_tile(test, [F.col("churn_probability").asc(), F.col("customer_id").asc()], deciles, "decile")
    return ranked.groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg(LABEL).alias("churned_share"),
    )


def high_risk_top_spenders(scored: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` highest-spending rows of the high-risk band, for retention campaigns."""
    order = [F.col("total_spent").desc(), F.col("churn_probability").desc(), F.col("customer_id").asc()]
    leaders = scored.where(F.col("churn_segment") == HIGH_RISK).orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "total_spent",
        "churn_probability",
    )


# Jobs over a folder of raw tables.


def run_churn_model(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    settings: ModelSettings = ModelSettings(),
    table: str | None = "mart_churn",
) -> tuple[ChurnRun, DataFrame]:
    """Train, save, evaluate and score in a new folder; then overwrite the churn mart when ``table`` is given.

    The mart that is returned reads the run's own folder, so a later run doesn't change it.
    """
    # Taken before the tables are read: rows that arrive in between lead to a new run later.
    folder = f"{runs_folder(spark, tables_dir, as_of, settings)}/{input_state(spark, tables_dir)}-{uuid.uuid4().hex}"
    run = train_churn_model(build_churn_features(spark, tables_dir, as_of), folder, settings)
    mart = run.scored.select(*MART_CHURN_COLUMNS)
    if table:
        overwrite_table(mart, table)
    return run, mart


def finished_run(spark: SparkSession, tables_dir: str, as_of, settings: ModelSettings = ModelSettings()) -> str:
    """Folder of a finished run over the tables as they are now; trains only when there is none."""
    return latest_run(spark, tables_dir, as_of, settings, input_state(spark, tables_dir)) or run_churn_model(spark, tables_dir, as_of, settings, table=None)[0].folder


def run_mart_churn(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return run_churn_model(spark, tables_dir, as_of)[1]


def run_churn_holdout_evaluation(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, settings=ModelSettings()) -> DataFrame:
    return spark.read.parquet(f"{finished_run(spark, tables_dir, as_of, settings)}/metrics")


def run_churn_model_without_recency(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, trees: int = 200) -> DataFrame:
    """The model without the leaking feature: held-out AUC and the sizes of both parts."""
    folder = finished_run(spark, tables_dir, as_of, ModelSettings(features=tuple(WITHOUT_RECENCY), trees=trees))
    sizes = spark.read.parquet(f"{folder}/scored").groupBy(F.concat("split", F.lit("_rows")).alias("metric"))
    auc = spark.read.parquet(f"{folder}/metrics").where("metric = 'roc_auc'")
    return auc.unionByName(sizes.agg(F.count(F.lit(1)).cast("double").alias("value")))


def run_churn_train_test_split(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    features = build_churn_features(spark, tables_dir, as_of)
    return stratified_split(features, LABEL, "customer_id").select("customer_id", LABEL, "split")


def run_churn_feature_scaling(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    features = build_churn_features(spark, tables_dir, as_of)
    train = stratified_split(features, LABEL, "customer_id").where(F.col("split") == "train")
    return scaling_constants(train, FEATURE_COLUMNS)


def run_churn_risk_band_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, settings=ModelSettings()) -> DataFrame:
    return risk_band_counts(spark.read.parquet(f"{finished_run(spark, tables_dir, as_of, settings)}/scored"))


def run_high_risk_top_spenders(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, settings=ModelSettings()) -> DataFrame:
    return high_risk_top_spenders(spark.read.parquet(f"{finished_run(spark, tables_dir, as_of, settings)}/scored"))


def run_churn_model_calibration(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, settings=ModelSettings()) -> DataFrame:
    return calibration(spark.read.parquet(f"{finished_run(spark, tables_dir, as_of, settings)}/scored"))


def rescore(spark: SparkSession, tables_dir: str, as_of, run_folder: str, table: str | None = "mart_churn") -> DataFrame:
    """Score features at ``as_of`` with a run's model, unchanged, and overwrite the churn mart."""
    model = PipelineModel.load(f"{run_folder}/model")
    path = f"{warehouse_folder(spark, 'models/rescored')}/{uuid.uuid4().hex}"
    score(model, build_churn_features(spark, tables_dir, as_of)).write.parquet(path)
    mart = spark.read.parquet(path)
    if table:
        overwrite_table(mart, table)
    return mart


def run_churn_rescoring(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, trained_as_of=None, settings=ModelSettings()
) -> DataFrame:
    """Rescore at ``as_of`` with the newest model saved for ``trained_as_of`` (default: the same cut-off).

    The tables may have changed since. A model is trained only on a warehouse that has none.
    """
    trained = trained_as_of or as_of
    run_folder = latest_run(spark, tables_dir, trained, settings) or finished_run(spark, tables_dir, trained, settings)
    return rescore(spark, tables_dir, as_of, run_folder)
