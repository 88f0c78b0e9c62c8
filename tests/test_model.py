"""Churn model properties and the evaluation metrics against independent computations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from freguesia.operators.boosting import fit_boosted_trees
from freguesia.operators.evaluation import classification_report, roc_auc
from freguesia.plans.churn import build_churn_features
from freguesia.operators.sampling import class_quotas
from freguesia.plans import model, pipeline, rfm
from freguesia.plans.model import ModelSettings

from compare import duckdb_result

# Fewer trees keep the test fast; the properties checked do not depend on the count.
QUICK = ModelSettings(trees=20)


@pytest.fixture(scope="module")
def churn_run(spark, sf001):
    return model.run_churn_model(spark, sf001, settings=QUICK, table="test_mart_churn")


def test_mart_has_one_row_per_feature_row(spark, sf001, churn_run):
    _, mart = churn_run
    features = build_churn_features(spark, sf001)
    assert mart.count() == features.count()
    assert sorted(r[0] for r in mart.select("customer_id").collect()) == sorted(r[0] for r in features.select("customer_id").collect())
    assert mart.where(~F.col("churn_probability").between(0.0, 1.0)).count() == 0
    bad_band = mart.where(
        ~F.coalesce(
            ((F.col("churn_probability") > 0) & (F.col("churn_probability") <= 0.3) & (F.col("churn_segment") == "Baixo Risco"))
            | ((F.col("churn_probability") > 0.3) & (F.col("churn_probability") <= 0.6) & (F.col("churn_segment") == "Medio Risco"))
            | ((F.col("churn_probability") > 0.6) & (F.col("churn_segment") == "Alto Risco")),
            F.lit(False),
        )
    )
    assert bad_band.count() == 0


def test_holdout_auc_and_split_sizes(churn_run):
    run, _ = churn_run
    assert run.auc >= 0.9
    sizes = {r["split"]: r["count"] for r in run.split.groupBy("split").count().collect()}
    n = sizes["train"] + sizes["test"]
    assert sizes["test"] == -(-n // 5)
    report = {r["metric"]: r["value"] for r in run.report.collect()}
    assert report["support_0"] + report["support_1"] == sizes["test"]


def test_saved_model_rescoring_reproduces_scores_without_a_fit(spark, sf001, churn_run, monkeypatch):
    monkeypatch.setattr(model, "fit_churn_model", lambda *a: pytest.fail("a saved model must not be trained again"))
    again = model.run_churn_rescoring(spark, sf001, settings=QUICK)
    mart = churn_run[1].select(*again.columns)
    assert again.exceptAll(mart).count() == 0 and mart.exceptAll(again).count() == 0


def test_reports_reuse_the_finished_run(spark, sf001, churn_run, monkeypatch):
    monkeypatch.setattr(model, "fit_churn_model", lambda *a: pytest.fail("reports must reuse the run"))
    run, mart = churn_run
    bands = model.run_churn_risk_band_counts(spark, sf001, settings=QUICK).collect()
    assert sum(r["customers"] for r in bands) == mart.count()
    metrics = {r["metric"]: r["value"] for r in model.run_churn_holdout_evaluation(spark, sf001, settings=QUICK).collect()}
    assert metrics["roc_auc"] == run.auc
    top = model.run_high_risk_top_spenders(spark, sf001, settings=QUICK).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["total_spent"] >= b["total_spent"] and a["churn_probability"] > 0.6 for a, b in zip(top, top[1:]))


def test_appended_rows_lead_to_a_new_run(spark, sf0001, scratch_dir, monkeypatch):
    few, folder = ModelSettings(trees=2), f"{scratch_dir}/growing"
    for name in ("raw_customers", "raw_orders", "raw_order_items"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    customers = lambda: sum(r["customers"] for r in model.run_churn_risk_band_counts(spark, folder, settings=few).collect())
    before, run = customers(), model.finished_run(spark, folder, model.DEFAULT_AS_OF, few)
    more = spark.read.parquet(f"{sf0001}/raw_customers.parquet").where("customer_id IS NOT NULL").limit(5)
    more.withColumn("customer_id", F.col("customer_id") + 1_000_000).write.mode("append").parquet(f"{folder}/raw_customers.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(model, "fit_churn_model", lambda *a: pytest.fail("new rows are scored with the saved model"))
        assert model.run_churn_rescoring(spark, folder, settings=few).count() == before + 5
    assert customers() == before + 5
    assert model.finished_run(spark, folder, model.DEFAULT_AS_OF, few) != run


def test_runs_at_once_keep_apart(spark, sf0001):
    few = ModelSettings(trees=2)
    with ThreadPoolExecutor(2) as pool:
        runs = list(pool.map(lambda _: model.run_churn_model(spark, sf0001, settings=few, table=None), range(2)))
    assert runs[0][0].folder != runs[1][0].folder
    assert runs[0][1].exceptAll(runs[1][1]).count() == 0


def test_summary_segments_equal_the_segment_report(spark, sf0001):
    summary = {r["metric"]: r["value"] for r in pipeline.run_analytics_summary(spark, sf0001, settings=ModelSettings(trees=2)).collect()}
    counts = {f"segment:{r['segment']}": r["customers"] for r in rfm.run_rfm_segment_counts(spark, sf0001).collect()}
    assert {k: v for k, v in summary.items() if k != "roc_auc"} == counts


@pytest.mark.parametrize("sizes, held_out", [((2, 11), (0, 3)), ((296, 87), (60, 17)), ((5, 5), (1, 1))])
def test_class_quotas(sizes, held_out):
    assert class_quotas({0: sizes[0], 1: sizes[1]}, 0.2) == {0: held_out[0], 1: held_out[1]}


def test_training_tasks_fill_all_cores():
    assert [model.training_partitions(rows, 12) for rows in (0, 500_000, 2_500_000, 14_400_000)] == [1, 3, 12, 72]


def test_trees_equal_those_of_mllib(spark, sf0001, scratch_dir):
    inputs = model.WITHOUT_RECENCY
    rows = build_churn_features(spark, sf0001).select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs], "is_churned").coalesce(1).localCheckpoint()
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
    library = GBTClassifier(labelCol="is_churned", maxIter=5, maxDepth=3, stepSize=0.3).fit(assembled).transform(assembled)
    PipelineModel([fit_boosted_trees(rows.repartition(3), inputs, "is_churned", 5, 3, 0.3)]).save(f"{scratch_dir}/trees")
    ours = PipelineModel.load(f"{scratch_dir}/trees").transform(rows)
    probabilities = lambda scored: [r[0] for r in scored.select(vector_to_array("probability")[1]).collect()]
    assert probabilities(ours) == pytest.approx(probabilities(library), abs=1e-12)
    assert len(set(probabilities(ours))) > 20


def test_scaling_matches_a_direct_computation(spark):
    rows = [(1.0, None), (3.0, 0.0), (5.0, 0.0)]
    found = {r["feature"]: r for r in model.scaling_constants(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()}
    assert (found["a"]["mean"], found["a"]["std"]) == (3.0, pytest.approx((8 / 3) ** 0.5))
    assert (found["b"]["std"], found["b"]["scale"]) == (0.0, 1.0)


def test_auc_and_report_match_rank_sum_on_a_sql_score(spark, sf0001):
    # A score computed in SQL (no model), so both engines evaluate the same numbers.
    sql = """
        SELECT customer_id, CASE WHEN total > 500 THEN 1 ELSE 0 END AS y, (customer_id % 17) / 17.0 AS score
        FROM raw_orders WHERE customer_id IS NOT NULL AND total IS NOT NULL
    """
    pdf = duckdb_result(sf0001, sql)
    scored = spark.createDataFrame(pdf).withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    con = duckdb.connect()
    con.register("s", pdf)
    expected = con.execute(
        """
        WITH r AS (SELECT y, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk FROM s)
        SELECT (sum(rk) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
               / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0)) FROM r
        """
    ).fetchall()[0][0]
    assert roc_auc(scored, "y", "score") == pytest.approx(expected, abs=1e-12)
    report = {r["metric"]: r["value"] for r in classification_report(scored, "y", "prediction").collect()}
    tp = int(((pdf.y == 1) & (pdf.score >= 0.5)).sum())
    fp = int(((pdf.y == 0) & (pdf.score >= 0.5)).sum())
    fn = int(((pdf.y == 1) & (pdf.score < 0.5)).sum())
    assert report["precision_1"] == pytest.approx(tp / (tp + fp))
    assert report["recall_1"] == pytest.approx(tp / (tp + fn))
    assert report["support_1"] == tp + fn
