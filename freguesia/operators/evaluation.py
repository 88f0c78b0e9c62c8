"""Binary classifier evaluation: exact ROC AUC and a per-class report, computed on Spark."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roc_auc(scored: DataFrame, label_col: str, score_col: str) -> float:
    """Exact area under the ROC curve; tied scores count half.

    ``numBins=0`` keeps one curve point per distinct score instead of down-sampling the curve.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted averages.

    One pass counts the confusion matrix; an undefined ratio is 0. Returns ``metric``, ``value``.
    """
    y, p = F.col(label_col), F.col(prediction_col)
    counts = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    per_class = counts.select(
        "*",
        _ratio(tn, tn + fn).alias("precision_0"),
        _ratio(tn, tn + fp).alias("recall_0"),
        (tn + fp).cast("double").alias("support_0"),
        _ratio(tp, tp + fp).alias("precision_1"),
        _ratio(tp, tp + fn).alias("recall_1"),
        (tp + fn).cast("double").alias("support_1"),
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )
    for c in ("0", "1"):
        pr, rc = F.col(f"precision_{c}"), F.col(f"recall_{c}")
        per_class = per_class.withColumn(f"f1_{c}", _ratio(2 * pr * rc, pr + rc))
    total = F.col("support_0") + F.col("support_1")
    for m in ("precision", "recall", "f1"):
        a, b = F.col(f"{m}_0"), F.col(f"{m}_1")
        per_class = per_class.withColumn(f"macro_{m}", (a + b) / 2).withColumn(
            f"weighted_{m}", _ratio(a * F.col("support_0") + b * F.col("support_1"), total)
        )
    names = [
        "accuracy",
        "precision_0", "recall_0", "f1_0", "support_0",
        "precision_1", "recall_1", "f1_1", "support_1",
        "macro_precision", "macro_recall", "macro_f1",
        "weighted_precision", "weighted_recall", "weighted_f1",
    ]
    stacked = ", ".join(f"'{n}', CAST({n} AS DOUBLE)" for n in names)
    return per_class.selectExpr(f"stack({len(names)}, {stacked}) AS (metric, value)")
