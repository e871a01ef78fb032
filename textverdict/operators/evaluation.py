"""Hold-out evaluation: confusion counts and the two ROC areas.

``auc_hard`` is the ROC area of the 0/1 prediction, which equals balanced
accuracy (TPR + TNR) / 2. ``auc_score`` is the ROC area of a continuous score,
the probability that a random positive outscores a random negative with ties
counting half; Spark's exact evaluator (no binning) computes it with a
distributed sort, collecting one count per partition. Both are null when a class
is missing.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROC_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("n_pos", T.LongType()),
    T.StructField("tp", T.LongType()),
    T.StructField("fp", T.LongType()),
    T.StructField("tn", T.LongType()),
    T.StructField("fn", T.LongType()),
    T.StructField("auc_hard", T.DoubleType()),
    T.StructField("auc_score", T.DoubleType()),
])


def confusion_counts(scored: DataFrame, label: str, prediction: str) -> dict:
    """tp, fp, tn, fn of a 0/1 prediction against a 0/1 label, in one aggregate."""
    pos = F.col(label) == 1.0
    hit = F.col(prediction) == 1.0
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos & hit).alias("tp"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(~pos & ~hit).alias("tn"),
        F.count_if(pos & ~hit).alias("fn"),
    ).first()
    return row.asDict()


def balanced_accuracy(tp: int, fp: int, tn: int, fn: int) -> float | None:
    if tp + fn == 0 or tn + fp == 0:
        return None
    return (tp / (tp + fn) + tn / (tn + fp)) / 2.0


def score_auc(scored: DataFrame, label: str, score: str) -> float:
    """Exact ROC area of a double score (ties count half)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                                  F.col(label).cast("double").alias(label))))


def roc_areas(scored: DataFrame, label: str, score: str, prediction: str) -> dict:
    """Counts and both ROC areas of one scored, labelled DataFrame."""
    counts = confusion_counts(scored, label, prediction)
    tp, fp, tn, fn = counts["tp"], counts["fp"], counts["tn"], counts["fn"]
    both = (tp + fn) > 0 and (tn + fp) > 0
    return {
        "n": counts["n"],
        "n_pos": tp + fn,
        "tp": tp, "fp": fp, "tn": tn, "fn": fn,
        "auc_hard": balanced_accuracy(tp, fp, tn, fn),
        "auc_score": score_auc(scored, label, score) if both else None,
    }


def roc_frame(spark, metrics: dict, columns: list[str]) -> DataFrame:
    """A one-row DataFrame of the chosen metrics."""
    fields = [f for f in ROC_SCHEMA.fields if f.name in columns]
    schema = T.StructType(sorted(fields, key=lambda f: columns.index(f.name)))
    return spark.createDataFrame([tuple(metrics[c] for c in columns)], schema)
