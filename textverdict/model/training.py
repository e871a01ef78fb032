"""The training job: labelled corpus in, saved model and hold-out quality out.

Rows with a null title or text are dropped (never trimmed), labels are encoded
(exactly 'FAKE' is positive), and each row goes to training or test by an MD5
bucket of its id, so the split is the same on every run and cluster. The model
is saved before it is evaluated, and both ROC areas are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textverdict.model.pipeline import ModelParams, fit_verdict_model, save_model, score, word_vectors
from textverdict.operators.corpus import modelling_rows, preview_labelled
from textverdict.operators.evaluation import roc_areas


@dataclass
class TrainingReport:
    n_rows: int
    n_train: int
    n_test: int
    n_fake_train: int
    text_vocabulary: int
    title_vocabulary: int
    auc_hard: float | None
    auc_score: float | None


def split_counts(rows: DataFrame) -> dict:
    train = F.col("split") == "train"
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(train).alias("n_train"),
        F.count_if(~train).alias("n_test"),
        F.count_if(train & (F.col("label_index") == 1.0)).alias("n_fake_train"),
    ).first().asDict()


def evaluate(model: PipelineModel, test: DataFrame) -> dict:
    """Score ``title, text, label_index`` rows and compute counts and both ROC areas."""
    scored = score(model, test.select("title", "text", "label_index"))
    return roc_areas(scored, label="label_index", score="p_fake", prediction="prediction")


def train_and_evaluate(corpus: DataFrame, model_path: str, params: ModelParams = ModelParams(),
                       show_preview: bool = True) -> tuple[PipelineModel, TrainingReport]:
    """Fit on the training split, save to ``model_path`` (replacing a saved model), then evaluate."""
    rows = modelling_rows(corpus).select("id", "title", "text", "label_index", "split")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = split_counts(rows)
        if counts["n_rows"] == 0:
            raise ValueError("refusing to train on an empty corpus")
        if show_preview:
            preview_labelled(corpus).show(20, truncate=60)
        model = fit_verdict_model(rows.where(F.col("split") == "train"), params)
        save_model(model, model_path)
        metrics = evaluate(model, rows.where(F.col("split") == "test"))
        report = TrainingReport(
            n_rows=counts["n_rows"], n_train=counts["n_train"], n_test=counts["n_test"],
            n_fake_train=counts["n_fake_train"],
            text_vocabulary=word_vectors(model, "text").count(),
            title_vocabulary=word_vectors(model, "title").count(),
            auc_hard=metrics["auc_hard"], auc_score=metrics["auc_score"],
        )
        return model, report
    finally:
        rows.unpersist()
