"""Choosing the classifier's regularization strength by cross-validation.

Word vectors are learned from text, so they are part of what a fold must not have
seen: they are fitted anew on the other folds, once per fold, and shared by all
strengths, which only change the last stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textverdict.model.pipeline import ModelParams, build_pipeline, fit_stages, stored_features
from textverdict.functions.labels import probability_of
from textverdict.operators.evaluation import score_auc


def fold_areas(train: DataFrame, fold: int, strengths: Sequence[float], params: ModelParams) -> list[float] | None:
    """ROC area on one fold of a model trained on the others, per strength; None if the fold lacks a class.

    ``train`` has title, text, label_index and fold.
    """
    held, rest = train.where(F.col("fold") == fold), train.where(F.col("fold") != fold)
    if held.select("label_index").distinct().count() < 2 or (n_rest := rest.count()) == 0:
        return None
    features = fit_stages(build_pipeline(params, n_rest).getStages()[:-1], rest)
    known, unseen = (stored_features(features.transform(rows)) for rows in (rest, held))
    areas = []
    for strength in strengths:
        fitted = build_pipeline(replace(params, reg_param=strength)).getStages()[-1].fit(known)
        scored = fitted.transform(unseen).select("label_index", probability_of("probability", 1).alias("p_fake"))
        areas.append(score_auc(scored, "label_index", "p_fake"))
    return areas


def mean_areas(train: DataFrame, strengths: Sequence[float], folds: int, params: ModelParams) -> list[float | None]:
    """Per strength the mean ROC area over the folds that have both classes; None without such a fold."""
    found = [areas for fold in range(folds) if (areas := fold_areas(train, fold, strengths, params)) is not None]
    return [sum(areas) / len(found) for areas in zip(*found, strict=True)] if found else [None] * len(strengths)


def best_strength(strengths: Sequence[float], areas: Sequence[float | None]) -> float:
    """The strength with the largest area; the smallest one in a tie or where no area is known."""
    return min(strengths, key=lambda s: (-(areas[strengths.index(s)] or 0.0), s))
