"""Turning class probabilities into the wire verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textverdict.functions.labels import confidence, verdict

#: Output columns of a verdict, with their wire names.
VERDICT_COLUMNS = ("id", "autore", "titolo", "testo", "data", "risultato", "Probabilita")


def with_verdict(scored: DataFrame, p_true: str = "p_true", p_fake: str = "p_fake",
                 prediction: str = "prediction") -> DataFrame:
    """Add ``risultato`` ('FAKE' or 'TRUE') and ``Probabilita``, the predicted class's
    probability rounded half up to 3 places (in [0.5, 1])."""
    return scored.withColumn("risultato", verdict(prediction)).withColumn(
        "Probabilita", confidence(F.col(p_true), F.col(p_fake), F.col(prediction)))
