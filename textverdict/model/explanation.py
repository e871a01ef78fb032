"""Which words brought about a verdict.

The classifier is linear in averages of word vectors, so every word of an article
adds a share of its own to the log-odds of 'fake': its share of the field's words
times the dot product of its vector with the field's coefficients. The intercept
and all shares add up to the log-odds.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textverdict.functions.text import tokens
from textverdict.model.pipeline import classifier, word_vectors
from textverdict.operators.corpus import stop_word_free


def word_slopes(model: PipelineModel) -> DataFrame:
    """``field, word, slope``: the log-odds of a field that consists of this word alone."""
    coefficients = [float(c) for c in classifier(model).coefficients.toArray()]
    n_title = next(s.getVectorSize() if hasattr(s, "getVectorSize") else len(s.getInputCols())
                   for s in model.stages if s.hasParam("outputCol") and s.getOutputCol() == "title_vector")
    parts = {"text": coefficients[:-n_title], "title": coefficients[-n_title:]}
    found = [word_vectors(model, field).select(
        F.lit(field).alias("field"), "word",
        F.aggregate(F.zip_with(vector_to_array("vector"), F.lit(part), lambda v, c: v * c), F.lit(0.0),
                    lambda total, x: total + x).alias("slope")) for field, part in parts.items()]
    return found[0].unionByName(found[1])


def word_weights(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``id, field, word, weight`` for every known word of rows with ``id, title, text``.

    Spark broadcasts the slopes, one number per word, if their size allows it.
    """
    words = [rows.withColumn("words", stop_word_free(tokens(field))).select(
        "id", F.lit(field).alias("field"), F.size("words").alias("n_words"), F.explode("words").alias("word"))
        for field in ("text", "title")]
    counts = words[0].unionByName(words[1]).groupBy("id", "field", "n_words", "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(word_slopes(model), ["field", "word"]).select(
        "id", "field", "word", (F.col("n") / F.col("n_words") * F.col("slope")).alias("weight"))


def top_words(weights: DataFrame, verdicts: DataFrame, k: int = 5) -> DataFrame:
    """The k words per article that pushed most towards its verdict (``id, risultato``)."""
    order = Window.partitionBy("id").orderBy(F.abs("weight").desc(), "field", "word")
    towards = F.when(F.col("risultato") == "FAKE", F.col("weight") > 0).otherwise(F.col("weight") < 0)
    return (weights.join(verdicts.select("id", "risultato"), "id").where(towards)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("id", "rank", "risultato", "field", "word", "weight"))
