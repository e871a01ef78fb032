"""How training divides its work: what each task carries and how many rows it gets."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Word2Vec

from textverdict.model.pipeline import ModelParams, build_pipeline, build_term_pipeline, fit_stages


def test_passes_of_the_classifier_do_not_carry_the_vocabulary(spark, monkeypatch):
    rows = spark.createDataFrame([("red car", "fast red car", 1.0), ("blue sky", "calm blue sky", 0.0)] * 4,
                                 "title STRING, text STRING, label_index DOUBLE")
    seen, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda stage, data: seen.append(data) or fit(stage, data))
    fit_stages(build_term_pipeline(ModelParams(), 1, 100).getStages(), rows)
    assert [data.schema["features"].metadata for data in seen] == [{}]
    assert "UDF" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()


def test_a_larger_corpus_gets_more_word_vector_tasks_not_longer_ones():
    def tasks(n_rows: int) -> set[int]:
        stages = build_pipeline(ModelParams(), n_rows).getStages()
        return {stage.getNumPartitions() for stage in stages if isinstance(stage, Word2Vec)}

    assert tasks(2_000) == {4}
    assert tasks(1_250_001) == {126}
