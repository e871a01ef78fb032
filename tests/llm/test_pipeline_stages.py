"""Pipeline stages with odd columns, without rows, and in workers that lack the package."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from textverdict.llm import decontamination, ngram_join, quality_classifier, source_mixing, toxicity

CLASHING = ("ticket", "target", "copies", "overlap", "toxicity", "_row", "size", "weight", "component_id", "cut")


def tables(folder, docs, spark):
    docs.write.parquet(f"{folder}/documents.parquet")
    item = " ".join(docs.where("length(text) > 400").first()["text"].split()[:15]) if not docs.isEmpty() else "none"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    (docs.where("doc_id is not null").select("doc_id").distinct()
     .select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic"))
     .write.parquet(f"{folder}/labels.parquet"))


def test_stages_return_clashing_columns_as_they_are(spark, tmp_path):
    docs = documents(spark).withColumns({name: F.concat(F.lit(f"{name} of "), F.col("doc_id")) for name in CLASHING})
    tables(tmp_path, docs, spark)
    for stage in (toxicity.without_toxic, ngram_join.one_per_group, decontamination.without_benchmark,
                  source_mixing.mixed_corpus):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and not left.isEmpty()
        for row in left.where("doc_id is not null").collect():
            assert all(row[name] == f"{name} of {row['doc_id']}" for name in CLASHING)


@pytest.mark.parametrize("rows", [0, 1000])
def test_the_whole_pipeline_runs(spark, tmp_path, rows):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = documents(spark).limit(rows)
    tables(tmp_path, docs, spark)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.isEmpty() == (rows == 0)
    if not rows:
        assert toxicity.toxicity_scores(spark, str(tmp_path)).isEmpty()
        assert quality_classifier.quality_scores(spark, str(tmp_path)).isEmpty()


def test_workers_need_no_copy_of_the_package(tmp_path):
    # the driver finds the package on a path that its Python workers don't get
    script = tmp_path / "job.py"
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script.write_text(f"""
import os, sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from textverdict.llm.token_files import encode_documents, tokenizer_path
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
assert encode_documents(docs, tokenizer_path()).count() == 2
""")
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, str(script)], check=True, cwd=tmp_path, env=environment, timeout=300)
