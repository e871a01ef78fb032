"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near duplicates stays, documents
that repeat benchmark items go, sources are mixed to their weights, and the result
is written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textverdict.llm.decontamination import without_benchmark
from textverdict.llm.ngram_join import one_per_group
from textverdict.llm.source_mixing import mixed_corpus
from textverdict.llm.storage import documents, stored
from textverdict.llm.token_files import tokenized_corpus
from textverdict.llm.toxicity import without_toxic

#: Each stage takes the session, the documents that the one before kept, and the folder of tables.
STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_per_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_corpus),
    ("token files", tokenized_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
