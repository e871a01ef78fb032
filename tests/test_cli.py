"""The command-line launcher runs the training and batch-scoring jobs."""

from __future__ import annotations

import os
import tempfile

from textverdict.__main__ import main


def test_train_then_score_from_the_command_line(spark, sf0001):
    run = tempfile.mkdtemp(prefix="cli-")
    assert main(["train", "--tables", sf0001, "--model", f"{run}/model"]) == 0
    assert os.path.isdir(f"{run}/model/stages")
    assert main(["score", "--tables", sf0001, "--model", f"{run}/model", "--out", f"{run}/verdicts"]) == 0
    verdicts = spark.read.parquet(f"{run}/verdicts")
    assert verdicts.columns == ["id", "autore", "titolo", "testo", "risultato", "Probabilita"]
    assert verdicts.count() == spark.read.parquet(f"{sf0001}/articles.parquet").where(
        "titolo IS NOT NULL AND testo IS NOT NULL").count()
