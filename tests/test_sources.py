"""File sources against the tables: exact round trips on made-up and stored rows."""

from __future__ import annotations

import os
import tempfile
from textverdict.sources import tables
from textverdict.sources.submissions import read_submission_stream, read_submissions


def test_submissions_survive_a_json_round_trip(spark, odd):
    stored = tables.submissions(spark, odd)
    folder = os.path.join(tempfile.mkdtemp(prefix="subs-"), "json")
    stored.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    back = read_submissions(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)


def test_submission_stream_reads_the_same_rows(spark, odd):
    stored = tables.submissions(spark, odd)
    folder = os.path.join(tempfile.mkdtemp(prefix="subs-stream-"), "json")
    stored.write.json(folder)
    out = tempfile.mkdtemp(prefix="subs-out-")
    query = read_submission_stream(spark, folder, max_files_per_trigger=1).writeStream.format("parquet") \
        .option("checkpointLocation", f"{out}/cp").start(f"{out}/rows")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{out}/rows").count() == stored.count()


def test_table_paths_are_told_apart(sf0001):
    from textverdict.sources.tables import is_directory, table_path

    assert is_directory(sf0001)
    assert not is_directory(table_path(sf0001, tables.ARTICLES))
    assert is_directory("s3a://bucket/tables/articles.parquet")
