"""Publishing the article table as an append-only stream: restarts publish only new rows."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from textverdict.plans.streams import publish_articles_stream
from textverdict.sources import tables


def test_restarts_publish_only_rows_not_yet_published(spark, sf0001):
    data_dir = tempfile.mkdtemp(prefix="tables-")
    table_dir = os.path.join(data_dir, "articles.parquet")
    os.makedirs(table_dir)
    stored = pq.read_table(tables.table_path(sf0001, tables.ARTICLES))
    pq.write_table(stored, os.path.join(table_dir, "part-00000.parquet"))
    run = tempfile.mkdtemp(prefix="publish-")
    kwargs = dict(topic_dir=f"{run}/topic", checkpoint=f"{run}/cp", trigger_seconds=1)

    first = publish_articles_stream(spark, data_dir, **kwargs).collect()
    assert len(first) == stored.num_rows
    again = publish_articles_stream(spark, data_dir, **kwargs).collect()
    assert len(again) == stored.num_rows

    # Two articles made up for the test, appended as a new file of the table.
    new = pa.Table.from_pylist(
        [{"id": 10_000_001, "autore": "desk", "titolo": "New one", "testo": "Body one"},
         {"id": 10_000_002, "autore": None, "titolo": "New two", "testo": "Body two"}], schema=stored.schema)
    pq.write_table(new, os.path.join(table_dir, "part-00001.parquet"))
    final = publish_articles_stream(spark, data_dir, **kwargs).collect()
    ids = [r["id"] for r in final]
    assert len(ids) == len(set(ids)) == stored.num_rows + 2
    message = json.loads(next(r["value"] for r in final if r["id"] == 10_000_002))
    assert message["autore"] is None and message["titolo"] == "New two"
    assert set(message) == {"id", "titolo", "autore", "testo", "@timestamp"}
