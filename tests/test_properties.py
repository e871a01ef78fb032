"""Property checks of the column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import hashlib
import sys
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from textverdict.functions.labels import split_bucket
from textverdict.functions.text import tokens, trim_outer

# Characters a browser's trim removes: ASCII white space, Unicode space
# separators, line and paragraph separators and the byte-order mark.
TRIM_CHARS = "".join(
    ch for ch in map(chr, range(sys.maxunicode + 1))
    if ch in "\t\n\x0b\x0c\r\u2028\u2029\ufeff" or unicodedata.category(ch) == "Zs"
)

ALPHABET = st.sampled_from(
    list("ab Z,.'") + ["\u2019", "\t", "\n", "\x0b", "\x0c", "\r", "\u00a0", "\u3000", "\u2028",
                       "\ufeff", "\u2009", "\u00e9", "\u0301", "\u0130", "\u00df", "\x1c", "\x85"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(TEXTS)
def test_tokens_equal_the_ml_tokenizer(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = Tokenizer(inputCol="text", outputCol="ml").transform(df.select("text", tokens("text").alias("ours")))
    for row in out.collect():
        assert row["ours"] == row["ml"], repr(row["text"])


@SETTINGS
@given(TEXTS)
def test_trim_equals_stripping_the_trim_characters(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(trim_outer("v")).collect()]
    assert got == [t.strip(TRIM_CHARS) for t in texts]


@SETTINGS
@given(st.lists(st.integers(min_value=-(2 ** 62), max_value=2 ** 62), min_size=1, max_size=50))
def test_split_bucket_equals_md5_arithmetic(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r[0] for r in df.select(split_bucket(F.col("id"))).collect()]
    assert got == [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]


FIELD_VALUES = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=6),
                         st.integers(min_value=-10 ** 6, max_value=10 ** 6), st.booleans(),
                         st.lists(st.integers(min_value=0, max_value=9), max_size=2))
EVENTS = st.dictionaries(st.sampled_from(["id", "titolo", "autore", "testo", "@timestamp", "@version"]),
                         FIELD_VALUES, max_size=6)


def expected_event(payload: str):
    """The event fields as the parsing rules state them, computed with Python's json module."""
    import json

    try:
        obj = json.loads(payload)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, None, None, False)

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v) if isinstance(v, int | float) and not isinstance(v, bool) else None

    raw_id = obj.get("id")
    id_ = raw_id if isinstance(raw_id, int) and not isinstance(raw_id, bool) else None
    return (id_, text(obj.get("titolo")), text(obj.get("autore")), text(obj.get("testo")),
            text(obj.get("@timestamp")), True)


@SETTINGS
@given(st.lists(st.one_of(EVENTS.map(lambda d: __import__("json").dumps(d)),
                          st.text(alphabet=ALPHABET, max_size=8)), min_size=1, max_size=30))
def test_event_parsing_follows_the_rules(spark, payloads):
    from textverdict.functions.events import parse_events

    df = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "kafka_offset long, value binary")
    rows = sorted(parse_events(df, keep=("kafka_offset",)).collect(), key=lambda r: r["kafka_offset"])
    for payload, row in zip(payloads, rows):
        got = (row["id"], row["titolo"], row["autore"], row["testo"], row["data"], row["parsed"])
        assert got == expected_event(payload), payload
