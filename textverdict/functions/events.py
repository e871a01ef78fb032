"""Column expressions for the article topic: parsing and writing JSON events,
and UTC calendar buckets of broker time.

An event is a UTF-8 JSON object ``{"id", "titolo", "autore", "testo",
"@timestamp"}``. Parsing is lenient per field and strict per message: a field of
the wrong type becomes null (a number read as a string keeps its JSON text),
missing fields are null and extra ones are ignored, but a message that is not a
whole JSON object gives five nulls and ``parsed = false``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wire schema of an article event (field names as published).
EVENT_SCHEMA = "id BIGINT, titolo STRING, autore STRING, testo STRING, `@timestamp` STRING"

#: Extraction time format, always rendered in UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
#: A valid extraction time, as a pattern on the text.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"

EVENT_FIELDS = ("id", "titolo", "autore", "testo", "data")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def payload_text(value: Column | str = "value") -> Column:
    """The message body as text (Kafka delivers ``value`` as bytes)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is one whole JSON object; false for null or anything else."""
    return F.coalesce(_object_of(_parsed_with_end(text), text).isNotNull(), F.lit(False))


def _parsed_with_end(text: Column) -> Column:
    """The text's values in an array that ends with the text's own hash; null if that is not valid JSON.

    The parser stops after the first whole value. The hash behind the text shows that it
    got to the end, as no text contains its own hash.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _object_of(parsed: Column, text: Column) -> Column:
    """The JSON object that is the whole text, as a variant; null for anything else."""
    value = F.try_variant_get(parsed, "$[0]", "variant")
    whole = (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)) & F.schema_of_variant(value).startswith("OBJECT")
    return F.when(whole, value)


def text_field(document: Column, text: Column, name: str) -> Column:
    """A string field of a JSON object: a string as it is, a number as it is written, null for other types."""
    field = F.try_variant_get(document, f"$['{name}']", "variant")
    kind = F.schema_of_variant(field)
    value = F.try_variant_get(document, f"$['{name}']", "string")
    written = F.filter(
        F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1)),
        lambda x: x.try_cast("double") == value.try_cast("double"))
    return F.when(kind == "STRING", value).when(
        kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.coalesce(F.get(written, 0), value))


def parse_events(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``id, titolo, autore, testo, data, parsed`` parsed from a binary or string payload.

    ``data`` is the ``@timestamp`` text, unparsed. Columns named in ``keep`` are
    carried over from the input; the payload column itself is dropped unless kept.
    """
    text = payload_text(value)
    read = df.select(*[F.col(k) for k in keep], text.alias("_text"), _parsed_with_end(text).alias("_parsed"))
    read = read.withColumn("_document", _object_of(F.col("_parsed"), F.col("_text")))
    document, parsed = F.col("_document"), F.col("_document").isNotNull()
    number = F.try_variant_get(document, "$.id", "variant")
    names = {"titolo": "titolo", "autore": "autore", "testo": "testo", "@timestamp": "data"}
    return read.select(
        *[F.col(k) for k in keep],
        F.when(F.schema_of_variant(number) == "BIGINT", F.try_variant_get(document, "$.id", "bigint")).alias("id"),
        *[text_field(document, F.col("_text"), name).alias(alias) for name, alias in names.items()],
        parsed.alias("parsed"))


def utc_text(ts: Column, session_tz: str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_tz), EVENT_TIME_FORMAT)


def serialize_event(id_col: Column, titolo: Column, autore: Column, testo: Column,
                    stamp_text: Column) -> Column:
    """One JSON object per row with exactly the five wire keys; nulls written as null."""
    return F.to_json(
        F.struct(
            id_col.alias("id"),
            titolo.alias("titolo"),
            autore.alias("autore"),
            testo.alias("testo"),
            stamp_text.alias("@timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )


def event_time(data: Column) -> Column:
    """The ``@timestamp`` text as a timestamp, or null when it is not a valid extraction time."""
    micros = F.unix_micros(F.try_to_timestamp(F.regexp_replace(data, r"Z\z", "+0000"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")))
    return F.when(data.rlike(EVENT_TIME_PATTERN), F.timestamp_micros(micros))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour of an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def content_digest(titolo: Column | str, autore: Column | str, testo: Column | str) -> Column:
    """A digest of an article's fields in which a null differs from every text."""
    return F.sha2(F.to_json(F.struct(titolo, autore, testo), {"ignoreNullFields": "false"}), 256)
