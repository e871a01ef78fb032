"""String column expressions: trimming, author folding, tokens and stop words.

All of these are built-in Spark expressions that run inside whole-stage codegen,
except Unicode normalization, which Spark SQL lacks and which runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

#: Characters removed from both ends of submitted values: ASCII white space,
#: Unicode space separators (Zs), line and paragraph separators and the BOM,
#: as a browser's String.prototype.trim removes them.
TRIM_CLASS = r"[\t\n\x{0B}\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
#: A run is only tried from its first character and never given back, so that time
#: grows with a value's length, however much white space it has inside.
_OUTER_WHITESPACE = rf"^{TRIM_CLASS}++|(?<!{TRIM_CLASS}){TRIM_CLASS}++\z"

#: The single characters a tokenizer splits on: Java's ``\s``, i.e. space, tab,
#: newline, vertical tab, form feed and carriage return.
TOKEN_SEPARATOR = r"[ \t\n\x{0B}\f\r]"

# The normalization UDF runs in Python workers; ship its code with it so that
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Column limits of the article table: author in code points, title and text
#: in UTF-8 bytes.
AUTHOR_MAX_CHARS = 255
TEXT_MAX_BYTES = 65535


def trim_outer(col: Column | str) -> Column:
    """Strip outer white space (see TRIM_CLASS); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when the value is null or empty. Apply after trim_outer."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(c) == 0)


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode normalization form NFC, vectorized over Arrow batches."""
    return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def fold_author(col: Column | str) -> Column:
    """Author key: trimmed, NFC-normalized and lower-cased; empty becomes null."""
    key = F.lower(nfc(trim_outer(col)))
    return F.when(F.length(key) > 0, key)


def tokens(col: Column | str) -> Column:
    """Lower-case, then split at each single ASCII white-space character.

    Matches a Java ``String.split`` on ``\\s``: interior and leading empty tokens
    stay, trailing empty ones go, an empty value gives one empty token and an
    all-white-space value none. Null stays null.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    stripped = F.regexp_replace(c, rf"(?<!{TOKEN_SEPARATOR}){TOKEN_SEPARATOR}++\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(F.length(c) == 0, F.array(F.lit("")))
        .when(F.length(stripped) == 0, F.array().cast("array<string>"))
        .otherwise(F.split(stripped, TOKEN_SEPARATOR, -1))
    )


def utf8_bytes(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c)


def code_points(col: Column | str) -> Column:
    """Number of Unicode code points (Spark's length counts code points)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)
