"""Whole jobs over a folder of tables: one function of (spark, data_dir) per job.

Next to the job modules lie ``<job>.sql`` files: DuckDB SQL over the same
tables (registered as views under their names) that states what a job
returns, where SQL can state it exactly. The tests compare the jobs with them.
In those files ``@TRIM@`` stands for the outer-white-space pattern,
``@TOKENS(x)@`` for the tokens of column x and ``@STOP_WORDS@`` for the
English stop-word list.
"""

from __future__ import annotations

import re
from importlib import resources

from textverdict.functions.stopwords import ENGLISH_STOP_WORDS

_TRIM_CLASS = r"[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
_SEP = r"[ \t\n\x0B\f\r]"


def _tokens_sql(column: str) -> str:
    return (
        f"(CASE WHEN {column} IS NULL THEN NULL "
        f"WHEN {column} = '' THEN [''] "
        f"WHEN regexp_full_match({column}, '{_SEP}+') THEN []::VARCHAR[] "
        f"ELSE string_split_regex(regexp_replace(lower({column}), '{_SEP}+$', ''), '{_SEP}') END)"
    )


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    text = text.replace("@TRIM@", f"'^{_TRIM_CLASS}+|{_TRIM_CLASS}+$'")
    words = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    text = text.replace("@STOP_WORDS@", f"({words})")
    return re.sub(r"@TOKENS\((\w+)\)@", lambda m: _tokens_sql(m.group(1)), text)
