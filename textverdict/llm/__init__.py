"""Operators for preparing training data for language models.

Each module holds one operator on ``documents`` (doc_id, text, lang, source) or
``pages`` (page_id, url, html) and the job that runs it over a folder of tables.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions sent to Python workers carry their code, so the workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
