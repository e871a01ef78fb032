"""The model that serves, and its replacement by a better one.

Models are saved side by side in one folder. A log names the one that serves; a
promotion is one more record, so whoever loads the live model gets the old one or the
new one, and a candidate that loses leaves it untouched.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

from textverdict.model.pipeline import ModelNotFoundError, load_model
from textverdict.sources.version_log import VersionLog

MAX_OFFSET = (1 << 63) - 1


class LiveModel:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._log = VersionLog(f"{self.root}/serving", "path STRING, n_train LONG, after_offset LONG")

    def new_path(self) -> str:
        """Where to save a candidate: beside the other models, never over one of them."""
        return f"{self.root}/model-{uuid.uuid4().hex}"

    def promote(self, spark: SparkSession, path: str, n_train: int, after_offset: int | None = None) -> None:
        """Let the model saved at ``path`` serve from now on.

        With ``after_offset``, messages up to that offset stay with the models before it,
        also when a stream reads them again.
        """
        self._log.append(spark, path, n_train, after_offset)

    def serving(self, spark: SparkSession) -> Row | None:
        """``path`` and ``n_train`` of the model that serves, if any."""
        return self._log.latest(spark)

    def ranges(self, spark: SparkSession) -> list[tuple[int, int, str]]:
        """Which model judges which messages: ``above, up_to, path`` for each range of offsets, without overlap."""
        found, up_to = [], MAX_OFFSET
        for record in reversed(self._log.records(spark)):
            above = -1 if record["after_offset"] is None else record["after_offset"]
            if above < up_to:
                found.append((above, up_to, record["path"]))
                up_to = above
        return found

    def load(self, spark: SparkSession) -> PipelineModel:
        serving = self.serving(spark)
        if serving is None:
            raise ModelNotFoundError(self.root)
        return load_model(serving["path"])


def outscores(candidate: float | None, live: float | None) -> bool:
    """True if the candidate's ROC area is known and strictly larger than the live model's."""
    return candidate is not None and live is not None and candidate > live
