"""textverdict: a Spark-native pipeline that ingests news articles, trains a
fake-news classifier and gives every article a verdict, in batch and on streams.

Sub-packages:

- ``sources``    readers and writers: tables, the labelled JSON files, the article
                 topic (offline stand-in for Kafka), the verdict index, the article store
- ``functions``  column expressions: trimming, JSON events, labels, splits, verdicts
- ``operators``  DataFrame -> DataFrame steps: intake, extraction, topic audits,
                 corpus features, evaluation and reports
- ``model``      the Spark ML pipeline: fit, save, load, score
- ``streaming``  Structured Streaming jobs: scoring, publishing, windowed counts
- ``plans``      whole jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
