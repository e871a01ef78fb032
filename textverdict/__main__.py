"""Command-line launcher for the main jobs, for use with spark-submit.

    spark-submit --py-files textverdict.zip textverdict/__main__.py train --tables DIR --model PATH
    python -m textverdict score   --tables DIR --model PATH --out DIR
    python -m textverdict intake  --tables DIR --store DIR
    python -m textverdict publish --tables DIR --marks DIR
    python -m textverdict stream  --topic PATH --model PATH --delivery DIR --checkpoint DIR

The session comes from the submitting environment (master, memory and
``spark.checkpoint.dir`` are set there); each command runs one job and exits,
except ``stream``, which scores new messages until it is stopped.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="textverdict", description="Fake-news verdict jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    train = sub.add_parser("train", help="fit the classifier on the labelled corpus, save it, report quality")
    train.add_argument("--tables", required=True)
    train.add_argument("--model", required=True)

    score = sub.add_parser("score", help="give every stored article a verdict with a saved model")
    score.add_argument("--tables", required=True)
    score.add_argument("--model", required=True)
    score.add_argument("--out", required=True)

    intake = sub.add_parser("intake", help="validate submissions and commit a new article table version")
    intake.add_argument("--tables", required=True)
    intake.add_argument("--store", required=True)

    publish = sub.add_parser("publish", help="one extraction round: publish rows above the cursor")
    publish.add_argument("--tables", required=True)
    publish.add_argument("--topic")
    publish.add_argument("--marks", required=True, help="folder of the cursor history, the same for every round")

    stream = sub.add_parser("stream", help="score a topic table as a stream until stopped")
    stream.add_argument("--topic", required=True)
    stream.add_argument("--model", required=True)
    stream.add_argument("--delivery", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--max-files-per-trigger", type=int)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"textverdict-{args.command}").getOrCreate()
    if args.command == "train":
        from textverdict.plans.model import train_verdict_model
        train_verdict_model(spark, args.tables, model_path=args.model).show(truncate=False)
    elif args.command == "score":
        from textverdict.plans.model import score_articles_batch
        score_articles_batch(spark, args.tables, model_path=args.model).write.parquet(args.out)
    elif args.command == "intake":
        from textverdict.plans.intake import intake_submissions
        intake_submissions(spark, args.tables, store_dir=args.store)
    elif args.command == "publish":
        from textverdict.plans.extraction import publish_new_articles
        now = dt.datetime.now(dt.timezone.utc)
        print(publish_new_articles(spark, args.tables, now, topic_dir=args.topic, marks_dir=args.marks).count())
    elif args.command == "stream":
        from textverdict.model.pipeline import load_model
        from textverdict.sources.topic_source import read_event_stream
        from textverdict.streaming.scoring import start_scoring
        events = read_event_stream(spark, args.topic, args.max_files_per_trigger)
        start_scoring(events, load_model(args.model), args.delivery, args.checkpoint,
                      console_rows=20).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
