"""Jobs over the labelled corpus: labels, split, text features and the JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textverdict.operators import corpus as ops
from textverdict.sources import tables
from textverdict.sources.corpus_files import corpus_file_status, parse_corpus_files, parse_corpus_lines


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus label with the numeric class it trains as."""
    return ops.encode_labels(tables.corpus(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw label value with its count and class."""
    return ops.label_audit(tables.corpus(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable train/test assignment of every corpus row."""
    return ops.assign_split(tables.corpus(spark, data_dir))


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative examples per split."""
    return ops.class_balance_by_split(tables.corpus(spark, data_dir))


def preview_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 corpus rows by id with their class."""
    return ops.preview_labelled(tables.corpus(spark, data_dir))


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case tokens of the text and title of every corpus article."""
    return ops.tokenize_articles(tables.corpus(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists without English stop words."""
    return ops.remove_stop_words(tables.corpus(spark, data_dir))


def text_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word trigrams of each text after stop-word removal."""
    return ops.text_trigrams(tables.corpus(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag-of-words counts per text and vocabulary term."""
    return ops.term_counts(tables.corpus(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent words of the corpus texts with their counts."""
    return ops.approx_frequent_terms(tables.corpus(spark, data_dir))


def word_vector_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words frequent enough in the training split to get a word vector."""
    return ops.word_vector_vocabulary(tables.corpus(spark, data_dir))


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article, how many of its words have a vector."""
    return ops.embedding_coverage(tables.corpus(spark, data_dir))


def read_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled JSON files as rows, dropping malformed files whole."""
    return parse_corpus_files(tables.corpus_files(spark, data_dir))


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled JSON files read line by line, dropping only bad lines."""
    return parse_corpus_lines(tables.corpus_files(spark, data_dir))


def corpus_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled JSON file: records read and whether it was dropped as malformed."""
    return corpus_file_status(tables.corpus_files(spark, data_dir))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus entries that are exact copies of others but carry a different class."""
    return ops.conflicting_labels(tables.corpus(spark, data_dir))
