"""The labelled corpus: labels, the repeatable split and the text features.

Tokens follow the classifier's tokenizer exactly: lower-cased, split at each
single ASCII white-space character, nothing trimmed or cleaned. Stop words are
Spark ML's default English list, matched to whole tokens. Everything here is a
built-in column expression or a partial aggregate; nothing collects words.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textverdict.functions.labels import label_index, split_bucket, split_name
from textverdict.functions.stopwords import ENGLISH_STOP_WORDS
from textverdict.functions.text import tokens
from textverdict.operators.skew import skew_join
from textverdict.operators.topk import top_k_by_count

#: Largest bag-of-words vocabulary, as Spark's CountVectorizer keeps by default.
DEFAULT_VOCAB_SIZE = 1 << 18
#: Minimum number of occurrences for a word to get a word vector.
DEFAULT_MIN_COUNT = 5


def stop_word_free(tokens_col: Column, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words (whole tokens, any case); the word list becomes a hash-set lookup."""
    lowered = tuple(w.lower() for w in stop_words)
    return F.filter(tokens_col, lambda t: ~F.lower(t).isin(*lowered))


def encode_labels(corpus: DataFrame) -> DataFrame:
    return corpus.select("id", "label", label_index("label").alias("label_index"))


def label_audit(corpus: DataFrame) -> DataFrame:
    """Every raw label value (null included) with its count and its class."""
    return corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "label", "n_rows", label_index("label").alias("label_index"))


def assign_split(corpus: DataFrame) -> DataFrame:
    bucket = split_bucket("id")
    return corpus.select("id", bucket.alias("bucket"), split_name(bucket).alias("split"))


def preview_labelled(corpus: DataFrame, n: int = 20) -> DataFrame:
    """The n rows with the smallest ids, with their class: a top-n, not a full sort."""
    return (
        corpus.orderBy("id")
        .limit(n)
        .select("id", "title", "text", "label", label_index("label").alias("label_index"))
    )


def tokenize_articles(corpus: DataFrame) -> DataFrame:
    return corpus.select("id", tokens("text").alias("text_tokens"), tokens("title").alias("title_tokens"))


def remove_stop_words(corpus: DataFrame) -> DataFrame:
    return corpus.select(
        "id",
        stop_word_free(tokens("text")).alias("text_words"),
        stop_word_free(tokens("title")).alias("title_words"),
    )


def text_trigrams(corpus: DataFrame, n: int = 3) -> DataFrame:
    """Word n-grams of each non-null text after stop-word removal, with Spark ML's NGram."""
    words = corpus.where(F.col("text").isNotNull()).select(
        "id", stop_word_free(tokens("text")).alias("text_words"))
    return NGram(n=n, inputCol="text_words", outputCol="trigrams").transform(words).select("id", "trigrams")


def text_words(corpus: DataFrame) -> DataFrame:
    """``id, word`` for every stop-word-free word of every non-null text, repeats kept."""
    return corpus.where(F.col("text").isNotNull()).select(
        "id", F.explode(stop_word_free(tokens("text"))).alias("word"))


def term_counts(corpus: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``id, term, count`` for each text and vocabulary term it contains.

    The vocabulary is the ``vocab_size`` terms with the largest corpus count
    (ties by term), as a bag-of-words vectorizer keeps it; when the corpus has
    fewer terms, all are kept and no join is needed. Counting per (id, term)
    and per term are both partial aggregates, and the top terms are found
    without a single-task merge (see ``top_k_by_count``).
    """
    words = text_words(corpus)
    per_doc = words.groupBy("id", F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("count"))
    totals = words.groupBy(F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("total"))
    if totals.count() <= vocab_size:
        return per_doc.select("id", "term", "count")
    vocabulary = top_k_by_count(totals, "term", "total", vocab_size)
    return per_doc.join(vocabulary, on="term", how="left_semi").select("id", "term", "count")


def approx_frequent_terms(corpus: DataFrame, support: float = 0.001) -> DataFrame:
    """Terms making up at least ``support`` of all words, with their counts.

    Counts are exact (a partial aggregate per term, so the shuffle carries one
    row per distinct term and map task), which meets any error bound.
    """
    words = text_words(corpus)
    n_words = words.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = words.groupBy(F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(support * n_words))


def modelling_rows(corpus: DataFrame) -> DataFrame:
    """Rows the classifier can use (title and text present) with ``label_index``, ``bucket``, ``split``."""
    bucket = split_bucket("id")
    return corpus.where(F.col("title").isNotNull() & F.col("text").isNotNull()).select(
        "id", "title", "text", "label",
        label_index("label").alias("label_index"),
        bucket.alias("bucket"),
        split_name(bucket).alias("split"),
    )


def class_balance_by_split(corpus: DataFrame) -> DataFrame:
    return modelling_rows(corpus).groupBy("split", "label_index").agg(F.count(F.lit(1)).alias("n_rows"))


def field_words(rows: DataFrame) -> DataFrame:
    """``id, field, word`` for the stop-word-free words of text and title, repeats kept."""
    text = rows.select("id", F.lit("text").alias("field"), F.explode(stop_word_free(tokens("text"))).alias("word"))
    title = rows.select("id", F.lit("title").alias("field"), F.explode(stop_word_free(tokens("title"))).alias("word"))
    return text.unionByName(title)


def word_vector_vocabulary(corpus: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """``field, word, count``: words seen at least ``min_count`` times in the training split."""
    train = modelling_rows(corpus).where(F.col("split") == "train")
    return (
        field_words(train)
        .groupBy("field", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
    )


def embedding_coverage(corpus: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Per usable row: words of text and title, and how many of them have a vector."""
    rows = modelling_rows(corpus)
    vocabulary = word_vector_vocabulary(corpus, min_count).select(
        F.concat_ws("\u0000", "field", "word").alias("field_word"), F.lit(1).alias("known"))
    words = skew_join(field_words(rows).withColumn("field_word", F.concat_ws("\u0000", "field", "word")),
                      vocabulary, "field_word", how="left")
    known = F.coalesce(F.col("known"), F.lit(0))
    counted = words.groupBy("id").agg(
        F.count_if(F.col("field") == "text").alias("n_text"),
        F.sum(F.when(F.col("field") == "text", known).otherwise(0)).cast("long").alias("known_text"),
        F.count_if(F.col("field") == "title").alias("n_title"),
        F.sum(F.when(F.col("field") == "title", known).otherwise(0)).cast("long").alias("known_title"),
    )
    zero = F.lit(0).cast("long")
    return rows.select("id").join(counted, on="id", how="left").select(
        "id", *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_text", "known_text", "n_title", "known_title")])


def conflicting_labels(corpus: DataFrame) -> DataFrame:
    """Entries whose title and text equal another entry's while the classes differ.

    Entries are grouped on a SHA-256 of (title, text), so the shuffle carries a
    32-byte key rather than whole texts; the group counts are partial
    aggregates, joined back to the entries on that key.
    """
    rows = modelling_rows(corpus).withColumn(
        "content_key", F.sha2(F.concat_ws("\u0000", F.col("title"), F.col("text")), 256))
    groups = rows.groupBy("content_key").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_if(F.col("label_index") == 1.0).alias("n_fake"),
    ).where((F.col("n_fake") > 0) & (F.col("n_fake") < F.col("n_copies")))
    return skew_join(rows, groups, "content_key", how="inner").select(
        "id", "label", "label_index", "n_copies", "n_fake")
