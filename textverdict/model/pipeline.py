"""The fake-news classifier as a Spark ML pipeline of built-in stages.

Eight stages, fitted in order on the training split only:

0, 1  Tokenizer on text and on title (lower-case, split at ASCII white space)
2, 3  StopWordsRemover, default English list, case-insensitive, locale en_US
4, 5  Word2Vec on text words (100 dimensions) and title words (10 dimensions);
      a document embeds as the sum of its known words' vectors divided by the
      number of all its words
6     VectorAssembler: text vector then title vector, 110 values
7     LogisticRegression, binary, unregularized, standardized, threshold 0.5

Only built-in stages are used, so a saved model loads with plain
``PipelineModel.load`` anywhere. When no word of a field is frequent enough
to get a vector, that field's Word2Vec stage is replaced by two stages that
give every row a zero vector (see ``fit_stages``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    NGram,
    SQLTransformer,
    StopWordsRemover,
    Tokenizer,
    VectorAssembler,
    Word2Vec,
    Word2VecModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.functions.labels import probability_of
from textverdict.functions.stopwords import ENGLISH_STOP_WORDS
from textverdict.session import stored


class ModelNotFoundError(FileNotFoundError):
    """Raised when no saved model exists at the given path."""

    def __init__(self, path: str):
        super().__init__(f"no saved verdict model at {path}")
        self.path = path


@dataclass(frozen=True)
class ModelParams:
    text_vector_size: int = 100
    title_vector_size: int = 10
    min_count: int = 5
    window_size: int = 5
    max_iter: int = 1
    step_size: float = 0.025
    max_sentence_length: int = 1000
    seed: int = 42
    #: Tasks that train word vectors side by side, each on its share of the rows; their
    #: models are averaged. This is the least number.
    word2vec_partitions: int = 4
    #: Rows that one of these tasks trains on at most. A larger corpus gets more tasks, not longer ones.
    word2vec_rows: int = 10_000
    lr_max_iter: int = 100
    lr_tol: float = 1e-6
    #: Strength of the L2 penalty on the standardized features' coefficients.
    reg_param: float = 0.0
    threshold: float = 0.5


def zero_embedding(output_col: str, size: int) -> list:
    """Stages giving every row a zero vector: the embedding when no word is frequent enough.

    Word2Vec refuses an empty vocabulary, while by definition a text with no
    known word embeds to zeros; built-in stages keep the model loadable anywhere.
    """
    zero = f"{output_col}_zero"
    return [
        SQLTransformer(statement=f"SELECT *, CAST(0.0 AS DOUBLE) AS {zero} FROM __THIS__"),
        VectorAssembler(inputCols=[zero] * size, outputCol=output_col),
    ]


def build_pipeline(params: ModelParams, n_rows: int = 0) -> Pipeline:
    """The stages to fit on ``n_rows`` rows, which set how many tasks train word vectors."""
    partitions = max(params.word2vec_partitions, math.ceil(n_rows / params.word2vec_rows))

    def w2v(src: str, dst: str, size: int) -> Word2Vec:
        return Word2Vec(
            inputCol=src, outputCol=dst, vectorSize=size, minCount=params.min_count,
            windowSize=params.window_size, maxIter=params.max_iter, stepSize=params.step_size,
            maxSentenceLength=params.max_sentence_length, seed=params.seed, numPartitions=partitions)

    stages = [
        Tokenizer(inputCol="text", outputCol="text_tokens"),
        Tokenizer(inputCol="title", outputCol="title_tokens"),
        StopWordsRemover(inputCol="text_tokens", outputCol="text_words",
                         stopWords=list(ENGLISH_STOP_WORDS), caseSensitive=False, locale="en_US"),
        StopWordsRemover(inputCol="title_tokens", outputCol="title_words",
                         stopWords=list(ENGLISH_STOP_WORDS), caseSensitive=False, locale="en_US"),
        w2v("text_words", "text_vector", params.text_vector_size),
        w2v("title_words", "title_vector", params.title_vector_size),
        VectorAssembler(inputCols=["text_vector", "title_vector"], outputCol="features", handleInvalid="error"),
        LogisticRegression(
            featuresCol="features", labelCol="label_index", maxIter=params.lr_max_iter, regParam=params.reg_param,
            elasticNetParam=0.0, tol=params.lr_tol, threshold=params.threshold, fitIntercept=True,
            standardization=True, family="auto", aggregationDepth=2),
    ]
    return Pipeline(stages=stages)


def build_term_pipeline(params: ModelParams, n: int, vocab_size: int) -> Pipeline:
    """The same classifier on counts of word n-grams instead of word vectors, each field with a vocabulary of its own."""
    *words, _, _, assembler, regression = build_pipeline(params).getStages()
    for field in ("text", "title"):
        words += [NGram(n=n, inputCol=f"{field}_words", outputCol=f"{field}_terms"),
                  CountVectorizer(inputCol=f"{field}_terms", outputCol=f"{field}_vector", vocabSize=vocab_size)]
    return Pipeline(stages=[*words, assembler, regression])


def fit_verdict_model(train: DataFrame, params: ModelParams = ModelParams()) -> PipelineModel:
    """Fit the pipeline on ``title, text, label_index`` rows (no nulls in title or text).

    The training rows are persisted while fitting, since every stage re-reads
    them; they are released afterwards.
    """
    rows = train.select("title", "text", "label_index").persist()
    try:
        if (n_rows := rows.count()) == 0:
            raise ValueError("refusing to train on an empty corpus")
        return fit_stages(build_pipeline(params, n_rows).getStages(), rows)
    finally:
        rows.unpersist()


def stored_features(rows: DataFrame) -> DataFrame:
    """``features, label_index`` of the rows, written once and read back.

    A classifier passes over its rows some hundred times. Otherwise every task of every
    pass would carry the stages before it, with all of their words, and the names that
    these give to single features.
    """
    return stored(rows.select(F.col("features").alias("features", metadata={}), "label_index"), "features")


def fit_stages(stages: list, rows: DataFrame) -> PipelineModel:
    """Fit the stages in order, as ``Pipeline.fit`` does, except that an embedding
    whose vocabulary is empty (no word reaches the minimum count) becomes the
    zero embedding instead of failing the whole fit. Term counts without any term
    become a single zero."""
    fitted, current = [], rows
    for i, stage in enumerate(stages):
        if isinstance(stage, (Word2Vec, CountVectorizer)):
            try:
                models = [stage.fit(current)]
            except Exception as err:
                if "vocabulary size should be > 0" not in str(err):
                    raise
                models = zero_embedding(stage.getOutputCol(), stage.getVectorSize() if isinstance(stage, Word2Vec) else 1)
        elif isinstance(stage, LogisticRegression):
            models = [stage.fit(stored_features(current))]
        elif isinstance(stage, Estimator):
            models = [stage.fit(current)]
        else:
            models = [stage]
        for model in models:
            fitted.append(model)
            if i < len(stages) - 1:
                current = model.transform(current)
    return PipelineModel(stages=fitted)



def save_model(model: PipelineModel, path: str) -> None:
    """Persist the fitted pipeline at ``path``, replacing a model saved there before.

    Only a saved model is ever replaced: if the path holds anything else, the
    load check fails and nothing is removed.
    """
    try:
        model.write().save(path)
    except Exception as err:
        if "already exists" not in str(err):
            raise
        PipelineModel.load(path)
        model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; a missing path is a ModelNotFoundError naming it."""
    try:
        return PipelineModel.load(path)
    except Exception as err:  # the JVM reports a missing path as a generic error
        message = str(err)
        if "does not exist" in message or "FileNotFoundException" in message or "Path does not exist" in message:
            raise ModelNotFoundError(path) from None
        raise


def word_vectors(model: PipelineModel, field: str) -> DataFrame:
    """``word, vector`` of the fitted embedding for 'text' or 'title' (no rows when it has none)."""
    for stage in model.stages:
        if isinstance(stage, Word2VecModel) and stage.getOutputCol() == f"{field}_vector":
            return stage.getVectors()
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([], "word STRING, vector ARRAY<DOUBLE>").select(
        "word", array_to_vector("vector").alias("vector"))


def _features_index(model: PipelineModel) -> int:
    for i, stage in enumerate(model.stages):
        if isinstance(stage, VectorAssembler) and stage.getOutputCol() == "features":
            return i
    raise ValueError("not a verdict model: no features stage")


def embedding_model(model: PipelineModel) -> PipelineModel:
    """The stages up to the text and title embeddings."""
    return PipelineModel(stages=model.stages[:_features_index(model)])


def features_model(model: PipelineModel) -> PipelineModel:
    """The stages up to the assembled feature vector."""
    return PipelineModel(stages=model.stages[:_features_index(model) + 1])


def classifier(model: PipelineModel):
    """The fitted logistic regression (the last stage)."""
    return model.stages[-1]


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``p_true, p_fake, prediction`` to rows with non-null ``title`` and ``text``."""
    scored = model.transform(df)
    p_true = probability_of("probability", 0)
    p_fake = probability_of("probability", 1)
    out_cols = [c for c in df.columns]
    return scored.select(*out_cols, p_true.alias("p_true"), p_fake.alias("p_fake"),
                         F.col("prediction").alias("prediction"))

