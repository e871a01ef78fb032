"""Jobs of the classifier: training, its parts, evaluation and batch scoring.

Fitting is the expensive step, so a session fits once per data folder and
parameter set and shares that model (and its saved copy) between jobs. Jobs
that are about loading a saved model load it from that saved copy.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textverdict.functions.events import utc_day
from textverdict.model.explanation import top_words, word_weights
from textverdict.model.pipeline import (
    ModelParams,
    build_term_pipeline,
    classifier,
    embedding_model,
    features_model,
    fit_stages,
    fit_verdict_model,
    load_model,
    save_model,
    score,
    word_vectors,
)
from textverdict.model.live import LiveModel, outscores
from textverdict.model.selection import best_strength, mean_areas
from textverdict.model.training import TrainingReport, evaluate, train_and_evaluate
from textverdict.model.verdicts import with_verdict
from textverdict.operators.corpus import DEFAULT_VOCAB_SIZE, modelling_rows, stop_word_free
from textverdict.operators.evaluation import roc_areas
from textverdict.functions.labels import confidence_bucket, label_index
from textverdict.functions.text import tokens
from textverdict.session import fresh_dir
from textverdict.sources import tables
from textverdict.sources.corpus_files import corpus_file_status, parse_corpus_files

_FITTED: dict[tuple, tuple[PipelineModel, str, TrainingReport]] = {}


def corpus_version(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and modification times of the corpus files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(tables.table_path(data_dir, tables.CORPUS)).select("path", "length", "modificationTime"))
    return tuple(sorted(tuple(row) for row in files.collect()))


def trained_model(spark: SparkSession, data_dir: str,
                  params: ModelParams = ModelParams()) -> tuple[PipelineModel, str, TrainingReport]:
    """The model fitted on this folder's corpus, its saved path and its training report.

    Shared within a session for as long as the corpus files stay as they are.
    """
    key = (spark.sparkContext.applicationId, corpus_version(spark, data_dir), params)
    if key not in _FITTED:
        path = f"{fresh_dir(spark, 'model')}/verdict-model"
        model, report = train_and_evaluate(tables.corpus(spark, data_dir), path, params)
        _FITTED[key] = (model, path, report)
    return _FITTED[key]


def _rows(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    rows = modelling_rows(tables.corpus(spark, data_dir))
    return rows if split is None else rows.where(F.col("split") == split)


REPORT_SCHEMA = T.StructType([
    T.StructField("n_rows", T.LongType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()), T.StructField("n_fake_train", T.LongType()),
    T.StructField("text_vocabulary", T.LongType()), T.StructField("title_vocabulary", T.LongType()),
    T.StructField("auc_hard", T.DoubleType()), T.StructField("auc_score", T.DoubleType()),
])


def train_verdict_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        params: ModelParams = ModelParams()) -> DataFrame:
    """Train on the labelled corpus, save the model and report its hold-out quality.

    The model is always fitted afresh. With ``model_path`` it replaces a model saved
    there; without one, it becomes the one that this session's other jobs share.
    """
    if model_path is None:
        _FITTED.clear()
        _, _, report = trained_model(spark, data_dir, params)
    else:
        _, report = train_and_evaluate(tables.corpus(spark, data_dir), model_path, params)
    r = report
    return spark.createDataFrame(
        [(r.n_rows, r.n_train, r.n_test, r.n_fake_train, r.text_vocabulary, r.title_vocabulary,
          r.auc_hard, r.auc_score)], REPORT_SCHEMA)


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned word vectors of text words (100 values) and title words (10 values)."""
    model, _, _ = trained_model(spark, data_dir)
    parts = [
        word_vectors(model, field).select(F.lit(field).alias("field"), "word",
                                          vector_to_array("vector").alias("vector"))
        for field in ("text", "title")
    ]
    return parts[0].unionByName(parts[1])


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable article's text and title embeddings (averages of its word vectors)."""
    model, _, _ = trained_model(spark, data_dir)
    return embedding_model(model).transform(_rows(spark, data_dir)).select(
        "id", vector_to_array("text_vector").alias("text_vector"),
        vector_to_array("title_vector").alias("title_vector"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable article's 110-value feature vector: text embedding, then title embedding."""
    model, _, _ = trained_model(spark, data_dir)
    return features_model(model).transform(_rows(spark, data_dir)).select(
        "id", vector_to_array("features").alias("features"))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted logistic regression: training rows, intercept and 110 coefficients."""
    model, _, report = trained_model(spark, data_dir)
    lr = classifier(model)
    schema = "n_train BIGINT, intercept DOUBLE, coefficients ARRAY<DOUBLE>"
    return spark.createDataFrame(
        [(report.n_train, float(lr.intercept), [float(c) for c in lr.coefficients.toArray()])], schema)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(fake) and the 0/1 prediction of every test row."""
    model, _, _ = trained_model(spark, data_dir)
    scored = score(model, _rows(spark, data_dir, "test").select("id", "title", "text", "label_index"))
    return scored.select("id", "label_index", "p_fake", "prediction")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model to a fresh path, load it back and score the test rows with both."""
    model, _, _ = trained_model(spark, data_dir)
    path = f"{fresh_dir(spark, 'model-copy')}/verdict-model"
    save_model(model, path)
    reloaded = load_model(path)
    test = _rows(spark, data_dir, "test").select("id", "title", "text")
    before = score(model, test).select("id", F.col("p_fake").alias("p_fake_before"))
    after = score(reloaded, test).select("id", F.col("p_fake").alias("p_fake_after"))
    return before.join(after, on="id", how="inner")


EVALUATION_SCHEMA = ("n_test BIGINT, tp BIGINT, fp BIGINT, tn BIGINT, fn BIGINT, "
                     "auc_hard DOUBLE, auc_score DOUBLE")


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Load a saved model and measure it on the hold-out split."""
    path = model_path or trained_model(spark, data_dir)[1]
    model = load_model(path)
    m = evaluate(model, _rows(spark, data_dir, "test"))
    return spark.createDataFrame(
        [(m["n"], m["tp"], m["fp"], m["tn"], m["fn"], m["auc_hard"], m["auc_score"])], EVALUATION_SCHEMA)


def score_articles(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """Verdicts for articles with a title and a text: ``id, autore, titolo, testo, risultato, Probabilita``."""
    usable = articles.where(F.col("titolo").isNotNull() & F.col("testo").isNotNull()).select(
        "id", "autore", "titolo", "testo", F.col("titolo").alias("title"), F.col("testo").alias("text"))
    scored = with_verdict(score(model, usable))
    return scored.select("id", "autore", "titolo", "testo", "risultato", "Probabilita")


def score_articles_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every stored article with a title and a text, given a verdict by the saved model."""
    path = model_path or trained_model(spark, data_dir)[1]
    return score_articles(load_model(path), tables.articles(spark, data_dir))


def fake_share_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author (as stored): scored articles, how many are judged fake, and the share."""
    verdicts = score_articles_batch(spark, data_dir)
    return verdicts.groupBy("autore").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(F.col("risultato") == "FAKE").alias("n_fake"),
    ).withColumn("fake_share", F.col("n_fake") / F.col("n_articles"))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored articles per verdict and confidence bucket of width 0.1 from 0.5 (the last includes 1.0)."""
    verdicts = score_articles_batch(spark, data_dir)
    bucket = confidence_bucket(F.col("Probabilita"))
    return verdicts.groupBy("risultato", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_articles"))


def _length_features(rows: DataFrame) -> DataFrame:
    text_tokens = tokens("text")
    n_text = F.size(text_tokens)
    kept = F.size(stop_word_free(text_tokens))
    return rows.select(
        "label_index",
        F.log1p(n_text.cast("double")).alias("x1"),
        F.size(tokens("title")).cast("double").alias("x2"),
        F.when(n_text > 0, kept / n_text).otherwise(F.lit(0.0)).alias("x3"),
    )


#: Reweighting steps within which an estimate that exists is reached; without one, the weights grow on and on.
BASELINE_STEPS = 25
BASELINE_SCHEMA = "n_train BIGINT, intercept DOUBLE, w1 DOUBLE, w2 DOUBLE, w3 DOUBLE"


def length_baseline(train: DataFrame) -> list[float | None]:
    """Intercept and weights of the logistic regression of label_index on x1, x2 and x3.

    All are None if there is no finite estimate: with one class only, or with classes
    that a plane separates, also where rows of both lie on it.
    """
    if train.select("label_index").distinct().count() < 2:
        return [None] * 4
    features = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(train)
    fitted = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="label_index", featuresCol="features",
                                         maxIter=BASELINE_STEPS, tol=1e-10, regParam=0.0).fit(features)
    if fitted.summary.numIterations >= BASELINE_STEPS:
        return [None] * 4
    return [float(fitted.intercept), *map(float, fitted.coefficients)]


def fit_length_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized logistic regression of the label on three length features.

    Fitted by iteratively reweighted least squares (distributed normal
    equations). Intercept and weights are null when no finite estimate exists.
    """
    train = _length_features(_rows(spark, data_dir, "train")).persist()
    try:
        return spark.createDataFrame([(train.count(), *length_baseline(train))], BASELINE_SCHEMA)
    finally:
        train.unpersist()


def in_training(seed: int, share: float = 0.7) -> Column:
    """True for a seeded random ``share`` of file records, told apart by file_name and record_no."""
    return F.pmod(F.xxhash64(F.lit(seed), "file_name", "record_no"), F.lit(10_000)) < round(share * 10_000)


RETRAIN_SCHEMA = "model STRING, n_train BIGINT, n_test BIGINT, auc_hard DOUBLE, auc_score DOUBLE, serves BOOLEAN"


def serve_from_files(spark: SparkSession, data_dir: str, live: LiveModel, params: ModelParams) -> None:
    """Let a model trained on all labelled files serve; without a usable record there is none yet."""
    rows = (parse_corpus_files(tables.corpus_files(spark, data_dir))
            .where(F.col("title").isNotNull() & F.col("text").isNotNull())
            .select("title", "text", label_index("label").alias("label_index")).persist())
    try:
        if n_train := rows.count():
            path = live.new_path()
            save_model(fit_verdict_model(rows, params), path)
            live.promote(spark, path, n_train)
    finally:
        rows.unpersist()


def retrain_and_promote(spark: SparkSession, data_dir: str, live_dir: str | None = None,
                        params: ModelParams = ModelParams()) -> DataFrame:
    """Train a candidate on the corpus and let it replace the live model if it judges the hold-out better.

    ``live_dir`` holds the models and the record of the one that serves. If none serves
    yet, one trained on the labelled files does first. Both score the same test split; the
    candidate serves only if its ROC area is strictly larger, or if there is no live model.
    """
    live = LiveModel(live_dir or fresh_dir(spark, "live-model"))
    rows = _rows(spark, data_dir).select("title", "text", "label_index", "split").persist()
    try:
        train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
        if (n_train := train.count()) == 0:
            raise ValueError("refusing to train on an empty corpus")
        if live.serving(spark) is None:
            serve_from_files(spark, data_dir, live, params)
        serving, path = live.serving(spark), live.new_path()
        candidate = fit_verdict_model(train, params)
        save_model(candidate, path)
        areas = {"candidate": evaluate(candidate, test)}
        if serving is not None:
            areas["live"] = evaluate(load_model(serving["path"]), test)
        wins = serving is None or outscores(areas["candidate"]["auc_score"], areas["live"]["auc_score"])
        if wins:
            live.promote(spark, path, n_train)
        n_rows = {"candidate": n_train, "live": serving["n_train"] if serving else None}
        return spark.createDataFrame(
            [(name, n_rows[name], m["n"], m["auc_hard"], m["auc_score"], wins == (name == "candidate"))
             for name, m in areas.items()], RETRAIN_SCHEMA)
    finally:
        rows.unpersist()


#: Regularization strengths to choose from; 0 is the unregularized model.
STRENGTHS = (0.0, 0.001, 0.01, 0.1)


def tune_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None, folds: int = 3,
                    params: ModelParams = ModelParams()) -> DataFrame:
    """Choose the regularization strength by cross-validation, then train and save that model.

    Only the training split takes part, in folds by its rows' split buckets. The chosen
    strength is trained on all of it and saved at ``model_path``.
    """
    train = _rows(spark, data_dir, "train").select(
        "title", "text", "label_index", (F.col("bucket") % folds).alias("fold")).persist()
    try:
        if train.isEmpty():
            raise ValueError("refusing to train on an empty corpus")
        areas = mean_areas(train, STRENGTHS, folds, params)
        chosen = best_strength(STRENGTHS, areas)
        save_model(fit_verdict_model(train, replace(params, reg_param=chosen)),
                   model_path or f"{fresh_dir(spark, 'tuned-model')}/verdict-model")
        return spark.createDataFrame([(s, area, s == chosen) for s, area in zip(STRENGTHS, areas, strict=True)],
                                     "strength DOUBLE, mean_auc DOUBLE, chosen BOOLEAN")
    finally:
        train.unpersist()


def compare_text_features(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams(),
                          vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Judge the hold-out by word vectors, by word counts and by counts of word trigrams.

    All three feed the same logistic regression, trained on the same rows. Vocabularies
    come from the training rows alone.
    """
    rows = _rows(spark, data_dir).select("title", "text", "label_index", "split").persist()
    try:
        train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
        if train.isEmpty():
            raise ValueError("refusing to train on an empty corpus")
        report = trained_model(spark, data_dir, params)[2]
        found = [("vectors", params.text_vector_size + params.title_vector_size, report.auc_hard, report.auc_score)]
        for name, n in (("terms", 1), ("trigrams", 3)):
            fitted = fit_stages(build_term_pipeline(params, n, vocab_size).getStages(), train)
            n_features = sum(len(s.vocabulary) for s in fitted.stages if isinstance(s, CountVectorizerModel))
            areas = evaluate(fitted, test)
            found.append((name, n_features, areas["auc_hard"], areas["auc_score"]))
        return spark.createDataFrame(found, "features STRING, n_features BIGINT, auc_hard DOUBLE, auc_score DOUBLE")
    finally:
        rows.unpersist()


TRAIN_FILES_SCHEMA = "n_rows BIGINT, n_train BIGINT, n_test BIGINT, auc_hard DOUBLE, auc_score DOUBLE"


def train_from_json_files(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          seed: int = 42, params: ModelParams = ModelParams()) -> DataFrame:
    """Train from the labelled JSON files as delivered, with a seeded random 70/30 split.

    A record's side depends on the seed, its file's name and its place in the file,
    so the split is the same however the files are read.
    Malformed files are dropped whole (and counted); training on zero rows is
    refused; the model is saved before it is evaluated.
    """
    files = tables.corpus_files(spark, data_dir)
    dropped = corpus_file_status(files).agg(F.count_if("dropped").alias("n")).first()["n"]
    print(f"corpus files dropped as malformed: {dropped}")
    rows = (
        parse_corpus_files(files, positions=True)
        .where(F.col("title").isNotNull() & F.col("text").isNotNull())
        .select("title", "text", label_index("label").alias("label_index"), in_training(seed).alias("in_training"))
        .persist()
    )
    try:
        n_rows = rows.count()
        if n_rows == 0:
            raise ValueError("refusing to train: no rows left after reading the corpus files")
        train, test = rows.where("in_training"), rows.where("NOT in_training")
        model = fit_verdict_model(train, params)
        save_model(model, model_path or f"{fresh_dir(spark, 'model-files')}/verdict-model")
        n_train = train.count()
        metrics = roc_areas(score(model, test), label="label_index", score="p_fake", prediction="prediction")
        return spark.createDataFrame(
            [(n_rows, n_train, n_rows - n_train, metrics["auc_hard"], metrics["auc_score"])], TRAIN_FILES_SCHEMA)
    finally:
        rows.unpersist()


def verdicts_changed_by_edits(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Articles edited after they were published, with the verdict of each version.

    Extraction publishes inserts only, so an edit made after publication is
    never scored by the stream. This compares the latest published version of
    each article on the topic with the stored one, for the articles that differ
    in title or text and have both on both sides, and flags those whose verdict
    would change.
    """
    from textverdict.operators.topic import latest_event_per_article

    model = load_model(model_path) if model_path else trained_model(spark, data_dir)[0]
    published = latest_event_per_article(tables.article_events(spark, data_dir)).select(
        "id", F.col("titolo").alias("p_titolo"), F.col("testo").alias("p_testo"))
    stored = tables.articles(spark, data_dir).select("id", "titolo", "testo")
    edited = stored.join(published, on="id", how="inner").where(
        F.col("titolo").isNotNull() & F.col("testo").isNotNull()
        & F.col("p_titolo").isNotNull() & F.col("p_testo").isNotNull()
        & (~F.col("titolo").eqNullSafe(F.col("p_titolo")) | ~F.col("testo").eqNullSafe(F.col("p_testo"))))
    before = with_verdict(score(model, edited.select(
        "id", F.col("p_titolo").alias("title"), F.col("p_testo").alias("text")))).select(
        "id", F.col("risultato").alias("published_verdict"), F.col("Probabilita").alias("published_confidence"))
    after = with_verdict(score(model, edited.select(
        "id", F.col("titolo").alias("title"), F.col("testo").alias("text")))).select(
        "id", F.col("risultato").alias("current_verdict"), F.col("Probabilita").alias("current_confidence"))
    return before.join(after, on="id", how="inner").withColumn(
        "verdict_changed", F.col("published_verdict") != F.col("current_verdict"))


def explain_verdicts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """For each scored article, the five words that did most to bring about its verdict."""
    model = load_model(model_path or trained_model(spark, data_dir)[1])
    articles = tables.articles(spark, data_dir)
    usable = articles.where(F.col("titolo").isNotNull() & F.col("testo").isNotNull())
    weights = word_weights(model, usable.select("id", F.col("titolo").alias("title"), F.col("testo").alias("text")))
    return top_words(weights, score_articles(model, articles))


def fake_exposure_daily(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per UTC day: requests that served an article, by the model's verdict on that article.

    Requests are counted per day and article first, and only requested articles are scored.
    """
    model = load_model(model_path or trained_model(spark, data_dir)[1])
    requests = (tables.lookups(spark, data_dir).where(F.col("article_id").isNotNull())
                .groupBy(utc_day(F.col("requested_at")).alias("day"), F.col("article_id").alias("id"))
                .agg(F.count(F.lit(1)).alias("n")))
    articles = tables.articles(spark, data_dir).join(requests.select("id").distinct(), "id", "left_semi")
    served = requests.join(articles.select("id"), "id").join(
        score_articles(model, articles).select("id", "risultato"), "id", "left")

    def requests_with(verdict: Column) -> Column:
        return F.sum(F.when(verdict, F.col("n")).otherwise(F.lit(0)))

    fake = F.col("risultato").eqNullSafe("FAKE")
    return served.groupBy("day").agg(
        F.sum("n").alias("n_served"), requests_with(fake).alias("n_fake"),
        requests_with(F.col("risultato").eqNullSafe("TRUE")).alias("n_true"),
        requests_with(F.col("risultato").isNull()).alias("n_unjudged"), F.count_if(fake).alias("n_fake_articles"))


def verdict_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per confidence bucket of the hold-out: how often verdicts are right, and the confidence shown with them."""
    model, _, _ = trained_model(spark, data_dir)
    scored = with_verdict(score(model, _rows(spark, data_dir, "test").select("title", "text", "label_index")))
    return scored.groupBy(confidence_bucket(F.col("Probabilita")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("prediction") == F.col("label_index")).alias("n_right"),
        F.avg("Probabilita").alias("mean_confidence"),
    ).select("bucket", "n_rows", "n_right", (F.col("n_right") / F.col("n_rows")).alias("accuracy"), "mean_confidence")
