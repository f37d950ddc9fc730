"""Training, evaluation and scoring jobs around the stored sentiment model.

Every training job stores its fit as a new version, under the shared store
folder and keyed by the data folder and the training settings.  Scoring jobs
load the newest version, training one first if there is none.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import evaluate as E
from commentlens.operators.boosting import Growth
from commentlens.operators.model import SentimentModel, TrainParams, fit_sentiment_model
from commentlens.operators.normalize import load_lemmatizer
from commentlens.operators.prepare import split_train_test
from commentlens.plans.corpus import preprocess_corpus_splits
from commentlens.session import checkpoint_dir, output_path, store_base
from commentlens.tables import read_if_present, read_table

_loaded: dict[str, SentimentModel] = {}
_lock = threading.Lock()

# Bumped whenever stored models stop being readable by, or equal to, the current code.
MODEL_FORMAT = 3
VERSION_SCHEMA = "path string, stored_at timestamp"
CHOICE_SCHEMA = "params string, chosen_at timestamp"


def folder_name(data_dir: str) -> str:
    """A name for a data folder that does not depend on the working folder; URIs stay as they are."""
    return data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)


def model_folder(spark: SparkSession, data_dir: str, params: TrainParams | None = None) -> str:
    """Where the versions of a data folder's model lie."""
    raw = f"{MODEL_FORMAT}|{folder_name(data_dir)}|{(params or TrainParams()).key()}"
    return f"{store_base(spark)}/models/sentiment-{hashlib.sha1(raw.encode()).hexdigest()[:16]}"


def newest_version(spark: SparkSession, data_dir: str, params: TrainParams | None = None) -> str | None:
    """The path of the model stored last, or None."""
    versions = read_if_present(spark, f"{model_folder(spark, data_dir, params)}/versions", VERSION_SCHEMA)
    newest = versions.orderBy(F.desc("stored_at"), "path").first() if versions else None
    return newest.path if newest else None


def train_model(spark: SparkSession, data_dir: str, splits: DataFrame, params: TrainParams | None = None) -> str:
    """Fit a model on the 'train' rows of the normalised corpus and store it as the newest version.

    The version is listed only once it is stored whole.  Returns its path.
    """
    checkpoint_dir(spark)
    model = fit_sentiment_model(splits.where(F.col("split") == "train"), load_lemmatizer(spark, data_dir), params)
    folder = model_folder(spark, data_dir, params)
    path = f"{folder}/{uuid.uuid4().hex}"
    model.save(spark, path)
    spark.createDataFrame([(path, datetime.now(timezone.utc))], VERSION_SCHEMA).write.mode("append").parquet(f"{folder}/versions")
    return path


def load_model(spark: SparkSession, path: str) -> SentimentModel:
    """A stored model, read once per process."""
    with _lock:
        if path in _loaded:
            return _loaded[path]
    model = SentimentModel.load(spark, path)
    with _lock:
        return _loaded.setdefault(path, model)


def stored_version(spark: SparkSession, data_dir: str, params: TrainParams | None = None) -> str:
    """The path of the newest stored model; trained now if there is none."""
    return newest_version(spark, data_dir, params) or train_model(
        spark, data_dir, preprocess_corpus_splits(spark, data_dir), params)


def stored_model(spark: SparkSession, data_dir: str, params: TrainParams | None = None) -> SentimentModel:
    return load_model(spark, stored_version(spark, data_dir, params))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 'train' split, store the model, and predict the 'test' rows."""
    splits = preprocess_corpus_splits(spark, data_dir)
    model = load_model(spark, train_model(spark, data_dir, splits))
    pred = model.predict(splits.where(F.col("split") == "test"), "text", normalized=True)
    return pred.select("line_no", F.col("category").alias("actual"), F.col("sentiment").alias("predicted"))


#: Settings that :func:`tune_sentiment_model` compares.
TUNED = tuple(TrainParams(max_features=size, growth=Growth(rounds=rounds, max_depth=depth, learning_rate=rate))
              for size, rounds, depth, rate in ((10_000, 367, 20, 0.09), (10_000, 150, 20, 0.09), (10_000, 367, 4, 0.05),
                                                (2_000, 367, 20, 0.09), (10_000, 60, 6, 0.2)))


#: Settings that train at the same time.
TRAINED_AT_ONCE = 3


def tune_sentiment_model(spark: SparkSession, data_dir: str, settings: tuple[TrainParams, ...] = TUNED) -> DataFrame:
    """Train with each setting on four fifths of the 'train' rows and judge it on the rest.

    The setting with the best macro F1 (then accuracy) is stored for
    :func:`chosen_params`.
    """
    checkpoint_dir(spark)
    train = preprocess_corpus_splits(spark, data_dir).where(F.col("split") == "train").drop("split")
    rows = split_train_test(train, "line_no", 0.2, 42).checkpoint(eager=True)
    judged, lemmatizer = rows.where("split = 'test'"), load_lemmatizer(spark, data_dir)

    def judge(run: int) -> DataFrame:
        model = fit_sentiment_model(rows.where("split = 'train'"), lemmatizer, settings[run])
        found = model.predict(judged, "text", "predicted", normalized=True)
        return found.select(F.lit(run).alias("run_id"), F.col("category").alias("actual"), "predicted")

    # The trees of a setting grow in few tasks, so several settings train at once.
    with ThreadPoolExecutor(TRAINED_AT_ONCE) as pool:
        runs = list(pool.map(judge, range(len(settings))))
    told = {r.run_id: r for r in E.report_averages(reduce(DataFrame.union, runs)).collect()}
    best = max(told, key=lambda run: (told[run].macro_f1, told[run].accuracy))
    spark.createDataFrame([(settings[best].key(), datetime.now(timezone.utc))], CHOICE_SCHEMA).write.mode("append") \
        .parquet(f"{model_folder(spark, data_dir)}/chosen")
    return spark.createDataFrame(
        [(p.growth.learning_rate, p.growth.max_depth, p.growth.rounds, p.max_features, told[run].support,
          told[run].accuracy, told[run].macro_f1, run == best) for run, p in enumerate(settings)],
        "learning_rate double, max_depth int, rounds int, max_features int, n_judged bigint, accuracy double, "
        "macro_f1 double, chosen boolean")


def chosen_params(spark: SparkSession, data_dir: str) -> TrainParams:
    """The setting that tuning chose last, for :func:`train_model`; the production setting if none was."""
    choices = read_if_present(spark, f"{model_folder(spark, data_dir)}/chosen", CHOICE_SCHEMA)
    return TrainParams.from_key(choices.orderBy(F.desc("chosen_at")).first().params) if choices else TrainParams()


def _evaluate(spark: SparkSession, path: str, splits: DataFrame) -> DataFrame:
    checkpoint_dir(spark)
    pred = (load_model(spark, path).predict(splits.where(F.col("split") == "test"), "text", normalized=True)
            .select(F.lit("test").alias("run_id"), F.col("category").alias("actual"),
                    F.col("sentiment").alias("predicted"))
            .checkpoint(eager=True))
    run_id = uuid.uuid4().hex
    E.confusion_matrix(pred).withColumn("run_id", F.lit(run_id)).write.mode("overwrite") \
        .parquet(output_path(spark, "evaluation", "confusion_matrix"))
    spark.createDataFrame([(run_id, path, datetime.now(timezone.utc).isoformat())],
                          "run_id string, model_path string, evaluated_at string") \
        .write.mode("overwrite").parquet(output_path(spark, "evaluation", "run"))
    return E.metric_rows(pred).select("metric", "value")


def evaluate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored model, predict the 'test' rows and report metric rows."""
    return _evaluate(spark, stored_version(spark, data_dir), preprocess_corpus_splits(spark, data_dir))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split, normalise, fit, store and evaluate, from the raw corpus."""
    splits = preprocess_corpus_splits(spark, data_dir)
    return _evaluate(spark, train_model(spark, data_dir, splits), splits)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a trained model before storing and after loading it back."""
    splits = preprocess_corpus_splits(spark, data_dir)
    checkpoint_dir(spark)
    model = fit_sentiment_model(splits.where(F.col("split") == "train"), load_lemmatizer(spark, data_dir))
    path = output_path(spark, "roundtrip_model")
    model.save(spark, path)
    loaded = SentimentModel.load(spark, path)
    test = splits.where(F.col("split") == "test").select("line_no", "text")
    before = model.predict(test, "text", "before", normalized=True)
    both = loaded.predict(before, "text", "after", normalized=True)
    return both.select("line_no", "before", "after")


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every corpus text with the stored model, returning the original text."""
    model = stored_model(spark, data_dir)
    rows = read_table(spark, data_dir, "labeled_comments").select("line_no", F.col("clean_comment").alias("text"))
    return model.predict(rows, "text").select("line_no", "text", "sentiment")


FEED_SCORED = ["comment_id", "video_id", "seq", "ingested_at", "text", "published_at", "sentiment"]


def score_feed(model: SentimentModel, feed: DataFrame) -> DataFrame:
    """Label feed rows; the feed's own sentiment is replaced, timestamps pass through."""
    return model.predict(feed.drop("sentiment"), "text").select(*FEED_SCORED)


def score_feed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every feed row (repeats included) and write the labelled table."""
    model = stored_model(spark, data_dir)
    feed = read_table(spark, data_dir, "comment_feed").select(*[c for c in FEED_SCORED if c != "sentiment"])
    path = output_path(spark, "scored_feed")
    score_feed(model, feed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def register_model_version(spark: SparkSession, data_dir: str, name: str = "sentiment_comments") -> DataFrame:
    """Record the evaluated model as a new version of ``name`` in Staging.

    The registry is a table of versions under the store folder; each call
    appends one version (numbered after the largest present) and returns
    the registry's rows for ``name``.
    """
    path = stored_version(spark, data_dir)
    metrics = _evaluate(spark, path, preprocess_corpus_splits(spark, data_dir)).collect()
    macro_f1 = next(r.value for r in metrics if r.metric == "test_macro avg_f1-score")
    registry = f"{store_base(spark)}/registry"
    existing = read_if_present(spark, registry)
    latest = existing.where(F.col("name") == name).agg(F.max("version")).first()[0] or 0 if existing else 0
    row = [(name, int(latest) + 1, path, "Staging", float(macro_f1),
            datetime.now(timezone.utc).isoformat())]
    spark.createDataFrame(row, "name string, version int, model_path string, stage string, "
                               "macro_f1 double, registered_at string") \
        .write.mode("append").parquet(registry)
    return spark.read.parquet(registry).where(F.col("name") == name)
