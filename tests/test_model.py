"""The sentiment model: learning, storage round trip, stream versus batch, quality."""

import pytest
from pyspark.sql import functions as F
from commentlens.operators.model import TrainParams
from commentlens.plans import model_jobs as M
from commentlens.tables import read_table


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up comments for the test: one word decides the label.
    rows = []
    for i in range(30):
        rows += [(3 * i, f"bad plot {i}", -1), (3 * i + 1, f"plain plot {i}", 0), (3 * i + 2, f"good plot {i}", 1)]
    return spark.createDataFrame(rows, "line_no bigint, text string, category int")


def test_stored_model_of_a_uri_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    uri = "s3a://bucket/comments"
    here = M.model_folder(spark, uri)
    monkeypatch.chdir(tmp_path)
    assert M.model_folder(spark, uri + "/") == here


def test_quality_bar_at_sf001(spark, sf001):
    """The production setting: 367 rounds, depth up to 20."""
    assert (TrainParams().growth.rounds, TrainParams().growth.max_depth) == (367, 20)
    metrics = {r.metric: r.value for r in M.train_and_evaluate(spark, sf001).collect()}
    assert len(metrics) == 15
    assert metrics["test_macro avg_f1-score"] >= 0.7
    for label in (-1, 0, 1):
        assert metrics[f"test_{label}_recall"] > 0.5
    pred = M.train_sentiment_model(spark, sf001)
    accuracy = pred.where(F.col("actual") == F.col("predicted")).count() / pred.count()
    assert accuracy >= 0.75
    trip = M.model_roundtrip(spark, sf001)
    assert trip.where(F.col("before") != F.col("after")).count() == 0


def test_stored_model_agrees_with_labels(spark, sf001):
    """With three quarters of the corpus labels, and with most of those that the feed carries."""
    labels = read_table(spark, sf001, "labeled_comments").select("line_no", "category").where("category is not null")
    found = M.predict_sentiment(spark, sf001)
    assert found.count() == read_table(spark, sf001, "labeled_comments").count()
    assert found.join(labels, "line_no").agg(F.avg((F.col("sentiment") == F.col("category")).cast("int"))).first()[0] >= 0.75
    scored = M.score_feed_comments(spark, sf001).select("comment_id", "ingested_at", F.col("sentiment").alias("ours"))
    feed = read_table(spark, sf001, "comment_feed")
    assert scored.count() == feed.count()
    both = scored.distinct().join(feed.where("sentiment is not null").distinct(), ["comment_id", "ingested_at"])
    assert both.agg(F.avg((F.col("ours") == F.col("sentiment")).cast("int"))).first()[0] >= 0.7


def test_retraining_replaces_the_model_in_use(spark, tmp_path):
    """Made-up corpus, written anew with all labels turned round."""
    def corpus(sign):
        rows = [(k, f"{word} film {'abcdefgh'[k % 8]}{k}", sign * label) for k in range(120)
                for word, label in [(("awful", -1), ("plain", 0), ("great", 1))[k % 3]]]
        spark.createDataFrame(rows, "line_no bigint, clean_comment string, category int").write.mode("overwrite") \
            .parquet(str(tmp_path / "labeled_comments.parquet"))

    spark.createDataFrame([("film",)], "lemma string").write.parquet(str(tmp_path / "noun_lexicon.parquet"))
    spark.createDataFrame([], "form string, lemma string").write.parquet(str(tmp_path / "lemma_exceptions.parquet"))
    for sign in (1, -1):
        corpus(sign)
        M.train_sentiment_model(spark, str(tmp_path))
        metrics = {r.metric: r.value for r in M.evaluate_sentiment_model(spark, str(tmp_path)).collect()}
        assert metrics["test_macro avg_f1-score"] == 1.0
        found = {r.text.split()[0]: r.sentiment for r in M.predict_sentiment(spark, str(tmp_path)).collect()}
        assert found == {"awful": -sign, "plain": 0, "great": sign}
