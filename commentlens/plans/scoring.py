"""Jobs that label comments with the stored model and report on the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.functions.text import word_count
from commentlens.operators import report as R
from commentlens.plans.feed_reports import whole_current_feed
from commentlens.plans.model_jobs import stored_model
from commentlens.plans.sources import accepted_comments, ingest_comment_pages
from commentlens.session import output_path


def score_comment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every comment of every accepted request; rejected ones are quarantined."""
    model = stored_model(spark, data_dir)
    rows = accepted_comments(spark, data_dir)
    return model.predict(rows, "text").select("request_id", "pos", "text", "ts", "sentiment")


def score_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the current version of every feed comment and report per video.

    The labelled comments are written as a table first; the report reads it.
    """
    model = stored_model(spark, data_dir)
    current = R.with_words(whole_current_feed(spark, data_dir))
    labelled = model.predict(current, "text")
    path = output_path(spark, "scored_current_comments")
    labelled.select("comment_id", "video_id", "author_id", "text", "words", "sentiment", "ingested_at") \
        .write.mode("overwrite").parquet(path)
    return R.video_report(spark.read.parquet(path)).select(
        "video_id", "n_comments", "n_commenters", "total_words", "avg_words",
        "n_negative", "n_neutral", "n_positive", "score")


def pages_to_report(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """From stored pages: flatten, keep each video's first ``n`` comments, label, report.

    Flattened comments and their labels are written as tables.
    """
    model = stored_model(spark, data_dir)
    comments = ingest_comment_pages(spark, data_dir)
    first = R.first_per_group(comments, n, ["video_id"], ("page_no", "pos"), (), "position")
    labelled = model.predict(first.withColumn("words", word_count("text")), "text")
    path = output_path(spark, "page_comment_labels")
    labelled.select("video_id", "page_no", "pos", "author_id", "words", "sentiment") \
        .write.mode("overwrite").parquet(path)
    return R.video_report(spark.read.parquet(path)).select(
        "video_id", "n_comments", "n_commenters", "total_words", "avg_words",
        "n_negative", "n_neutral", "n_positive", "score")

