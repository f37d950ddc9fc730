"""Word-cloud jobs over current feed comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import report as R
from commentlens.operators import words as W
from commentlens.operators.normalize import load_lemmatizer
from commentlens.plans.feed_reports import current_feed, whole_current_feed


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_feed(spark, data_dir, ["video_id", "text"])
    return W.word_frequencies(cur, load_lemmatizer(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return W.top_words(word_frequencies(spark, data_dir), n)


def approx_comment_summary(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Comments and words exactly; distinct commenters from an HLL sketch.

    The sketch counts exactly while it holds few values and estimates with
    about 0.4% relative error (at lg_config_k 16) beyond; sketches merge
    map-side, so no (video, author) pairs are shuffled.
    """
    cur = R.with_words(whole_current_feed(spark, data_dir))
    agg = cur.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.sum(F.col("words").cast("bigint")).alias("total_words"),
        F.hll_sketch_agg(R.author_key("author_id"), lg_config_k).alias("__sketch"))
    return agg.select("video_id", "n_comments", "total_words",
                      F.hll_sketch_estimate("__sketch").cast("bigint").alias("commenters_est"))


def approx_top_words(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    cur = current_feed(spark, data_dir, ["video_id", "text"])
    return W.approx_top_words(cur, load_lemmatizer(spark, data_dir), n)
