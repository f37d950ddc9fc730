"""Per-video report jobs over the comment feed.

The feed repeats comments (re-deliveries and edits), so every report first
keeps the latest-ingested row of each comment.  Each job projects only the
columns it needs, and turns raw text into a word count, before that dedup
shuffle, so the long comment texts are not moved unless a report shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.text import word_count
from commentlens.functions.times import parse_instant, sentiment_label
from commentlens.functions.urls import extract_video_id
from commentlens.operators import report as R
from commentlens.session import output_path
from commentlens.tables import read_table

FEED = "comment_feed"
FEED_COLUMNS = ["comment_id", "video_id", "seq", "text", "published_at", "updated_at",
                "author_id", "sentiment", "ingested_at"]


def current_feed(spark: SparkSession, data_dir: str, columns: list[str],
                 words: bool = False) -> DataFrame:
    """Current version of every comment, with only ``columns`` (and ``words``)."""
    feed = read_table(spark, data_dir, FEED)
    if words:
        feed = feed.withColumn("words", word_count("text"))
        columns = [*columns, "words"]
    return R.current_comments(feed.select("comment_id", "ingested_at", *columns))


def whole_current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every comment with all columns, which also decide between tied versions."""
    return R.current_comments(read_table(spark, data_dir, FEED), FEED_COLUMNS)


def current_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per comment_id, written as a table keyed by comment_id."""
    current = whole_current_feed(spark, data_dir)
    path = output_path(spark, "current_comments")
    # The dedup leaves rows hash-partitioned by comment_id, so each file
    # holds whole keys; readers joining on comment_id can rely on it.
    current.select(*FEED_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every raw feed row, repeats included."""
    feed = read_table(spark, data_dir, FEED)
    return feed.select("comment_id", "ingested_at", word_count("text").alias("words"))


def video_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_feed(spark, data_dir, ["video_id", "author_id", "sentiment"], words=True)
    return R.video_report(cur)


def backfill_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's report as it stood at the end of each past month."""
    return R.report_history(read_table(spark, data_dir, FEED))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_counts(current_feed(spark, data_dir, ["video_id", "sentiment"]))


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = R.sentiment_counts(current_feed(spark, data_dir, ["video_id", "sentiment"]))
    return R.sentiment_shares(counts)


def comment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_feed(spark, data_dir, ["video_id", "author_id"], words=True)
    return R.comment_summary(cur).select("video_id", "n_comments", "n_commenters",
                                         "total_words", "avg_words")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_score(current_feed(spark, data_dir, ["video_id", "sentiment"]))


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_feed(spark, data_dir, ["video_id", "published_at", "sentiment"])
    return R.monthly_counts(cur.withColumn("ts", parse_instant("published_at")))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir)


def monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_shares(_monthly(spark, data_dir))


def monthly_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares per video and month in one table.

    Shares are a row-wise function of the counts, so the join of the two on
    (video, month) is a projection of the counts: no second aggregation.
    """
    return R.monthly_shares(_monthly(spark, data_dir), keep_counts=True)


def cap_comments(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    cur = current_feed(spark, data_dir, ["video_id", "seq"])
    return R.cap_comments(cur, n).select("video_id", "comment_id", "seq", "position")


def first_comments(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The first ``n`` current comments per video with raw text and label.

    The dedup and the per-video limit run on narrow columns; the text of
    the few listed comments is then fetched by joining back to the feed on
    (comment_id, ingested_at), a join adaptive execution can broadcast.
    """
    cur = current_feed(spark, data_dir, ["video_id", "seq", "sentiment"])
    firsts = R.first_comments(cur, n).select("video_id", "position", "comment_id",
                                             "ingested_at", "sentiment")
    texts = (read_table(spark, data_dir, FEED).select("comment_id", "ingested_at", "text")
             .join(firsts.select("comment_id", "ingested_at"), ["comment_id", "ingested_at"], "left_semi")
             .dropDuplicates(["comment_id", "ingested_at"]))
    return (firsts.join(texts, ["comment_id", "ingested_at"], "left")
            .select("video_id", "position", "comment_id", "text", "sentiment"))


def coerce_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows typed for reporting; rows whose time does not parse are quarantined."""
    feed = read_table(spark, data_dir, FEED)
    typed = feed.select("comment_id", "video_id", "seq", "published_at",
                        parse_instant("published_at").alias("ts"), "sentiment", "ingested_at")
    bad = typed.where(F.col("ts").isNull()).select(
        "comment_id", "video_id", "seq", "published_at", "ingested_at",
        F.when(F.col("published_at").isNull(), F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"))
    bad.write.mode("overwrite").parquet(output_path(spark, "quarantine", "feed_times"))
    return typed.where(F.col("ts").isNotNull()).select(
        "comment_id", "video_id", "seq", "ts", "sentiment", sentiment_label("sentiment").alias("label"))


def extract_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = read_table(spark, data_dir, "watch_urls")
    return urls.select("visit_id", extract_video_id("url").alias("video_id"))


REPORT_COLUMNS = ["n_comments", "n_commenters", "total_words", "avg_words",
                  "n_negative", "n_neutral", "n_positive", "score"]


def visit_reports(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The popup's report for every visited watch URL, over the first ``n`` comments.

    The report is computed once per video and joined to the visits, so a
    video visited many times is summarised once.
    """
    visits = extract_video_ids(spark, data_dir).where(F.col("video_id").isNotNull())
    cur = current_feed(spark, data_dir, ["video_id", "seq", "author_id", "sentiment"], words=True)
    per_video = R.video_report(R.cap_comments(cur, n))
    joined = visits.join(per_video, "video_id", "left")
    zero = ["n_comments", "n_commenters", "total_words", "n_negative", "n_neutral", "n_positive"]
    return joined.select("visit_id", "video_id",
                         *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in zero else F.col(c)
                           for c in REPORT_COLUMNS])
