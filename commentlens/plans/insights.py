"""Jobs for those who look after the reports and the model: what moved, what differs, what goes wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.times import parse_instant, utc_date
from commentlens.operators import features as FX
from commentlens.operators import insights as I
from commentlens.operators import report as R
from commentlens.operators.lemmas import sql_list
from commentlens.operators.normalize import load_lemmatizer, normalize_text
from commentlens.plans import features
from commentlens.plans.corpus import preprocess_corpus_splits
from commentlens.plans.feed_reports import whole_current_feed
from commentlens.plans.model_jobs import stored_model
from commentlens.session import output_path
from commentlens.tables import read_table


def _labelled(spark: SparkSession, comments: DataFrame, data_dir: str, out: str) -> DataFrame:
    """Comments with the stored model's label, written as a table: each is labelled once for all that reads it."""
    path = output_path(spark, "labelled_comments")
    stored_model(spark, data_dir).predict(comments, "text", out).write.parquet(path)
    return spark.read.parquet(path)


def scored_report_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's shares, monthly trend and comment list from the stored model's labels."""
    current = whole_current_feed(spark, data_dir).select("video_id", "comment_id", "seq", "text", "published_at")
    return I.report_details(_labelled(spark, current, data_dir, "sentiment"))


def compare_served_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would change per video if the stored model replaced the scorer in service."""
    current = whole_current_feed(spark, data_dir).where("sentiment is not null")
    return I.label_changes(_labelled(spark, current.select("video_id", "text", "sentiment"), data_dir, "model_label"))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set a video's negative and positive comments apart."""
    return I.distinctive_words(whole_current_feed(spark, data_dir), load_lemmatizer(spark, data_dir))


def video_trend_changes(spark: SparkSession, data_dir: str, threshold: float = 10) -> DataFrame:
    """Months in which a video's positive share moves by more than ``threshold`` points."""
    current = whole_current_feed(spark, data_dir).withColumn("ts", parse_instant("published_at"))
    return I.trend_changes(R.monthly_counts(current), threshold)


def hard_test_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test comments that evaluation runs get wrong."""
    return I.wrong_predictions(read_table(spark, data_dir, "test_predictions"), read_table(spark, data_dir, "labeled_comments"))


def audit_corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines with the same normalised text: contradictory labels, and test rows seen in training."""
    return I.repeated_texts(preprocess_corpus_splits(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's comments the words of the training corpus cover."""
    terms = features.fit_vocabulary(spark, data_dir).where(~F.col("term").contains(" ")).select("term").collect()
    known = sql_list(r.term for r in terms) or "''"  # at most the vocabulary's size
    current = whole_current_feed(spark, data_dir).withColumn(
        "month", F.date_format(utc_date(parse_instant("published_at")), "yyyy-MM")).where("month is not null")
    normed = normalize_text(current.select("comment_id", "month", F.coalesce("text", F.lit("")).alias("text")), "text",
                            load_lemmatizer(spark, data_dir), ["comment_id"])
    words = normed.select("month", FX.tokens("text").alias("words")).withColumn("known", F.expr(f"size(filter(words, w -> w IN ({known})))"))
    return words.groupBy("month").agg(
        F.count("*").alias("n_comments"), F.count_if(F.col("known") == 0).alias("n_blind"),
        F.sum(F.size("words")).cast("bigint").alias("n_words"), F.sum("known").cast("bigint").alias("n_known_words"))
