"""What labelled comments and evaluation runs tell beyond the plain reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.rounding import score_from_mean
from commentlens.functions.times import parse_instant, utc_date
from commentlens.operators import report as R
from commentlens.operators.lemmas import Lemmatizer
from commentlens.operators.words import singular_key, written_words

SHARES = (("pct_negative", -1), ("pct_neutral", 0), ("pct_positive", 1))


def _shares() -> list[Column]:
    label = F.col("sentiment")
    return [(F.count_if(label == v) * F.lit(100.0) / F.count("*")).alias(name) for name, v in SHARES]


def report_details(labelled: DataFrame, n: int = 25) -> DataFrame:
    """Per video: label shares, the same per month, and the first ``n`` comments with their labels.

    ``labelled`` has one row per comment, each with a label.  A video's months
    (bounded by the calendar) and first comments are all that is ever gathered.
    """
    totals = labelled.groupBy("video_id").agg(F.count("*").alias("n_comments"), *_shares())
    month = F.date_format(utc_date(parse_instant("published_at")), "yyyy-MM")
    months = labelled.withColumn("month", month).where("month is not null").groupBy("video_id", "month").agg(*_shares())
    trend = months.groupBy("video_id").agg(
        F.array_sort(F.collect_list(F.struct("month", *(name for name, _ in SHARES)))).alias("trend"))
    first = R.first_per_group(labelled.select("video_id", "seq", "comment_id", "text", "sentiment"), n)
    listed = first.groupBy("video_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "text", "sentiment"))).alias("listed"))
    return (totals.join(trend, "video_id", "left").join(listed, "video_id")
            .withColumn("comments", F.transform("listed", lambda c: F.struct(c["text"].alias("text"), c["sentiment"].alias("sentiment"))))
            .withColumn("trend", F.coalesce("trend", F.array().cast(trend.schema["trend"].dataType)))
            .select("video_id", "n_comments", *(name for name, _ in SHARES), "trend", "comments"))


def distinctive_words(comments: DataFrame, lemmatizer: Lemmatizer | None) -> DataFrame:
    """How much more often words occur in a video's negative or positive comments than in all its scored ones.

    ``comments`` has one row per comment.  A word counts once per comment, and
    a plural under its singular where any comment of the video has that.
    """
    by = ["video_id", "comment_id", "sentiment"]
    words = written_words(comments.select(*by, "text"), lemmatizer, by).withColumn("key", singular_key())
    singular = F.max(F.col("word") == F.col("key")).alias("singular")
    label = F.col("sentiment")
    counts = [F.count(label).alias("n_all"), *(F.count_if(label == v).alias(f"n{v}") for v in (-1, 1))]
    found = (words.groupBy(*by, "key").agg(singular)  # a comment once, however often it has the word
             .groupBy("video_id", "key").agg(F.max("singular").alias("singular"), *counts))
    totals = comments.groupBy("video_id").agg(*(c.alias(f"of_{name}") for c, name in zip(counts, ("all", "-1", "1"), strict=True)))
    labels = F.array(*(F.struct(F.lit(v).alias("sentiment"), F.col(f"n{v}").alias("n_label"), F.col(f"of_{v}").alias("of_label"))
                       for v in (-1, 1)))
    word = F.when(F.col("singular"), F.col("key")).otherwise(F.concat("key", F.lit("s")))
    return (found.join(totals, "video_id").select("video_id", word.alias("word"), "n_all", "of_all", F.inline(labels))
            .where("n_label > 0").select("video_id", "sentiment", "word", "n_label", "n_all",
                                         ((F.col("n_label") / F.col("of_label")) / (F.col("n_all") / F.col("of_all"))).alias("lift")))


def trend_changes(monthly: DataFrame, threshold: float = 10) -> DataFrame:
    """Months whose share of positive comments differs by more than ``threshold`` points from the month before.

    ``monthly`` has the counts of :func:`report.monthly_counts`.  The month
    before is the nearest earlier one with comments.  Exact fractions decide.
    """
    total = F.col("n_negative") + F.col("n_neutral") + F.col("n_positive")
    months = monthly.select("video_id", "month_end", F.col("n_positive").alias("n"), total.alias("of")).where("of > 0")
    before = Window.partitionBy("video_id").orderBy("month_end")  # a video has as many rows as months
    pairs = months.withColumn("previous", F.lag(F.struct("month_end", "n", "of")).over(before)).where("previous is not null")
    big = lambda c: F.col(c).cast("decimal(18,0)")
    moved = F.abs(big("n") * big("previous.of") - big("previous.n") * big("of")) * 100
    share, previous = F.col("n") * 100.0 / F.col("of"), F.col("previous.n") * 100.0 / F.col("previous.of")
    return pairs.where(moved > big("of") * big("previous.of") * F.lit(Decimal(str(threshold)))).select(
        "video_id", F.date_format("month_end", "yyyy-MM").alias("month"),
        F.date_format("previous.month_end", "yyyy-MM").alias("previous_month"), share.alias("pct_positive"),
        previous.alias("previous_pct_positive"), (share - previous).alias("change"))


def label_changes(comments: DataFrame, served: str = "sentiment", ours: str = "model_label") -> DataFrame:
    """Per video: scored comments, those that another model labels otherwise, and the score from either's labels."""
    scored = comments.where(F.col(served).isNotNull())
    mean = lambda c: F.sum(F.col(c).cast("bigint")).cast("double") / F.count("*")
    return scored.groupBy("video_id").agg(
        F.count("*").alias("n_compared"), F.count_if(F.col(served) != F.col(ours)).alias("n_changed"),
        mean(served).alias("served"), mean(ours).alias("ours")).select(
        "video_id", "n_compared", "n_changed", score_from_mean(F.col("served")).alias("served_score"),
        score_from_mean(F.col("ours")).alias("model_score"))


def wrong_predictions(predictions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Corpus lines that evaluation runs label wrongly, with their text and how often."""
    wrong = F.col("predicted") != F.col("actual")
    lines = predictions.groupBy("line_no").agg(
        F.count("*").alias("n_predictions"), F.count_if(wrong).alias("n_wrong"), F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct(F.when(wrong, F.col("run_id"))).alias("n_runs_wrong")).where("n_wrong > 0")
    return lines.join(corpus.select("line_no", F.col("clean_comment").alias("text")), "line_no", "left").select(
        "line_no", "text", "n_predictions", "n_wrong", "n_runs", "n_runs_wrong")


def repeated_texts(corpus: DataFrame) -> DataFrame:
    """Corpus lines that share their normalised text with others, and how many of those differ in label or split."""
    rows = corpus.withColumn("text", F.coalesce("text", F.lit("")))
    alike = rows.groupBy("text", "category", "split").agg(F.count("*").alias("n"))
    # Few rows for each text, whatever the number of its lines: its labels by its splits.
    per = alike.groupBy("text").agg(F.sum("n").alias("n"), F.collect_list(F.struct("category", "split", "n")).alias("groups"))

    def others(name: str) -> Column:
        return F.aggregate("groups", F.lit(0).cast("bigint"),
                           lambda total, g: total + F.when(g[name].eqNullSafe(F.col(name)), 0).otherwise(g["n"]))

    return rows.join(per.where("n > 1"), "text").select(
        "line_no", "split", "text", "category", (F.col("n") - 1).alias("n_same_text"),
        others("category").alias("n_other_label"), others("split").alias("n_other_split"))
