"""Per-video report figures over comment tables.

Every operator takes ``by``, the grouping columns (by default the video),
so one job reports on every video at once.  Aggregations are single
``groupBy`` passes whose partial aggregation runs before the shuffle, which
keeps a video holding a large share of all comments from landing whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.rounding import score_from_mean, to_fixed2
from commentlens.functions.text import word_count
from commentlens.functions.times import parse_instant, sentiment_label, utc_date

LABELS = (-1, 0, 1)
DEFAULT_BY = ("video_id",)
UNKNOWN_AUTHOR = "Unknown"


def _by(by) -> list[str]:
    return list(DEFAULT_BY if by is None else by)


def latest_rows(df: DataFrame, key: str = "comment_id", order: str = "ingested_at",
                columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` value.

    Rows tied on ``order`` are meant to be identical; if they are not, the
    largest projected values win, so reruns agree.  Pass only the columns a
    report needs: the scan then prunes the rest and the dedup shuffle moves
    only those.  The aggregation combines map-side before the shuffle.
    """
    cols = [c for c in (columns or df.columns) if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("__r")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"__r.{c}").alias(c) for c in cols], F.col(f"__r.{order}").alias(order))


def current_comments(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Re-deliveries and edits merged: per comment_id the latest-ingested row."""
    return latest_rows(feed, "comment_id", "ingested_at", columns)


def with_words(df: DataFrame, text_col: str = "text", out: str = "words") -> DataFrame:
    """Add the report's word count of the raw text (0 for null)."""
    return df.withColumn(out, word_count(text_col))


def author_key(author) -> Column:
    """Null and empty authors count as the one 'Unknown' commenter."""
    a = F.col(author) if isinstance(author, str) else author
    return F.coalesce(F.nullif(a, F.lit("")), F.lit(UNKNOWN_AUTHOR))


def report_aggregates(words_col: str = "words", sentiment_col: str = "sentiment",
                      author_col: str = "author_id") -> list[Column]:
    s = F.col(sentiment_col)
    return [
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct(author_key(author_col)).alias("n_commenters"),
        F.sum(F.col(words_col).cast("bigint")).alias("total_words"),
        F.count_if(s == -1).alias("n_negative"),
        F.count_if(s == 0).alias("n_neutral"),
        F.count_if(s == 1).alias("n_positive"),
        F.count(s).alias("scored"),
        F.sum(s.cast("bigint")).alias("label_sum"),
    ]


#: Figures of a report that add up over comments.
COUNTS = ["n_comments", "total_words", "n_negative", "n_neutral", "n_positive", "scored", "label_sum"]


def signed_counts() -> list[Column]:
    """COUNTS over comments that come (``sign`` 1) and go (-1)."""
    s = F.col("sentiment")
    counted = [F.lit(1), word_count("text"), *((s == v).cast("int") for v in LABELS), s.isNotNull().cast("int"), s]
    return [F.coalesce(F.sum(F.col("sign") * c), F.lit(0)).cast("bigint").alias(n) for n, c in zip(COUNTS, counted, strict=True)]


def report_history(feed: DataFrame) -> DataFrame:
    """The report of every video as it stood at the end of each month, by when rows were ingested.

    A comment's last version of a month comes in that month and its previous
    one goes; adding these changes up month by month gives every state without
    working any of them out anew.  Each video has a row from the month that
    first names it to the last month of the feed.
    """
    rows = feed.withColumn("month", F.trunc(utc_date("ingested_at"), "month"))
    version = F.struct("ingested_at", "video_id", "seq", "text", "published_at", "updated_at", "author_id", "sentiment")
    newest = rows.groupBy("comment_id", "month").agg(F.max(version).alias("version"))
    before = F.lag("version").over(Window.partitionBy("comment_id").orderBy("month"))
    moves = newest.withColumn("before", before).select("month", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("version").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v"))))
        .alias("move")).where("move.v is not null").select("month", "move.sign", "move.v.*")

    # An author counts while comments of theirs are there.
    authors = moves.groupBy("video_id", author_key("author_id").alias("author"), "month").agg(*signed_counts())
    so_far = F.sum("n_comments").over(Window.partitionBy("video_id", "author").orderBy("month"))
    authors = authors.withColumn("there", so_far)
    came = (F.col("there") > 0).cast("int") - (F.col("there") > F.col("n_comments")).cast("int")
    changes = authors.withColumn("n_commenters", came).groupBy("video_id", "month").agg(
        *(F.sum(c).alias(c) for c in (*COUNTS, "n_commenters")))

    last = rows.agg(F.max("month")).first()[0]
    months = rows.groupBy("video_id").agg(F.min("month").alias("first")).select(
        "video_id", F.explode(F.sequence("first", F.lit(last), F.expr("interval 1 month"))).alias("month"))
    to_now = Window.partitionBy("video_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    states = months.join(changes, ["video_id", "month"], "left").select(
        "video_id", F.date_format("month", "yyyy-MM").alias("month"),
        *(F.coalesce(F.sum(c).over(to_now), F.lit(0)).cast("bigint").alias(c) for c in (*COUNTS, "n_commenters")))
    return finish_report(states, ["video_id", "month"])


def finish_report(agg: DataFrame, by) -> DataFrame:
    """Turn :func:`report_aggregates` columns into the report's figures."""
    return agg.select(
        *_by(by), "n_comments", "n_commenters", "total_words",
        to_fixed2(F.try_divide(F.col("total_words").cast("double"), F.col("n_comments"))).alias("avg_words"),
        "n_negative", "n_neutral", "n_positive",
        score_from_mean(F.try_divide(F.col("label_sum").cast("double"), F.col("scored"))).alias("score"))


def video_report(comments: DataFrame, by=None, words_col: str = "words",
                 sentiment_col: str = "sentiment", author_col: str = "author_id") -> DataFrame:
    """Comments, commenters, words, mean words, label counts and 0-10 score.

    ``comments`` holds one row per comment with a word count column (see
    :func:`with_words`).  The score maps the mean non-null label, first
    rounded to two decimals, to (m + 1) * 5.
    """
    agg = comments.groupBy(*_by(by)).agg(*report_aggregates(words_col, sentiment_col, author_col))
    return finish_report(agg, by)


def sentiment_counts(comments: DataFrame, by=None, sentiment_col: str = "sentiment") -> DataFrame:
    """Count of each label -1, 0, 1 per group, zeros included (three rows each)."""
    by = _by(by)
    s = F.col(sentiment_col)
    wide = comments.groupBy(*by).agg(*[F.count_if(s == v).alias(f"n{i}") for i, v in enumerate(LABELS)])
    pairs = F.array(*[F.struct(F.lit(v).alias("sentiment"), F.col(f"n{i}").alias("n"))
                      for i, v in enumerate(LABELS)])
    return wide.select(*by, F.inline(pairs))


def sentiment_shares(counts: DataFrame, by=None) -> DataFrame:
    """Percentage of each label in its group; null when the group's total is 0.

    Takes rows of ``(by..., sentiment, n)``; labels other than -1, 0, 1 are
    ignored and a missing label counts as 0.
    """
    by = _by(by)
    kept = counts.where(F.col("sentiment").isin(*LABELS))
    wide = kept.groupBy(*by).agg(*[F.sum(F.when(F.col("sentiment") == v, F.col("n")).otherwise(0))
                                   .alias(f"n{i}") for i, v in enumerate(LABELS)])
    total = F.col("n0") + F.col("n1") + F.col("n2")
    rows = F.array(*[F.struct(sentiment_label(F.lit(v)).alias("label"), F.col(f"n{i}").alias("n"),
                              F.try_divide(F.col(f"n{i}") * F.lit(100.0), total).alias("pct"))
                     for i, v in reversed(list(enumerate(LABELS)))])
    return wide.select(*by, F.inline(rows))


def comment_summary(comments: DataFrame, by=None, words_col: str = "words",
                    author_col: str = "author_id") -> DataFrame:
    """Comments, exact distinct commenters, words and mean words per comment."""
    by = _by(by)
    agg = comments.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct(author_key(author_col)).alias("n_commenters"),
        F.sum(F.col(words_col).cast("bigint")).alias("total_words"))
    return agg.withColumn("avg_words", to_fixed2(F.try_divide(
        F.col("total_words").cast("double"), F.col("n_comments"))))


def sentiment_score(comments: DataFrame, by=None, sentiment_col: str = "sentiment") -> DataFrame:
    """Mean label rounded to two decimals first, then mapped to a 0-10 score."""
    by = _by(by)
    s = F.col(sentiment_col)
    agg = comments.groupBy(*by).agg(F.count(s).alias("scored"), F.sum(s.cast("bigint")).alias("label_sum"))
    mean = F.try_divide(F.col("label_sum").cast("double"), F.col("scored"))
    return agg.select(*by, "scored", to_fixed2(mean).alias("mean_label"), score_from_mean(mean).alias("score"))


def monthly_counts(comments: DataFrame, by=None, ts_col: str = "ts",
                   sentiment_col: str = "sentiment") -> DataFrame:
    """Comments per calendar month (UTC) and label, zero-filled across labels.

    Rows without a timestamp or label are left out; months without comments
    give no row.  ``month_end`` is the last day of the month.
    """
    by = _by(by)
    s = F.col(sentiment_col)
    rows = comments.where(F.col(ts_col).isNotNull() & s.isNotNull())
    return (rows.groupBy(*by, F.last_day(utc_date(ts_col)).alias("month_end"))
            .agg(F.count_if(s == -1).alias("n_negative"),
                 F.count_if(s == 0).alias("n_neutral"),
                 F.count_if(s == 1).alias("n_positive")))


def monthly_shares(counts: DataFrame, by=None, keep_counts: bool = False) -> DataFrame:
    """Each label's percentage of its month; the three columns always present.

    With ``keep_counts`` the counts stay beside the shares: the trend table.
    """
    by = _by(by)
    total = F.col("n_negative") + F.col("n_neutral") + F.col("n_positive")
    kept = ["n_negative", "n_neutral", "n_positive"] if keep_counts else []
    return counts.select(
        *by, F.date_format("month_end", "yyyy-MM").alias("month"), *kept,
        *[F.try_divide(F.col(c) * F.lit(100.0), total).alias(p) for c, p in
          (("n_negative", "pct_negative"), ("n_neutral", "pct_neutral"), ("n_positive", "pct_positive"))])


def first_per_group(df: DataFrame, n: int, by=None, order_cols=("seq",),
                    tie_cols=("comment_id",), position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, 1-based.

    A ``row_number() <= n`` filter, which Spark plans as a per-partition
    group limit before the shuffle: each group moves at most ``n`` rows per
    input partition, however large it is.
    """
    by = _by(by)
    order = [F.col(c).asc_nulls_last() for c in (*order_cols, *tie_cols)]
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w))
            .where(F.col(position) <= n))


def cap_comments(comments: DataFrame, n: int = 500, by=None) -> DataFrame:
    """The first ``n`` comments of each video by ``seq``, as the report fetches them."""
    return first_per_group(comments, n, by)


def first_comments(comments: DataFrame, n: int = 25, by=None) -> DataFrame:
    """The report's comment list: the first ``n`` comments; nothing is ranked."""
    return first_per_group(comments, n, by)


def coerce_scored(df: DataFrame, ts_source: str = "published_at",
                  sentiment_col: str = "sentiment") -> DataFrame:
    """Add ``ts`` parsed from ISO-8601 text and the label name of the sentiment."""
    return (df.withColumn("ts", parse_instant(ts_source))
            .withColumn(sentiment_col, F.col(sentiment_col).cast("int"))
            .withColumn("label", sentiment_label(sentiment_col)))
