"""Hand-worked cases: small inputs whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commentlens.functions.urls import extract_video_id
from commentlens.operators import features as FX
from commentlens.operators import prepare as P
from commentlens.operators import report as R
from commentlens.plans.corpus import clean_corpus
from commentlens.sources.corpus import read_labeled_csv


def test_csv_ingestion(spark, tmp_path):
    path = tmp_path / "corpus.csv"
    # Made-up corpus lines for the test, with a quoted newline and doubled quotes.
    path.write_text('line_no,clean_comment,category\n1,good,1\n2,good,1\n3,good,-1\n4," good ",1\n'
                    '5,NA,0\n6,fine,\n7,"\t ",0\n8,"a ""q"" b\nline2",1\n', encoding="utf-8")
    rows = read_labeled_csv(spark, str(path))
    assert rows.count() == 8
    kept = {r.line_no: r.text for r in clean_corpus(rows).collect()}
    assert kept == {1: "good", 3: "good", 4: " good ", 8: 'a "q" b\nline2'}


def test_split_membership(spark):
    df = spark.range(1, 12).withColumnRenamed("id", "line_no")
    split = P.split_train_test(df, "line_no", 0.2, 42)
    assert sorted(r.line_no for r in split.where("split = 'test'").collect()) == [5, 6, 8]
    again = P.split_train_test(df.repartition(5), "line_no", 0.2, 42)
    assert sorted(r.line_no for r in again.where("split = 'test'").collect()) == [5, 6, 8]


def test_tfidf(spark):
    docs = spark.createDataFrame([(1, "good good movie"), (2, "bad movie"), (3, "a 5"), (4, "good plot")],
                                 "line_no bigint, text string")
    vocab = FX.fit_vocabulary(FX.extract_terms(docs), 3)
    idf = {r.term: r.idf for r in FX.fit_idf(vocab, 4).collect()}
    assert sorted(idf) == ["bad", "good", "movie"]
    assert idf["bad"] == pytest.approx(1.916291, abs=1e-6)
    assert idf["good"] == pytest.approx(1.510826, abs=1e-6)
    weights = {(r.line_no, r.term): r.weight for r in FX.transform_tfidf(docs, FX.fit_idf(vocab, 4)).collect()}
    assert weights[(1, "good")] == pytest.approx(0.894427, abs=1e-6)
    assert weights[(1, "movie")] == pytest.approx(0.447214, abs=1e-6)
    assert weights[(2, "bad")] == pytest.approx(0.785288, abs=1e-6)
    assert weights[(2, "movie")] == pytest.approx(0.619130, abs=1e-6)
    assert weights[(4, "good")] == pytest.approx(1.0)
    assert not any(k[0] == 3 for k in weights)


def test_class_weights(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 1, -1, -1, 0, None]], "category int")
    got = {r.category: r.weight for r in FX.class_weights(df).collect()}
    assert got == pytest.approx({1: 2 / 3, -1: 1.0, 0: 2.0})


def test_one_video_report(spark):
    utc = dt.timezone.utc
    rows = [(0, "great video", dt.datetime(2024, 1, 5, 10, tzinfo=utc), "a", 1),
            (1, "not  good at all", dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=utc), "b", -1),
            (2, "ok", dt.datetime(2024, 1, 20, 8, tzinfo=utc), "Unknown", 0),
            (3, "love it", dt.datetime(2024, 3, 1, tzinfo=utc), "a", 1),
            (4, " ", dt.datetime(2024, 3, 9, 12, tzinfo=utc), "Unknown", 0),
            (5, "best one yet", dt.datetime(2024, 3, 15, 12, tzinfo=utc), "c", 1)]
    df = spark.createDataFrame(rows, "seq long, text string, ts timestamp, author_id string, sentiment int") \
        .withColumn("video_id", F.lit("v"))
    rep = R.video_report(R.with_words(df)).first()
    assert (rep.n_comments, rep.n_commenters, rep.total_words, rep.avg_words, rep.score) == (6, 4, 12, 2.0, 6.65)
    months = {r.month_end: (r.n_negative, r.n_neutral, r.n_positive) for r in R.monthly_counts(df).collect()}
    assert months == {dt.date(2024, 1, 31): (1, 1, 1), dt.date(2024, 3, 31): (0, 1, 2)}
    shares = {r.label: r.pct for r in R.sentiment_shares(R.sentiment_counts(df)).collect()}
    assert shares == pytest.approx({"Positive": 50.0, "Neutral": 100 / 3, "Negative": 100 / 6})


def test_rounding_cases(spark):
    from commentlens.functions.rounding import to_fixed2
    df = spark.createDataFrame([(201 / 200,), (-1 / 8,), (1 / 3,)], "x double")
    assert [r[0] for r in df.select(to_fixed2("x")).collect()] == [1.0, -0.13, 0.33]


def test_watch_urls(spark):
    cases = {"https://www.youtube.com/watch?v=abcDEF12_-3": "abcDEF12_-3",
             "https://youtube.com/watch?v=abcDEF12_-3XYZ&t=5": "abcDEF12_-3",
             "http://www.youtube.com/watch?v=abcDEF12_-3": None,
             "https://m.youtube.com/watch?v=abcDEF12_-3": None,
             "https://youtu.be/abcDEF12_-3": None,
             "https://www.youtube.com/watch?t=5&v=abcDEF12_-3": None,
             "https://www.youtube.com/watch?v=short": None}
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: r.video_id for r in df.select("url", extract_video_id("url").alias("video_id")).collect()}
    assert got == cases


def test_idempotent_cleaning(spark):
    from commentlens.functions.text import clean_text
    df = spark.createDataFrame([("Café  naïve 😀 10/10!",), ("well-known\n\tdogs",)], "t string")
    once = df.select(clean_text("t").alias("t"))
    assert once.collect() == once.select(clean_text("t").alias("t")).collect()


def test_months_ignore_session_time_zone(spark):
    utc = dt.timezone.utc
    df = spark.createDataFrame([("v", dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=utc), 1),
                                ("v", dt.datetime(2024, 2, 1, 0, 0, 1, tzinfo=utc), -1)],
                               "video_id string, ts timestamp, sentiment int")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = sorted((r.month_end, r.n_positive, r.n_negative) for r in R.monthly_counts(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(dt.date(2024, 1, 31), 1, 0), (dt.date(2024, 2, 29), 0, 1)]


def test_split_rejects_repeated_ids(spark):
    df = spark.range(0, 300).select(F.lit(7).cast("bigint").alias("line_no"))
    with pytest.raises(ValueError):
        P._kth_smallest(df.select(P.split_hash("line_no", 42).alias("h"), F.col("line_no").alias("id")),
                        60, 300, collect_limit=100)
