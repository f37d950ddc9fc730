"""Properties that must hold for any input."""

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commentlens.functions.rounding import cents
from commentlens.operators import features as FX
from commentlens.operators import report as R


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10_000, 10_000), st.integers(1, 5_000)), min_size=1, max_size=200))
def test_cents_is_exact_half_up(spark, pairs):
    values = [a / b for a, b in pairs]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(cents("x")).collect()]
    want = [int((abs(Decimal(v)) * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP)) * (-1 if v < 0 else 1)
            for v in values]
    assert got == want


def _comments(spark):
    # Made-up comments for the test, with nulls, empty authors and repeats.
    rows = [(f"v{i % 4}", f"c{i}", None if i % 7 == 0 else (i % 3) - 1, "" if i % 5 == 0 else f"a{i % 6}",
             None if i % 11 == 0 else " ".join(["w"] * (i % 9))) for i in range(200)]
    df = spark.createDataFrame(rows, "video_id string, comment_id string, sentiment int, author_id string, text string")
    return R.with_words(df)


def test_grouped_report_equals_each_group_alone(spark):
    df = _comments(spark)
    grouped = {r.video_id: tuple(r)[1:] for r in R.video_report(df).collect()}
    for video in grouped:
        alone = R.video_report(df.where(F.col("video_id") == video)).first()
        assert tuple(alone)[1:] == grouped[video]


def test_shares_sum_to_100(spark):
    shares = R.sentiment_shares(R.sentiment_counts(_comments(spark)))
    for r in shares.groupBy("video_id").agg(F.sum("pct").alias("t")).collect():
        assert math.isclose(r.t, 100.0)


def test_tfidf_rows_have_unit_norm(spark):
    # Made-up texts for the test, one with no term at all.
    texts = [(i, " ".join(f"t{(i * j) % 13}" for j in range(1, 1 + i % 6)) or "!") for i in range(60)]
    docs = spark.createDataFrame(texts, "line_no bigint, text string")
    vocab = FX.fit_idf(FX.fit_vocabulary(FX.extract_terms(docs), 8), docs.count())
    norms = FX.transform_tfidf(docs, vocab).groupBy("line_no").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert all(math.isclose(r.s, 1.0) for r in norms.collect())
