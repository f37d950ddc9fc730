"""Jobs on labels, words and runs: against SQL, plain Python, and rows made up for the tests."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from commentlens.operators import insights as I
from commentlens.operators import report as R
from commentlens.plans import corpus, features, feed_reports, insights, insights_sql, model_jobs, scoring
from commentlens.tables import read_table
from tests.compare import check_against_sql, rows_equal


@pytest.mark.parametrize("job,sql", [(insights.video_trend_changes, insights_sql.VIDEO_TREND_CHANGES_SQL),
                                     (insights.hard_test_comments, insights_sql.HARD_TEST_COMMENTS_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd_promised"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert check_against_sql(job(spark, data_dir), data_dir, sql)


def test_a_move_of_exactly_the_threshold_is_not_told(spark):
    rows = [("v", "2024-01-31", 2, 0, 1), ("v", "2024-03-31", 17, 0, 13), ("v", "2024-04-30", 0, 4, 0), ("w", "2024-01-31", 0, 0, 9)]
    monthly = spark.createDataFrame(rows, "video_id string, month_end string, n_negative long, n_neutral long, n_positive long") \
        .withColumn("month_end", F.to_date("month_end"))
    assert [(r.month, r.previous_month) for r in I.trend_changes(monthly).collect()] == [("2024-04", "2024-03")]
    assert I.trend_changes(monthly, 9.99).count() == 2


def test_distinctive_words(spark):
    """Made-up comments; the plural counts under the singular that only an unscored comment has."""
    rows = [("v", "a", -1, "bad cats cats"), ("v", "b", 1, "good cats"), ("v", "c", 1, "good dogs"), ("v", "d", None, "cat bad"),
            ("v", "e", 0, None)]
    found = I.distinctive_words(spark.createDataFrame(rows, "video_id string, comment_id string, sentiment int, text string"), None)
    rows_equal([tuple(r)[1:] for r in found.collect()], [
        (-1, "bad", 1, 1, 4.0), (-1, "cat", 1, 2, 2.0), (1, "cat", 1, 2, 1.0), (1, "good", 2, 2, 2.0), (1, "dogs", 1, 1, 2.0)])


def test_scored_details_and_label_changes(spark, odd):
    """Details equal those worked out row by row from the same labels; other jobs count the same labels."""
    current = feed_reports.whole_current_feed(spark, odd)
    rows = model_jobs.stored_model(spark, odd).predict(current, "text", "ours").collect()
    videos = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.seq, r.comment_id)):
        videos[r.video_id].append(r)
    shares = lambda labels: [100 * labels.count(v) / len(labels) for v in (-1, 0, 1)]
    found = insights.scored_report_details(spark, odd).collect()
    assert len(found) == len(videos)
    months = {(r.comment_id): r.month for r in current.select("comment_id", F.date_format(F.col("published_at").try_cast(
        "timestamp"), "yyyy-MM").alias("month")).collect()}
    for r in found:
        own = videos[r.video_id]
        assert (r.n_comments, [tuple(c) for c in r.comments]) == (len(own), [(c.text, c.ours) for c in own[:25]])
        assert [r.pct_negative, r.pct_neutral, r.pct_positive] == pytest.approx(shares([c.ours for c in own]))
        by_month = defaultdict(list)
        for c in own:
            by_month[months[c.comment_id]].append(c.ours)
        by_month.pop(None, None)
        assert [t.month for t in r.trend] == sorted(by_month)
        for t in r.trend:
            assert [t.pct_negative, t.pct_neutral, t.pct_positive] == pytest.approx(shares(by_month[t.month]))
    report = {r.video_id: r for r in scoring.score_and_report(spark, odd).collect()}
    for r in found:
        assert report[r.video_id].n_positive == pytest.approx(r.pct_positive * r.n_comments / 100)
    changed = {r.video_id: (r.n_compared, r.n_changed) for r in insights.compare_served_labels(spark, odd).collect()}
    want = {v: (len(s), sum(c.sentiment != c.ours for c in s)) for v, own in videos.items()
            if (s := [c for c in own if c.sentiment is not None])}
    assert changed == want


def test_repeated_corpus_texts(spark, odd):
    rows = corpus.preprocess_corpus_splits(spark, odd).collect()
    texts = Counter(r.text or "" for r in rows)
    found = {r.line_no: r for r in insights.audit_corpus_repeats(spark, odd).collect()}
    assert set(found) == {r.line_no for r in rows if texts[r.text or ""] > 1}
    for r in rows:
        if r.line_no in found:
            others = [o for o in rows if (o.text or "") == (r.text or "") and o.line_no != r.line_no]
            told = found[r.line_no]
            assert (told.n_same_text, told.n_other_label, told.n_other_split) == (
                len(others), sum(o.category != r.category for o in others), sum(o.split != r.split for o in others))


def test_vocabulary_coverage(spark, odd):
    known = {r.term for r in features.fit_vocabulary(spark, odd).collect()}
    found = insights.vocabulary_coverage(spark, odd).collect()
    assert found and all(0 <= r.n_known_words <= r.n_words and r.n_blind <= r.n_comments for r in found)
    assert sum(r.n_known_words for r in found) > 0 and known
    dated = feed_reports.whole_current_feed(spark, odd).where(F.col("published_at").try_cast("timestamp").isNotNull())
    assert sum(r.n_comments for r in found) == dated.count()


def test_tuning_chooses_the_best_setting(spark, sf001):
    settings = model_jobs.TUNED[::2]
    found = model_jobs.tune_sentiment_model(spark, sf001, settings).collect()
    best = max(found, key=lambda r: (r.macro_f1, r.accuracy))
    assert [r.chosen for r in found].count(True) == 1 and best.chosen and best.macro_f1 >= 0.6
    assert model_jobs.chosen_params(spark, sf001) == settings[found.index(best)]


def test_tied_versions_of_a_comment(spark, odd):
    """Of rows tied on ingestion the largest stays whole, comparing columns in their order, nulls lowest."""
    order = ["video_id", "seq", "text", "published_at", "updated_at", "author_id", "sentiment"]
    best = {}
    for r in read_table(spark, odd, "comment_feed").collect():
        rank = (r.ingested_at, [(r[c] is not None, r[c]) for c in order])
        if r.comment_id not in best or rank > best[r.comment_id][0]:
            best[r.comment_id] = rank, r
    found = {r.comment_id: r for r in feed_reports.current_comments(spark, odd).collect()}
    assert {k: [r[c] for c in order] for k, (_, r) in best.items()} == {k: [r[c] for c in order] for k, r in found.items()}


def test_report_history_equals_reports_of_each_month(spark, odd):
    """Each month's rows are the report over what had been ingested by then."""
    found = defaultdict(list)
    for r in feed_reports.backfill_report_history(spark, odd).collect():
        found[r.month].append((r.video_id, *tuple(r)[2:]))
    feed = read_table(spark, odd, "comment_feed")
    assert len(found) > 12
    for month in sorted(found)[::9] + [max(found)]:
        past = feed.where(F.date_format("ingested_at", "yyyy-MM") <= month)
        want = {r.video_id: tuple(r) for r in R.video_report(R.with_words(R.current_comments(past, feed_reports.FEED_COLUMNS))).collect()}
        gone = [(v, 0, 0, 0, None, 0, 0, 0, None) for (v,) in past.select("video_id").distinct().collect() if v not in want]
        rows_equal(found[month], [*want.values(), *gone])
