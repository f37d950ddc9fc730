import pytest

from commentlens.plans import feed_reports as J
from commentlens.plans import feed_reports_sql as Q
from tests.compare import check_against_sql

CASES = [
    ("video_report", J.video_report, Q.VIDEO_REPORT_SQL),
    ("sentiment_counts", J.sentiment_counts, Q.SENTIMENT_COUNTS_SQL),
    ("sentiment_shares", J.sentiment_shares, Q.SENTIMENT_SHARES_SQL),
    ("comment_summary", J.comment_summary, Q.COMMENT_SUMMARY_SQL),
    ("sentiment_score", J.sentiment_score, Q.SENTIMENT_SCORE_SQL),
    ("monthly_counts", J.monthly_counts, Q.MONTHLY_COUNTS_SQL),
    ("monthly_shares", J.monthly_shares, Q.MONTHLY_SHARES_SQL),
    ("monthly_trend_report", J.monthly_trend_report, Q.MONTHLY_TREND_REPORT_SQL),
    ("cap_comments", J.cap_comments, Q.CAP_COMMENTS_SQL),
    ("first_comments", J.first_comments, Q.FIRST_COMMENTS_SQL),
    ("current_comments", J.current_comments, Q.CURRENT_COMMENTS_SQL),
    ("word_count", J.word_counts, Q.WORD_COUNT_SQL),
    ("coerce_feed_rows", J.coerce_feed_rows, Q.COERCE_FEED_ROWS_SQL),
    ("extract_video_id", J.extract_video_ids, Q.EXTRACT_VIDEO_ID_SQL),
    ("visit_reports", J.visit_reports, Q.VISIT_REPORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_promised"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)
