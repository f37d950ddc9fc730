"""What the jobs of ``insights`` return, as SQL in DuckDB's dialect."""

from commentlens.plans.feed_reports_sql import MONTHLY_COUNTS_SQL

VIDEO_TREND_CHANGES_SQL = f"""WITH monthly AS ({MONTHLY_COUNTS_SQL}), shares AS (
  SELECT video_id, month_end, n_positive::HUGEINT AS n, (n_negative + n_neutral + n_positive)::HUGEINT AS total FROM monthly
), pairs AS (
  SELECT *, lag(month_end) OVER w AS before, lag(n) OVER w AS n0, lag(total) OVER w AS total0 FROM shares
  WINDOW w AS (PARTITION BY video_id ORDER BY month_end)
)
SELECT video_id, strftime(month_end, '%Y-%m') AS month, strftime(before, '%Y-%m') AS previous_month,
       100.0 * n / total AS pct_positive, 100.0 * n0 / total0 AS previous_pct_positive,
       100.0 * n / total - 100.0 * n0 / total0 AS change
FROM pairs WHERE before IS NOT NULL AND abs(n * total0 - n0 * total) * 100 > 10 * total * total0"""

HARD_TEST_COMMENTS_SQL = """SELECT p.line_no, any_value(c.clean_comment) AS text, count(*) AS n_predictions,
       count(*) FILTER (WHERE predicted <> actual) AS n_wrong, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT run_id) FILTER (WHERE predicted <> actual) AS n_runs_wrong
FROM test_predictions p LEFT JOIN labeled_comments c ON p.line_no = c.line_no
GROUP BY p.line_no HAVING count(*) FILTER (WHERE predicted <> actual) > 0"""
