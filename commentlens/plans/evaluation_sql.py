"""Reference SQL (DuckDB dialect) for the evaluation jobs."""

_BASE = """labels AS (
  SELECT DISTINCT run_id, actual AS label FROM test_predictions
  UNION SELECT DISTINCT run_id, predicted FROM test_predictions
), cells AS (
  SELECT a.run_id, a.label AS actual, p.label AS predicted,
         (SELECT count(*) FROM test_predictions t
          WHERE t.run_id = a.run_id AND t.actual = a.label AND t.predicted = p.label) AS n
  FROM labels a JOIN labels p ON a.run_id = p.run_id
), per AS (
  SELECT l.run_id, l.label,
         (SELECT count(*) FROM test_predictions t WHERE t.run_id = l.run_id AND t.actual = l.label
            AND t.predicted = l.label) AS tp,
         (SELECT count(*) FROM test_predictions t WHERE t.run_id = l.run_id AND t.predicted = l.label) AS pred,
         (SELECT count(*) FROM test_predictions t WHERE t.run_id = l.run_id AND t.actual = l.label) AS act
  FROM labels l
), report AS (
  SELECT run_id, label,
         CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
         CASE WHEN act = 0 THEN 0.0 ELSE tp / act END AS recall, act AS support
  FROM per
), report2 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM report
), totals AS (
  SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE actual = predicted) AS correct
  FROM test_predictions GROUP BY run_id
), averages AS (
  SELECT r.run_id, t.correct / t.rows AS accuracy,
         avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
         sum(precision * support) / t.rows AS weighted_precision,
         sum(recall * support) / t.rows AS weighted_recall,
         sum(f1 * support) / t.rows AS weighted_f1, t.rows AS support
  FROM report2 r JOIN totals t ON r.run_id = t.run_id
  GROUP BY r.run_id, t.rows, t.correct
)"""

CONFUSION_MATRIX_SQL = f"""WITH {_BASE}
SELECT run_id, actual, predicted, n FROM cells"""

CLASS_REPORT_SQL = f"""WITH {_BASE}
SELECT run_id, label, precision, recall, f1, support FROM report2"""

REPORT_AVERAGES_SQL = f"""WITH {_BASE}
SELECT run_id, accuracy, macro_precision, macro_recall, macro_f1, weighted_precision,
       weighted_recall, weighted_f1, support FROM averages"""

METRIC_ROWS_SQL = f"""WITH {_BASE}
SELECT run_id, 'test_' || label || '_precision' AS metric, precision AS value FROM report2
UNION ALL SELECT run_id, 'test_' || label || '_recall', recall FROM report2
UNION ALL SELECT run_id, 'test_' || label || '_f1-score', f1 FROM report2
UNION ALL SELECT run_id, 'test_macro avg_precision', macro_precision FROM averages
UNION ALL SELECT run_id, 'test_macro avg_recall', macro_recall FROM averages
UNION ALL SELECT run_id, 'test_macro avg_f1-score', macro_f1 FROM averages
UNION ALL SELECT run_id, 'test_weighted avg_precision', weighted_precision FROM averages
UNION ALL SELECT run_id, 'test_weighted avg_recall', weighted_recall FROM averages
UNION ALL SELECT run_id, 'test_weighted avg_f1-score', weighted_f1 FROM averages"""
