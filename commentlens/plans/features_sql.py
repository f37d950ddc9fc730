"""Reference SQL (DuckDB dialect) for the feature jobs."""

from commentlens.plans.corpus_sql import NORMALIZE_TEXT_SQL

_TERMS = f"""norm AS ({NORMALIZE_TEXT_SQL}),
toks AS (
  SELECT line_no, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9_]{{2,}}') AS t FROM norm
), grams AS (
  SELECT line_no, t
         || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])
         || list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2]) AS g
  FROM toks
), terms AS (
  SELECT line_no, term, count(*) AS tf FROM (SELECT line_no, unnest(g) AS term FROM grams)
  GROUP BY line_no, term
), stats AS (
  SELECT term, sum(tf)::BIGINT AS total, count(*) AS df FROM terms GROUP BY term
), top AS (
  SELECT * FROM stats ORDER BY total DESC, term LIMIT 10000
), vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS idx, total, df FROM top
), idf AS (
  SELECT term, idx, ln((1 + (SELECT count(*) FROM labeled_comments)) / (1 + df)) + 1 AS idf FROM vocab
)"""

EXTRACT_TERMS_SQL = f"""WITH {_TERMS}
SELECT line_no, term, tf FROM terms"""

FIT_VOCABULARY_SQL = f"""WITH {_TERMS}
SELECT term, idx, total, df FROM vocab"""

FIT_IDF_SQL = f"""WITH {_TERMS}
SELECT term, idx, idf FROM idf"""

TRANSFORM_TFIDF_SQL = f"""WITH {_TERMS}, raw AS (
  SELECT t.line_no, t.term, i.idx, t.tf * i.idf AS w FROM terms t JOIN idf i ON t.term = i.term
)
SELECT line_no, term, idx, w / sqrt(sum(w * w) OVER (PARTITION BY line_no)) AS weight FROM raw"""

CLASS_WEIGHTS_SQL = """WITH c AS (
  SELECT category, count(*) AS rows FROM labeled_comments WHERE category IS NOT NULL GROUP BY category
)
SELECT category, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""
