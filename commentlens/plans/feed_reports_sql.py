"""Reference SQL (DuckDB dialect) for the feed report jobs.

Each constant states what one job returns, over views named after the
input tables.  Tests run them in DuckDB and compare with the Spark jobs.
"""

from commentlens.functions.text import JS_WS


def _cents(x: str) -> str:
    """Two-decimal rounding of the exact binary value, in hundredths."""
    a = f"abs(({x})::DOUBLE)"
    frac = f"floor(({a} - floor({a})) * 1152921504606846976.0)::HUGEINT"
    mag = f"(floor({a})::HUGEINT * 100 + ({frac} * 100 + 576460752303423488) // 1152921504606846976)"
    return f"(CASE WHEN ({x}) < 0 THEN -{mag} ELSE {mag} END)"


def _fixed2(x: str) -> str:
    return f"({_cents(x)}::DOUBLE / 100.0)"


def _score(x: str) -> str:
    return f"(({_cents(x)} + 100) * 5 / 100.0)::DOUBLE"


_TAG = ("md5(concat_ws(chr(1), " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), chr(2))"
    for c in ("video_id", "seq", "text", "published_at", "updated_at", "author_id", "sentiment")) + "))")

_CURRENT = f"""current AS (
  SELECT * FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC, {_TAG} DESC) = 1
)"""

_WORDS = f"coalesce(len(regexp_extract_all(text, '[^{JS_WS}]+')), 0)"
_AUTHOR = "coalesce(nullif(author_id, ''), 'Unknown')"
_TS = "try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ')"

CURRENT_COMMENTS_SQL = f"""WITH {_CURRENT}
SELECT comment_id, video_id, seq, text, published_at, updated_at, author_id, sentiment,
       timezone('UTC', ingested_at) AS ingested_at FROM current"""

WORD_COUNT_SQL = f"""SELECT comment_id, timezone('UTC', ingested_at) AS ingested_at, {_WORDS}::INTEGER AS words
FROM comment_feed"""

VIDEO_REPORT_SQL = f"""WITH {_CURRENT}, agg AS (
  SELECT video_id, count(*) AS n_comments, count(DISTINCT {_AUTHOR}) AS n_commenters,
         sum({_WORDS})::BIGINT AS total_words,
         count(*) FILTER (WHERE sentiment = -1) AS n_negative,
         count(*) FILTER (WHERE sentiment = 0) AS n_neutral,
         count(*) FILTER (WHERE sentiment = 1) AS n_positive,
         count(sentiment) AS scored, sum(sentiment) AS label_sum
  FROM current GROUP BY video_id
)
SELECT video_id, n_comments, n_commenters, total_words,
       {_fixed2('total_words / n_comments')} AS avg_words,
       n_negative, n_neutral, n_positive,
       CASE WHEN scored > 0 THEN {_score('label_sum / scored')} END AS score
FROM agg"""

SENTIMENT_COUNTS_SQL = f"""WITH {_CURRENT}, labels(sentiment) AS (VALUES (-1), (0), (1))
SELECT v.video_id, l.sentiment,
       (SELECT count(*) FROM current c WHERE c.video_id = v.video_id AND c.sentiment = l.sentiment) AS n
FROM (SELECT DISTINCT video_id FROM current) v CROSS JOIN labels l"""

SENTIMENT_SHARES_SQL = f"""WITH {_CURRENT}, agg AS (
  SELECT video_id,
         count(*) FILTER (WHERE sentiment = -1) AS n_neg,
         count(*) FILTER (WHERE sentiment = 0) AS n_neu,
         count(*) FILTER (WHERE sentiment = 1) AS n_pos
  FROM current GROUP BY video_id
), t AS (SELECT *, n_neg + n_neu + n_pos AS total FROM agg)
SELECT video_id, 'Positive' AS label, n_pos AS n, CASE WHEN total > 0 THEN n_pos * 100.0 / total END AS pct FROM t
UNION ALL
SELECT video_id, 'Neutral', n_neu, CASE WHEN total > 0 THEN n_neu * 100.0 / total END FROM t
UNION ALL
SELECT video_id, 'Negative', n_neg, CASE WHEN total > 0 THEN n_neg * 100.0 / total END FROM t"""

COMMENT_SUMMARY_SQL = f"""WITH {_CURRENT}, agg AS (
  SELECT video_id, count(*) AS n_comments, count(DISTINCT {_AUTHOR}) AS n_commenters,
         sum({_WORDS})::BIGINT AS total_words
  FROM current GROUP BY video_id
)
SELECT video_id, n_comments, n_commenters, total_words,
       {_fixed2('total_words / n_comments')} AS avg_words
FROM agg"""

SENTIMENT_SCORE_SQL = f"""WITH {_CURRENT}, agg AS (
  SELECT video_id, count(sentiment) AS scored, sum(sentiment) AS label_sum
  FROM current GROUP BY video_id
)
SELECT video_id, scored,
       CASE WHEN scored > 0 THEN {_fixed2('label_sum / scored')} END AS mean_label,
       CASE WHEN scored > 0 THEN {_score('label_sum / scored')} END AS score
FROM agg"""

_MONTHLY = f"""{_CURRENT}, typed AS (
  SELECT video_id, {_TS} AS ts, sentiment FROM current
), monthly AS (
  SELECT video_id, last_day(ts::DATE) AS month_end,
         count(*) FILTER (WHERE sentiment = -1) AS n_negative,
         count(*) FILTER (WHERE sentiment = 0) AS n_neutral,
         count(*) FILTER (WHERE sentiment = 1) AS n_positive
  FROM typed WHERE ts IS NOT NULL AND sentiment IS NOT NULL
  GROUP BY video_id, last_day(ts::DATE)
)"""

MONTHLY_COUNTS_SQL = f"""WITH {_MONTHLY}
SELECT video_id, month_end, n_negative, n_neutral, n_positive FROM monthly"""

MONTHLY_SHARES_SQL = f"""WITH {_MONTHLY}
SELECT video_id, strftime(month_end, '%Y-%m') AS month,
       n_negative * 100.0 / (n_negative + n_neutral + n_positive) AS pct_negative,
       n_neutral * 100.0 / (n_negative + n_neutral + n_positive) AS pct_neutral,
       n_positive * 100.0 / (n_negative + n_neutral + n_positive) AS pct_positive
FROM monthly"""

MONTHLY_TREND_REPORT_SQL = f"""WITH {_MONTHLY}
SELECT video_id, strftime(month_end, '%Y-%m') AS month, n_negative, n_neutral, n_positive,
       n_negative * 100.0 / (n_negative + n_neutral + n_positive) AS pct_negative,
       n_neutral * 100.0 / (n_negative + n_neutral + n_positive) AS pct_neutral,
       n_positive * 100.0 / (n_negative + n_neutral + n_positive) AS pct_positive
FROM monthly"""

CAP_COMMENTS_SQL = f"""WITH {_CURRENT}, ranked AS (
  SELECT video_id, comment_id, seq,
         row_number() OVER (PARTITION BY video_id ORDER BY seq, comment_id) AS position
  FROM current
)
SELECT video_id, comment_id, seq, position::INTEGER AS position FROM ranked WHERE position <= 500"""

FIRST_COMMENTS_SQL = f"""WITH {_CURRENT}, ranked AS (
  SELECT video_id, comment_id, text, sentiment,
         row_number() OVER (PARTITION BY video_id ORDER BY seq, comment_id) AS position
  FROM current
)
SELECT video_id, position::INTEGER AS position, comment_id, text, sentiment
FROM ranked WHERE position <= 25"""

COERCE_FEED_ROWS_SQL = f"""SELECT comment_id, video_id, seq, {_TS} AS ts, sentiment,
       CASE sentiment WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral' WHEN 1 THEN 'Positive' END AS label
FROM comment_feed WHERE {_TS} IS NOT NULL"""

_VIDEO_ID = r"nullif(regexp_extract(url, '^https://(?:www\.)?youtube\.com/watch\?v=([A-Za-z0-9_-]{11})', 1), '')"

EXTRACT_VIDEO_ID_SQL = f"""SELECT visit_id, {_VIDEO_ID} AS video_id FROM watch_urls"""

VISIT_REPORTS_SQL = f"""WITH {_CURRENT}, capped AS (
  SELECT * FROM current
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY seq, comment_id) <= 500
), agg AS (
  SELECT video_id, count(*) AS n_comments, count(DISTINCT {_AUTHOR}) AS n_commenters,
         sum({_WORDS})::BIGINT AS total_words,
         count(*) FILTER (WHERE sentiment = -1) AS n_negative,
         count(*) FILTER (WHERE sentiment = 0) AS n_neutral,
         count(*) FILTER (WHERE sentiment = 1) AS n_positive,
         count(sentiment) AS scored, sum(sentiment) AS label_sum
  FROM capped GROUP BY video_id
), visits AS (
  SELECT visit_id, {_VIDEO_ID} AS video_id FROM watch_urls
)
SELECT v.visit_id, v.video_id, coalesce(a.n_comments, 0) AS n_comments,
       coalesce(a.n_commenters, 0) AS n_commenters, coalesce(a.total_words, 0) AS total_words,
       {_fixed2('a.total_words / a.n_comments')} AS avg_words,
       coalesce(a.n_negative, 0) AS n_negative, coalesce(a.n_neutral, 0) AS n_neutral,
       coalesce(a.n_positive, 0) AS n_positive,
       CASE WHEN a.scored > 0 THEN {_score('a.label_sum / a.scored')} END AS score
FROM visits v LEFT JOIN agg a ON v.video_id = a.video_id
WHERE v.video_id IS NOT NULL"""
