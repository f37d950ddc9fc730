"""Reference SQL (DuckDB dialect) for the word-cloud jobs."""

from commentlens.functions.stopwords import ENGLISH_STOP_WORDS
from commentlens.plans.corpus_sql import _STOP, _lemmatized, _quoted
from commentlens.plans.feed_reports_sql import _CURRENT

_FEED_STOPPED = (f"WITH {_CURRENT} SELECT comment_id AS line_no, "
                 f"{_STOP.replace('clean_comment', 'coalesce(text, chr(32))')} AS text FROM current")

_FREQ = f"""norm AS ({_lemmatized(_FEED_STOPPED)}),
cur AS (WITH {_CURRENT} SELECT comment_id, video_id FROM current),
words AS (
  SELECT c.video_id, unnest(regexp_extract_all(n.text, '[A-Za-z0-9_]+')) AS word
  FROM norm n JOIN cur c ON n.line_no = c.comment_id
), kept AS (
  SELECT * FROM words
  WHERE word NOT IN ({_quoted(sorted(set(ENGLISH_STOP_WORDS)))}) AND NOT regexp_matches(word, '^[0-9]+$')
), freq AS (SELECT video_id, word, count(*) AS n FROM kept GROUP BY video_id, word),
folded AS (
  SELECT f.video_id,
         CASE WHEN f.word LIKE '%s' AND f.word NOT LIKE '%ss' AND s.word IS NOT NULL
              THEN s.word ELSE f.word END AS word, f.n
  FROM freq f LEFT JOIN freq s
    ON f.video_id = s.video_id AND f.word LIKE '%s' AND s.word = left(f.word, length(f.word) - 1)
), counts AS (SELECT video_id, word, sum(n)::BIGINT AS n FROM folded GROUP BY video_id, word)"""

WORD_FREQUENCIES_SQL = f"""WITH {_FREQ}
SELECT video_id, word, n FROM counts"""

TOP_WORDS_SQL = f"""WITH {_FREQ}, ranked AS (
  SELECT video_id, word, n, row_number() OVER (PARTITION BY video_id ORDER BY n DESC, word) AS rank,
         n / max(n) OVER (PARTITION BY video_id) AS weight
  FROM counts
)
SELECT video_id, word, n, rank::INTEGER AS rank, weight FROM ranked WHERE rank <= 200"""
