"""Reference SQL (DuckDB dialect) for the corpus and text jobs."""

from commentlens.functions.stopwords import KEEP_WORDS, stop_words_for_text
from commentlens.functions.text import PY_WS
from commentlens.operators.lemmas import NOUN_RULES
from commentlens.operators.prepare import MISSING_MARKERS


def _quoted(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


_MARKED = f"CASE WHEN clean_comment IN ({_quoted(MISSING_MARKERS)}) THEN NULL ELSE clean_comment END"
_BLANK = f"NOT regexp_matches(text, '[^{PY_WS}]')"
_CLEAN = (f"trim(regexp_replace(regexp_replace(lower(clean_comment), '[^a-z0-9{PY_WS}!?.,]', '', 'g'), "
          f"'[{PY_WS}]+', ' ', 'g'))")
_STOP = (f"array_to_string(list_filter(string_split(({_CLEAN}), ' '), "
         f"lambda x: x NOT IN ({_quoted(stop_words_for_text(None, KEEP_WORDS))})), ' ')")

DROP_INCOMPLETE_ROWS_SQL = f"""SELECT line_no, text, category FROM (
  SELECT line_no, {_MARKED} AS text, category FROM labeled_comments
) WHERE text IS NOT NULL AND category IS NOT NULL"""

DROP_DUPLICATE_COMMENTS_SQL = """SELECT min(line_no) AS line_no, clean_comment AS text, category
FROM labeled_comments GROUP BY clean_comment, category"""

DROP_BLANK_TEXT_SQL = f"""SELECT line_no, clean_comment AS text, category FROM labeled_comments
WHERE clean_comment IS NULL OR NOT ({_BLANK.replace('text', 'clean_comment')})"""

FILL_MISSING_TEXT_SQL = """SELECT line_no, coalesce(clean_comment, '') AS text, category FROM labeled_comments"""

SPLIT_TRAIN_TEST_SQL = """WITH ranked AS (
  SELECT line_no, row_number() OVER (ORDER BY md5('42:' || CAST(line_no AS VARCHAR)), line_no) AS r,
         count(*) OVER () AS n
  FROM labeled_comments
)
SELECT line_no, CASE WHEN r <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM ranked"""

_CLEANED = f"""marked AS (
  SELECT line_no, {_MARKED} AS text, category FROM labeled_comments
), complete AS (
  SELECT * FROM marked WHERE text IS NOT NULL AND category IS NOT NULL
), uniq AS (
  SELECT min(line_no) AS line_no, text, category FROM complete GROUP BY text, category
), cleaned AS (
  SELECT * FROM uniq WHERE NOT ({_BLANK})
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(line_no AS VARCHAR)), line_no) AS r,
         count(*) OVER () AS n
  FROM cleaned
), splits AS (
  SELECT line_no, text, category, CASE WHEN r <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
  FROM ranked
)"""

INGEST_LABELED_CORPUS_SQL = f"""WITH {_CLEANED}
SELECT line_no, text, category, split FROM splits"""

WRITE_CORPUS_SPLITS_SQL = INGEST_LABELED_CORPUS_SQL

CLEAN_TEXT_SQL = f"""SELECT line_no, {_CLEAN} AS text FROM labeled_comments"""

REMOVE_STOP_WORDS_SQL = f"""SELECT line_no, {_STOP} AS text FROM labeled_comments"""

_RULES = ", ".join(f"('{old}', '{new}')" for old, new in NOUN_RULES)

_LEMMAS = f"""rules(old, new) AS (VALUES {_RULES}),
lex AS (SELECT DISTINCT lemma FROM noun_lexicon),
exc AS (SELECT DISTINCT form, lemma FROM lemma_exceptions),
by_rule0 AS (
  SELECT left(l.lemma, length(l.lemma) - length(r.new)) || r.old AS form, l.lemma
  FROM lex l JOIN rules r ON ends_with(l.lemma, r.new)
), by_rule AS (
  SELECT * FROM by_rule0 WHERE form <> '' AND form NOT IN (SELECT form FROM exc)
), forms AS (SELECT form FROM by_rule UNION SELECT form FROM exc),
cands AS (
  SELECT form, lemma FROM by_rule
  UNION ALL SELECT form, lemma FROM exc
  UNION ALL SELECT lemma AS form, lemma FROM lex WHERE lemma IN (SELECT form FROM forms)
), lemma_table AS (
  SELECT form, arg_min(lemma, (length(lemma), lemma)) AS lemma FROM cands GROUP BY form
  HAVING arg_min(lemma, (length(lemma), lemma)) <> form
)"""

BUILD_LEMMA_TABLE_SQL = f"""WITH {_LEMMAS}
SELECT form, lemma FROM lemma_table"""


def _lemmatized(source: str) -> str:
    """SQL lemmatising the space-separated tokens of ``source(line_no, text)``."""
    return f"""WITH {_LEMMAS}, src AS ({source}),
toks AS (
  SELECT line_no, unnest(string_split(text, ' ')) AS tok,
         generate_subscripts(string_split(text, ' '), 1) AS pos
  FROM src WHERE text IS NOT NULL
), joined AS (
  SELECT t.line_no, string_agg(coalesce(m.lemma, t.tok), ' ' ORDER BY t.pos) AS text
  FROM toks t LEFT JOIN lemma_table m ON t.tok = m.form GROUP BY t.line_no
)
SELECT s.line_no, CASE WHEN s.text IS NULL THEN NULL ELSE coalesce(j.text, '') END AS text
FROM src s LEFT JOIN joined j ON s.line_no = j.line_no"""


LEMMATIZE_TOKENS_SQL = _lemmatized(f"SELECT line_no, {_STOP} AS text FROM labeled_comments")

NORMALIZE_TEXT_SQL = LEMMATIZE_TOKENS_SQL
