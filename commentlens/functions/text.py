"""Text functions over string columns.

Whitespace differs between Python, JavaScript, Java and SQL engines, so the
classes are written out.  ``PY_WS`` is what Python's ``\\s`` matches in a
str pattern and ``JS_WS`` what JavaScript's ``\\s`` matches; both are valid
in Java and RE2 character classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commentlens.functions.stopwords import stop_words_for_text

# Characters matched by Python's \s (str.isspace).
PY_WS = (r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
         r"\x{202F}\x{205F}\x{3000}")
# Characters matched by JavaScript's \s.
JS_WS = (r"\t\n\x0B\f\r\x20\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
         r"\x{205F}\x{3000}\x{FEFF}")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Lower-case, then delete everything but a-z, 0-9, whitespace and ``!?.,``.

    Deletion leaves no space behind ('well-known' -> 'wellknown'); whitespace
    runs then become one space and the ends are trimmed.  Null stays null.
    """
    lowered = F.lower(_col(text))
    kept = F.regexp_replace(lowered, f"[^a-z0-9{PY_WS}!?.,]", "")
    single = F.regexp_replace(kept, f"[{PY_WS}]+", " ")
    return F.trim(single)


def is_blank(text) -> Column:
    """True for '' and whitespace-only text (Python whitespace); null for null."""
    return ~_col(text).rlike(f"[^{PY_WS}]")


def word_count(text) -> Column:
    """Words as the report counts them: runs of non-whitespace (JavaScript \\s).

    Null text has no words.
    """
    return F.coalesce(F.regexp_count(_col(text), F.lit(f"[^{JS_WS}]+")), F.lit(0))


def split_tokens(text) -> Column:
    """The space-separated pieces of cleaned text; '' gives an empty array."""
    return F.regexp_extract_all(_col(text), F.lit("[^ ]+"), 0)


def word_tokens(text, min_len: int = 1) -> Column:
    """Maximal runs of Unicode word characters (letters, digits, underscore)."""
    pattern = r"(?U)\w+" if min_len <= 1 else r"(?U)\w{%d,}" % min_len
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(pattern), 0)


def remove_stop_words(text, stop_words=None, keep=None) -> Column:
    """Drop stop-word tokens from cleaned text, keeping order and repeats.

    Tokens are the space-separated pieces; a token with punctuation glued to
    it ('the,') is not a stop word.  The default list is the English list
    minus the sentiment-bearing ``not, but, however, no, yet``.  Null stays
    null and text with only stop words becomes ''.
    """
    from commentlens.functions.stopwords import KEEP_WORDS
    words = stop_words_for_text(stop_words, KEEP_WORDS if keep is None else keep)
    kept = F.filter(split_tokens(text), lambda t: ~t.isin(words)) if words else split_tokens(text)
    return F.array_join(kept, " ")
