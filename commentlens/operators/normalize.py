"""Text normalisation shared by training, scoring and the word cloud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.stopwords import KEEP_WORDS, stop_words_for_text
from commentlens.functions.text import clean_text
from commentlens.operators.lemmas import Lemmatizer, sql_list

_STAGE = "__clean"


def _tokens_sql(lemmatizer: Lemmatizer | None, stop_words, keep) -> str:
    words = stop_words_for_text(stop_words, keep)
    toks = f"regexp_extract_all(`{_STAGE}`, '[^ ]+', 0)"
    if words:
        toks = f"filter({toks}, t -> NOT t IN ({sql_list(words)}))"
    if lemmatizer is not None and (lemmatizer.lexicon or lemmatizer.exception_lemmas):
        toks = lemmatizer.tokens_sql(toks)
    return toks


def with_normalized(df: DataFrame, text, out_col: str, lemmatizer: Lemmatizer | None = None,
                    stop_words=None, keep=KEEP_WORDS) -> DataFrame:
    """Add ``out_col``: clean_text, stop-word removal, then noun lemmas of ``text``.

    ``text`` is a column name or a Column.  Needs the inline form of the
    lemmatiser (or none).  One projection, no shuffle; null stays null and
    text that empties becomes ''.  Stop words and lemmas are one SQL
    expression, so the literal word sets reach the JVM in a single call.
    """
    if lemmatizer is not None and not lemmatizer.inline:
        raise ValueError("with_normalized needs an inline lemmatizer; use normalize_text")
    text = F.col(text) if isinstance(text, str) else text
    staged = df.withColumn(_STAGE, clean_text(text))
    expr = F.expr(f"array_join({_tokens_sql(lemmatizer, stop_words, keep)}, ' ')")
    return staged.withColumn(out_col, expr).drop(_STAGE)


def normalize_text(df: DataFrame, text_col: str = "text", lemmatizer: Lemmatizer | None = None,
                   key_cols: list[str] | None = None, stop_words=None,
                   keep=KEEP_WORDS, out_col: str | None = None) -> DataFrame:
    """Normalise ``text_col``: clean_text, stop-word removal, noun lemmas.

    Row count is unchanged, null stays null and text that empties becomes
    ''.  With an inline lemmatiser (the usual case) this is one projection
    with no shuffle; a table-backed lemmatiser needs ``key_cols``.
    """
    out_col = out_col or text_col
    if lemmatizer is None or lemmatizer.inline:
        return with_normalized(df, text_col, out_col, lemmatizer, stop_words, keep)
    stage = with_normalized(df, text_col, out_col, None, stop_words, keep)
    return lemmatizer.apply(stage, out_col, key_cols or [])


def load_lemmatizer(spark, data_dir: str) -> Lemmatizer:
    """The lemmatiser of a data folder's ``noun_lexicon`` and ``lemma_exceptions``."""
    from commentlens.tables import read_table
    return Lemmatizer.from_tables(read_table(spark, data_dir, "noun_lexicon"),
                                  read_table(spark, data_dir, "lemma_exceptions"))

