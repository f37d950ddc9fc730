"""N-gram TF-IDF features.

Terms are the 1- to 3-grams of runs of two or more word characters.  Texts
are hash-partitioned by id once, after which counting each text's terms
needs no further shuffle; the vocabulary is one ``groupBy(term)``
that combines map-side, then a top-k.  The fitted vocabulary is bounded by
``max_features`` and is the only thing brought to the driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.operators.boosting import SparseRows

#: Texts that a task holds at most on average: their terms, some dozens each, are counted in memory.
TEXTS_PER_TASK = 20_000
TOKEN_PATTERN = r"(?U)\w\w+"
WORD = re.compile(r"\w\w+")


def tokens(text) -> Column:
    """Runs of two or more word characters, in order; null text gives []."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def ngrams(toks, n_max: int = 3, n_min: int = 1) -> Column:
    """All 1..n_max-grams of a token array, each joined by one space."""
    toks = F.col(toks) if isinstance(toks, str) else toks
    out = []
    grams = toks
    for n in range(1, n_max + 1):
        if n > 1:
            shifted = F.slice(toks, n, F.greatest(F.size(toks), F.lit(1)))
            grams = F.filter(F.zip_with(grams, shifted, lambda a, b: F.concat(a, F.lit(" "), b)),
                             lambda g: g.isNotNull())
        if n >= n_min:
            out.append(grams)
    return F.concat(*out) if len(out) > 1 else out[0]


def extract_terms(df: DataFrame, text_col: str = "text", id_col: str = "line_no",
                  n_max: int = 3) -> DataFrame:
    """One row per (id, term) occurring in the text, with its count ``tf``.

    When ``df`` is already hash-partitioned by id (see :func:`spread`), the
    terms of each text are exploded and counted in the task holding the
    text, with no further shuffle; otherwise Spark shuffles the partially
    counted (id, term) pairs.
    """
    toks = df.select(id_col, tokens(text_col).alias("__toks"))
    grams = toks.select(id_col, F.explode(ngrams("__toks", n_max)).alias("term"))
    return grams.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def spread(df: DataFrame, id_col: str = "line_no") -> DataFrame:
    """Hash-partition rows by id before per-text work.

    Moves the raw text once; counting terms, joining the vocabulary and
    normalising each text's weights then all stay in the task of the text,
    and the work is spread over all tasks whatever the input file layout.
    Their number grows with the rows, so that the memory of each does not.
    """
    return df.repartition(max(1, math.ceil(df.count() / TEXTS_PER_TASK)), id_col)


def term_statistics(terms: DataFrame) -> DataFrame:
    """Corpus ``total`` count and document count ``df`` per term from (id, term, tf)."""
    return terms.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))


def fit_vocabulary(terms: DataFrame, max_features: int = 10_000) -> DataFrame:
    """The ``max_features`` terms with the highest total, indexed alphabetically.

    Ties at the cut go to the smaller term.  Output ``(term, idx, total, df)``;
    it has at most ``max_features`` rows.
    """
    top = term_statistics(terms).orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    # Bounded by max_features, so one partition is enough for the index.
    w = Window.orderBy("term")
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("idx"), "total", "df")


def idf_column(df_count, n_docs) -> Column:
    """Smoothed idf: ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df_count)) + F.lit(1.0)


def fit_idf(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """``(term, idx, idf)`` for each vocabulary term over a corpus of ``n_docs`` texts."""
    return vocabulary.select("term", "idx", idf_column(F.col("df"), F.lit(float(n_docs))).alias("idf"))


def transform_tfidf(df: DataFrame, vocab_idf: DataFrame, text_col: str = "text",
                    id_col: str = "line_no", n_max: int = 3) -> DataFrame:
    """Long-form TF-IDF: ``(id, term, idx, weight)``, each text at unit length.

    Rows are hash-partitioned by id (unless already); exploding terms, the broadcast join
    with the vocabulary (at most ``max_features`` rows) and the per-text norm
    then run without another shuffle.  Texts with no vocabulary term give no
    rows.
    """
    terms = extract_terms(df, text_col, id_col, n_max)
    hits = terms.join(F.broadcast(vocab_idf.select("term", "idx", "idf")), "term")
    raw = hits.withColumn("__w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("__w") * F.col("__w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", "idx", (F.col("__w") / norm).alias("weight"))


@dataclass
class Vectorizer:
    """A fitted vocabulary with idf, applied to batches of texts."""

    terms: list[str]
    idf: list[float]
    n_max: int = 3

    @classmethod
    def from_table(cls, vocab_idf: DataFrame, n_max: int = 3) -> "Vectorizer":
        rows = sorted(vocab_idf.select("idx", "term", "idf").collect())
        return cls([r.term for r in rows], [float(r.idf) for r in rows], n_max)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(t, i, v) for i, (t, v) in enumerate(zip(self.terms, self.idf))],
            "term string, idx int, idf double")

    def rows(self, texts: Iterable[str | None], lemmas: dict[str, str] | None = None) -> SparseRows:
        """Unit-length TF-IDF weights of normalised texts; ``lemmas`` replaces space-separated tokens first."""
        index = {term: k for k, term in enumerate(self.terms)}
        starts, columns, weights = [0], [], []
        for text in texts:
            if lemmas and text:
                text = " ".join([lemmas.get(t, t) for t in text.split(" ")])
            words = WORD.findall(text or "")
            counts: dict[int, int] = {}
            for n in range(1, self.n_max + 1):
                for gram in words if n == 1 else map(" ".join, zip(*(words[k:] for k in range(n)))):
                    if gram in index:
                        counts[index[gram]] = counts.get(index[gram], 0) + 1
            own = [tf * self.idf[k] for k, tf in counts.items()]
            norm = math.sqrt(sum(w * w for w in own))
            columns += counts
            weights += [w / norm for w in own]
            starts.append(len(columns))
        return SparseRows(np.array(starts), np.array(columns, np.int64), np.array(weights, np.float32))


def class_weights(df: DataFrame, label_col: str = "category") -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` per label; ``(label, rows, weight)``.

    Rows with a null label are ignored.  The result has one row per label.
    """
    counts = df.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # One row per label: the window spans a handful of rows.
    n = F.sum("rows").over(w)
    k = F.count(F.lit(1)).over(w)
    return counts.select(label_col, "rows", (n / (k * F.col("rows"))).cast("double").alias("weight"))
