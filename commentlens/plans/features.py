"""Feature jobs over the labelled corpus: terms, vocabulary, idf and TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.operators import features as FX
from commentlens.plans.corpus import normalize_texts
from commentlens.session import checkpoint_dir
from commentlens.tables import read_table

MAX_FEATURES = 10_000
NGRAM_MAX = 3


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.extract_terms(normalize_texts(spark, data_dir), "text", "line_no", NGRAM_MAX)


def fit_vocabulary(spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    return FX.fit_vocabulary(extract_terms(spark, data_dir), max_features)


def fit_idf(spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    n = read_table(spark, data_dir, "labeled_comments").count()
    return FX.fit_idf(fit_vocabulary(spark, data_dir, max_features), n)


def transform_tfidf(spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    """Fit vocabulary and idf, then weight every text; texts are normalised once."""
    checkpoint_dir(spark)
    texts = normalize_texts(spark, data_dir).checkpoint(eager=True)
    n = read_table(spark, data_dir, "labeled_comments").count()
    vocab = FX.fit_vocabulary(FX.extract_terms(texts, "text", "line_no", NGRAM_MAX), max_features)
    vocab_idf = FX.fit_idf(vocab, n).checkpoint(eager=True)
    return FX.transform_tfidf(texts, vocab_idf, "text", "line_no", NGRAM_MAX)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = read_table(spark, data_dir, "labeled_comments")
    return FX.class_weights(corpus, "category")
