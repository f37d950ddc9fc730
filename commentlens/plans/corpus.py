"""Corpus jobs: clean the labelled corpus, split it and normalise its text.

These are the first stages of training.  The cleaned splits are written
partitioned by split, so later stages read only the split they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.text import clean_text, remove_stop_words
from commentlens.operators import prepare as P
from commentlens.operators.features import spread
from commentlens.operators.lemmas import build_lemma_table
from commentlens.operators.normalize import load_lemmatizer, normalize_text
from commentlens.session import checkpoint_dir, output_path
from commentlens.sources.corpus import read_splits, write_splits
from commentlens.tables import read_table

CORPUS = "labeled_comments"
SPLIT_SCHEMA = "line_no bigint, text string, category int"


def corpus_rows(spark: SparkSession, data_dir: str, markers: bool = False) -> DataFrame:
    """``(line_no, text, category)`` of the corpus; optionally markers as null."""
    raw = read_table(spark, data_dir, CORPUS)
    text = P.markers_to_null("clean_comment") if markers else F.col("clean_comment")
    return raw.select("line_no", text.alias("text"), "category")


def clean_corpus(corpus: DataFrame) -> DataFrame:
    """Missing-value rows, repeats and blank texts removed, in that order."""
    complete = P.drop_incomplete(corpus, ["text", "category"])
    unique = P.drop_duplicate_rows(complete, "line_no", ["text", "category"])
    return P.drop_blank_text(unique, "text")


def split_corpus(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Cleaned corpus rows with their split, not yet written."""
    cleaned = clean_corpus(corpus_rows(spark, data_dir, markers=True))
    # The split counts the rows several times: cut the lineage once, into
    # the cluster's checkpoint folder.
    checkpoint_dir(spark)
    cleaned = cleaned.checkpoint(eager=True)
    return P.split_train_test(cleaned, "line_no", test_size, seed)


def ingest_labeled_corpus(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                          seed: int = 42) -> DataFrame:
    """Clean and split the corpus; the splits are written partitioned by split."""
    path = output_path(spark, "corpus", "raw")
    write_splits(split_corpus(spark, data_dir, test_size, seed), path)
    return read_splits(spark, path, SPLIT_SCHEMA).select("line_no", "text", "category", "split")


def write_corpus_splits(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the cleaned splits, rewrite the test split, and read the folder back.

    Rewriting a split replaces it, so the folder still holds each row once.
    """
    path = output_path(spark, f"corpus_{fmt}", "raw")
    rows = ingest_labeled_corpus(spark, data_dir)
    write_splits(rows, path, fmt)
    write_splits(rows.where(F.col("split") == "test"), path, fmt)
    return read_splits(spark, path, SPLIT_SCHEMA, fmt).select("line_no", "text", "category", "split")


def preprocess_corpus_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the text of both splits; every row is kept, emptied text is ''."""
    rows = ingest_labeled_corpus(spark, data_dir)
    lemmatizer = load_lemmatizer(spark, data_dir)
    normalized = normalize_text(rows, "text", lemmatizer, key_cols=["line_no"])
    path = output_path(spark, "corpus", "normalized")
    write_splits(normalized.select("line_no", "text", "category", "split"), path)
    return read_splits(spark, path, SPLIT_SCHEMA).select("line_no", "split", "text", "category")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_incomplete(corpus_rows(spark, data_dir, markers=True), ["text", "category"])


def drop_duplicate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_duplicate_rows(corpus_rows(spark, data_dir), "line_no", ["text", "category"])


def drop_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_blank_text(corpus_rows(spark, data_dir), "text")


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fill_missing_text(corpus_rows(spark, data_dir), "text")


def split_train_test(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    rows = read_table(spark, data_dir, CORPUS).select("line_no")
    return P.split_train_test(rows, "line_no", test_size, seed)


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, CORPUS)
    return raw.select("line_no", clean_text("clean_comment").alias("text"))


def remove_stop_word_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, CORPUS)
    return raw.select("line_no", remove_stop_words(clean_text("clean_comment")).alias("text"))


def lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_lemma_table(read_table(spark, data_dir, "noun_lexicon"),
                             read_table(spark, data_dir, "lemma_exceptions"))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    stopped = remove_stop_word_texts(spark, data_dir)
    lemmatizer = load_lemmatizer(spark, data_dir)
    return lemmatizer.apply(stopped, "text", ["line_no"]).select("line_no", "text")


def normalize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text of every corpus row, hash-partitioned by line_no."""
    raw = spread(corpus_rows(spark, data_dir), "line_no")
    lemmatizer = load_lemmatizer(spark, data_dir)
    return normalize_text(raw, "text", lemmatizer, key_cols=["line_no"]).select("line_no", "text")
