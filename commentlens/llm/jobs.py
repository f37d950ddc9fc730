"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations`` as Parquet.  Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import (collocations, contamination, conversations, licenses, near_duplicates,
                             packing, quality, syncmers, token_counts, toxicity, url_filter)
from commentlens.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(share: int = 5, part: int = 0) -> F.Column:
    """Whether a document is kept from training: one in ``share``, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == part


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 2048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcripts of the logged conversations that no other one continues."""
    return conversations.render_conversations(read_table(spark, data_dir, "conversations"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that learns from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = contamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "spans")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"))


def compare_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return syncmers.compare_edits(read_table(spark, data_dir, "documents"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents are or state."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that learns from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out(4, 2)))
    return quality.score_texts(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2,000 phrases of every language."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))
