"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays,
documents that hold benchmark passages go, and the rest is packed.  Each stage
works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.llm import contamination, near_duplicates, packing, toxicity
from commentlens.llm.jobs import tokenizer_file
from commentlens.llm.storage import stored
from commentlens.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``.

    The ids are written first, so that Spark knows their size and can spare
    the texts a shuffle while they are few.
    """
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, scores below a half."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, toxicity.score_texts(docs, model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if its row is repeated."""
    kept = without(docs, near_duplicates.group_near_duplicates(docs).where("component_id <> doc_id"))
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages, or with so little of them that it does not matter."""
    found = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, found.where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
