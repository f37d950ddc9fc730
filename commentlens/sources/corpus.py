"""The labelled corpus as CSV, and its train/test folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators.prepare import markers_to_null

CORPUS_SCHEMA = "line_no bigint, clean_comment string, category int"

# CSV options that keep text exactly: quoted newlines, doubled quotes, and
# leading or trailing spaces (Spark's writer trims them by default).
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_labeled_csv(spark: SparkSession, path: str, schema: str = CORPUS_SCHEMA,
                     text_col: str = "clean_comment") -> DataFrame:
    """Read a headed CSV of labelled comments with a declared schema.

    Text exactly equal to a missing-value marker becomes null; nothing else
    changes and no row is dropped.  Output ``(line_no, text, category)``.
    A multi-line CSV file is read by one task, so large corpora should be
    stored as many files.
    """
    raw = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return raw.select("line_no", markers_to_null(text_col).alias("text"), "category")


def write_labeled_csv(df: DataFrame, path: str) -> None:
    """Write ``(line_no, clean_comment, category)`` as headed CSV that reads back unchanged."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_splits(df: DataFrame, path: str, fmt: str = "parquet", split_col: str = "split") -> None:
    """Write rows into a folder partitioned by ``split_col``.

    Overwriting is per partition: writing rows of one split replaces that
    split and leaves the others.  ``fmt`` is 'parquet' or 'csv' (headed,
    text kept exactly).
    """
    writer = (df.write.mode("overwrite").partitionBy(split_col)
              .option("partitionOverwriteMode", "dynamic"))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def read_splits(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                split_col: str = "split") -> DataFrame:
    """Read a folder written by :func:`write_splits` (``schema`` without the split)."""
    if fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).schema(f"{schema}, {split_col} string").csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.withColumn(split_col, F.col(split_col).cast("string"))
