"""Jobs that turn stored API pages and scoring requests into comment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.session import output_path
from commentlens.sources import batches as B
from commentlens.sources import pages as PG
from commentlens.tables import read_table


def flatten_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.flatten_comment_threads(read_table(spark, data_dir, "comment_pages"))


def ingest_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of the latest readable fetch of each page, written as a table.

    Unreadable pages are written to a quarantine table.
    """
    comments, quarantine = PG.ingest_comment_pages(read_table(spark, data_dir, "comment_pages"))
    quarantine.write.mode("overwrite").parquet(output_path(spark, "quarantine", "comment_pages"))
    path = output_path(spark, "page_comments")
    comments.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_comment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.read_comment_batches(read_table(spark, data_dir, "comment_batches"))


def accepted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of valid requests; rejected requests go to a quarantine with a reason."""
    rows = read_comment_batches(spark, data_dir)
    rows.where(F.col("error").isNotNull()).select("request_id", "endpoint", F.col("error").alias("reason")) \
        .write.mode("overwrite").parquet(output_path(spark, "quarantine", "comment_batches"))
    return rows.where(F.col("error").isNull())
