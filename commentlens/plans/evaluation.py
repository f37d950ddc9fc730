"""Evaluation jobs over logged test predictions, one result per evaluation run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.operators import evaluate as E
from commentlens.tables import read_table


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_predictions").select("run_id", "actual", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(_predictions(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.class_report(_predictions(spark, data_dir))


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.report_averages(_predictions(spark, data_dir))


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metric_rows(_predictions(spark, data_dir))
