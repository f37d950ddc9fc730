"""Scoring requests: ``{"comments": [...]}`` payloads as received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.json import parse_whole_json

PLAIN = "predict"
TIMESTAMPED = "predict_with_timestamps"


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _item_ok(endpoint: Column):
    def ok(e: Column) -> Column:
        text = F.try_variant_get(e, "$.text", "variant")
        return F.when(endpoint == F.lit(PLAIN), _is_string(e)).otherwise(_is_string(text))
    return ok


def read_comment_batches(batches: DataFrame) -> DataFrame:
    """Validate each request and explode valid ones into ordered comment rows.

    ``error`` is 'missing' for a null or non-JSON payload, or one without a
    non-empty ``comments`` list; 'bad_item' when an element is not a string
    ('predict') or lacks a string ``text`` ('predict_with_timestamps'); else
    null.  A request with an error gives one row with null pos, text and ts.
    Validation is per row (higher-order functions), so no shuffle is needed.
    """
    endpoint = F.col("endpoint")
    items = F.try_variant_get(parse_whole_json("payload"), "$.comments", "array<variant>")
    staged = batches.select("request_id", "endpoint", items.alias("__items"))
    error = (F.when(F.col("__items").isNull() | (F.size("__items") == 0), F.lit("missing"))
             .when(F.exists("__items", lambda e: ~_item_ok(endpoint)(e)), F.lit("bad_item")))
    staged = staged.withColumn("error", error)
    good = staged.where(F.col("error").isNull()).select(
        "request_id", "endpoint", "error", F.posexplode("__items").alias("pos", "__e"))
    plain = endpoint == F.lit(PLAIN)
    rows = good.select(
        "request_id", "endpoint", F.col("pos").cast("int").alias("pos"),
        F.when(plain, F.try_variant_get("__e", "$", "string"))
         .otherwise(F.try_variant_get("__e", "$.text", "string")).alias("text"),
        F.when(~plain, F.try_variant_get("__e", "$.timestamp", "string")).alias("ts"),
        F.when(~plain, F.try_variant_get("__e", "$.authorId", "string")).alias("author_id"),
        "error")
    bad = staged.where(F.col("error").isNotNull()).select(
        "request_id", "endpoint", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("ts"), F.lit(None).cast("string").alias("author_id"), "error")
    return rows.unionByName(bad)
