"""Stored responses of the comment-threads API, one page per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.json import parse_whole_json

# The fields of a comment-threads page that the report reads.
ITEMS_SCHEMA = ("array<struct<snippet:struct<topLevelComment:struct<snippet:struct<"
                "textOriginal:string,publishedAt:string,authorChannelId:struct<value:string>>>>>>")


def parse_items(body) -> Column:
    """The page's ``items`` array, or null when absent; see :func:`is_valid_json`."""
    body = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(parse_whole_json(body), "$.items", ITEMS_SCHEMA)


def is_valid_json(body) -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return parse_whole_json(body).isNotNull()


def explode_items(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per top-level comment of each page's ``items``; replies are ignored.

    ``pos`` is the 0-based place in ``items``; a missing or empty author id
    becomes 'Unknown'.  Pages without items give no rows.
    """
    exploded = pages.select(*keep, F.posexplode("items").alias("pos", "item"))
    snip = F.col("item.snippet.topLevelComment.snippet")
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        snip["textOriginal"].alias("text"),
        snip["publishedAt"].alias("published_at"),
        F.coalesce(F.nullif(snip["authorChannelId"]["value"], F.lit("")), F.lit("Unknown")).alias("author_id"))


def flatten_comment_threads(pages: DataFrame) -> DataFrame:
    """Every top-level comment of every page as fetched, re-fetches included.

    Bodies that are not valid JSON give no rows.
    """
    parsed = pages.select("page_id", "video_id", "page_no", parse_items("body").alias("items"))
    return explode_items(parsed, ["page_id", "video_id", "page_no"])


def latest_pages(pages: DataFrame) -> DataFrame:
    """Of pages fetched more than once, the latest fetch (ties: largest page_id)."""
    w = Window.partitionBy("video_id", "page_no").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return pages.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def ingest_comment_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pages into comments and a quarantine of unreadable pages.

    Returns ``(comments, quarantine)``.  Invalid bodies are quarantined
    first; of the readable pages with the same (video_id, page_no) only the
    latest fetch is kept.  The dedup window is keyed by page, so a video
    with many pages is spread over many tasks; bodies are parsed before the
    shuffle so only the needed fields move.
    """
    parsed = pages.withColumn("__v", parse_whole_json("body"))
    quarantine = (parsed.where(F.col("__v").isNull()).drop("__v")
                  .withColumn("reason", F.lit("invalid_json")))
    valid = parsed.where(F.col("__v").isNotNull()).select(
        "page_id", "video_id", "page_no", "fetched_at",
        F.try_variant_get("__v", "$.items", ITEMS_SCHEMA).alias("items"))
    comments = explode_items(latest_pages(valid), ["video_id", "page_no"])
    return comments, quarantine
