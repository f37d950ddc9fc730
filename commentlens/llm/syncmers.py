"""Document fingerprints from closed syncmers.

A text is read as short units (words, longer ones in pieces).  A run of
``RUN_UNITS`` units becomes an anchor if its least hashed pair of units is its
first or its last pair.  Whether a run is an anchor depends on nothing
outside it, so texts that share a passage share its anchors, in order.
All of it is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT = r"\S{1,16}"
RUN_UNITS = 8
#: Document ids per group in which neighbours are found; a group holds no more documents.
BLOCK_IDS = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _from(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, F.size(values))


def _least(values: Column, apart: int) -> Column:
    """The lesser of each value and the one ``apart`` places on."""
    return F.zip_with(values, _from(values, apart), lambda a, b: F.least(a, b))


def _anchors(units: Column) -> Column:
    last = RUN_UNITS - 2  # the run's last pair, counted from its first

    def of_pairs(pairs: Column) -> Column:
        # Least of two, of four and of all seven pairs from each place on.
        least = _let(_let(_least(pairs, 1), lambda x: _least(x, 2)), lambda x: _least(x, 3))

        def anchor(inner: Column, at: Column) -> Column:
            edge = (inner == F.get(pairs, at)) | (inner == F.get(pairs, at + last))
            return F.when(edge, F.xxhash64(F.slice(units, at + 1, RUN_UNITS)))

        runs = F.slice(least, 1, F.greatest(F.size(units) - RUN_UNITS + 1, F.lit(0)))
        return F.filter(F.transform(runs, anchor), lambda x: x.isNotNull())

    def or_whole(found: Column) -> Column:
        return F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(units)))

    pairs = F.zip_with(units, _from(units, 1), lambda a, b: F.xxhash64(a, b))
    return F.when(F.size(units) < RUN_UNITS, F.transform(units, lambda unit: F.xxhash64(unit))).otherwise(
        _let(_let(pairs, of_pairs), or_whole))


def fingerprint(text: Column) -> Column:
    """The anchors of a text in order, 16 hexadecimal digits each, with spaces between.

    A text too short for a run has each of its units as an anchor, and one
    whose runs are none has all its units together as its only anchor.  Only
    texts without visible characters have an empty fingerprint.
    """
    units = F.regexp_extract_all(text, F.lit(UNIT), F.lit(0))
    digits = F.transform(_let(units, _anchors), lambda x: F.lpad(F.lower(F.hex(x)), 16, "0"))
    return F.array_join(digits, " ")


def likeness(one: Column, two: Column) -> Column:
    """Share of common anchors of two fingerprints (Dice): 1 for equal ones, 0 for none in common."""
    def share(pair: Column) -> Column:
        a, b = F.get(pair, F.lit(0)), F.get(pair, F.lit(1))
        return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))

    return F.when(one == two, 1.0).otherwise(
        _let(F.array(*(F.array_distinct(F.split(x, " ")) for x in (one, two))), share))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next document by descending doc_id; the first follows the last.

    Ids are cut into blocks, and most documents find the next one in their
    block.  Only the last of each block is joined with the first of the block
    below, so that all rows are shuffled once.  Null ids come last, and
    repeated ones follow each other in any order.
    """
    block = F.coalesce(F.floor(F.col("doc_id") / BLOCK_IDS), F.lit(-1 << 62))
    descending, every = Window.orderBy(F.desc("block")), Window.partitionBy()
    below = docs.select(block.alias("block")).distinct().select(
        "block", F.coalesce(F.lead("block").over(descending), F.max("block").over(every)).alias("block_below"))

    in_block = Window.partitionBy("block").orderBy(F.desc("doc_id"))
    following = [f"next_{c}" for c in columns]
    rows = docs.withColumn("block", block).select(
        "*", *(F.lead(c).over(in_block).alias(n) for c, n in zip(columns, following, strict=True)),
        F.lag("block").over(in_block).isNull().alias("is_first"), F.lead("block").over(in_block).isNull().alias("is_last"))
    firsts = rows.where("is_first").select(F.col("block").alias("block_below"),
                                           *(F.col(c).alias(n) for c, n in zip(columns, following, strict=True)))
    lasts = rows.where("is_last").drop(*following).join(below, "block").join(firsts, "block_below")
    kept = [*docs.columns, *following]
    return rows.where("not is_last").select(kept).union(lasts.select(kept))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a copy whose second half comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited copy and to the next
    document).  A null text counts as empty; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Anchors do not compress, so they are computed again for the next text rather than shuffled with it.
    texts = (with_next(texts, ["text"]).withColumn("fingerprint", fingerprint(F.col("text")))
             .withColumn("next_fingerprint", fingerprint(F.col("next_text"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next_text", F.lit(1), half))
    return (texts.withColumn("n_chars", F.char_length("text"))
            .withColumn("edited", edited)
            .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"),
                    F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
