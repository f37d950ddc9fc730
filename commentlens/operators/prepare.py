"""Cleaning and splitting the labelled corpus."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.text import is_blank

# Values pandas reads as missing in a CSV field (its default NA list).
MISSING_MARKERS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def markers_to_null(c, markers=MISSING_MARKERS) -> Column:
    """Null where the value equals a missing-value marker exactly."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(list(markers)), c)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.na.drop("any", subset=columns)


def drop_duplicate_rows(df: DataFrame, id_col: str = "line_no",
                        data_cols: list[str] | None = None) -> DataFrame:
    """Keep the first row (smallest id) of each set of equal data values.

    Nulls are equal to nulls.  The aggregation combines map-side, so a value
    repeated on a third of all rows is merged before the shuffle.
    """
    data_cols = data_cols or [c for c in df.columns if c != id_col]
    return df.groupBy(*data_cols).agg(F.min(id_col).alias(id_col)).select(id_col, *data_cols)


def drop_blank_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop '' and whitespace-only text; null text and kept text are unchanged."""
    t = F.col(text_col)
    return df.where(t.isNull() | ~is_blank(t))


def fill_missing_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Missing text becomes '' so emptied comments stay in training and testing."""
    return df.na.fill("", subset=[text_col])


def split_hash(id_col: str, seed: int) -> Column:
    """The row's place in the seeded order: md5 of 'seed:id' as hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _kth_smallest(df: DataFrame, k: int, total: int, collect_limit: int = 50_000):
    """The k-th smallest (h, id) row of ``df(h string, id)``, 1-based.

    Narrows down by histograms over ever longer prefixes of the uniform hash,
    so only bucket counts reach the driver until few enough rows remain.
    """
    cond = F.lit(True)
    size = total
    prefix = 0
    while size > collect_limit and prefix < 32:
        prefix += 4
        p = F.substring("h", 1, prefix)
        counts = sorted(df.where(cond).groupBy(p.alias("p")).count().collect())
        for value, count in counts:
            if k <= count:
                cond = cond & (p == F.lit(value))
                size = count
                break
            k -= count
    if size > collect_limit:
        raise ValueError(f"{size} rows share one split hash: the ids are not unique")
    rows = sorted(tuple(r) for r in df.where(cond).collect())
    return rows[k - 1]


def split_train_test(df: DataFrame, id_col: str = "line_no", test_size: float = 0.2,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Label rows 'test' or 'train': exactly ceil(test_size * n) are 'test'.

    Rows are ordered by ``md5('<seed>:<id>')`` and the first ones are the
    test set, so membership depends only on the seed and the id, never on
    partitioning or row order.  The cut is found with a few small counting
    jobs; labelling itself is a projection with no sort or window.  Ids must
    be unique.
    """
    keyed = df.select(split_hash(id_col, seed).alias("h"), F.col(id_col).alias("id"))
    n = keyed.count()
    k = math.ceil(test_size * n)
    if k <= 0:
        label = F.lit("train")
    elif k >= n:
        label = F.lit("test")
    else:
        h, rid = _kth_smallest(keyed, k, n)
        mine = split_hash(id_col, seed)
        at_or_before = (mine < F.lit(h)) | ((mine == F.lit(h)) & (F.col(id_col) <= F.lit(rid)))
        label = F.when(at_or_before, F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn(split_col, label)
