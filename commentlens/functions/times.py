"""Timestamps and label names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Date and time of day, with seconds, fraction and offset optional.
INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"

LABEL_NAMES = {-1: "Negative", 0: "Neutral", 1: "Positive"}


def parse_instant(text) -> Column:
    """An ISO-8601 instant such as ``2024-01-05T10:00:00Z`` as a timestamp.

    Other text gives null, also what a cast would complete, such as a year or
    a time of day.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(INSTANT), text.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def sentiment_label(sentiment) -> Column:
    """'Negative', 'Neutral' or 'Positive' for -1, 0, 1; null otherwise."""
    s = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    expr = F.when(s == -1, F.lit(LABEL_NAMES[-1]))
    expr = expr.when(s == 0, F.lit(LABEL_NAMES[0]))
    return expr.when(s == 1, F.lit(LABEL_NAMES[1]))
