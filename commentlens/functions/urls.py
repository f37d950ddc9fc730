"""Watch-URL parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Watch pages the report accepts: https, bare or www host, v as first
# parameter, an 11-character id; anything after the id is ignored.
WATCH_URL_PATTERN = r"^https://(?:www\.)?youtube\.com/watch\?v=([\w-]{11})"


def extract_video_id(url) -> Column:
    """The 11-character video id of a watch URL, else null."""
    url = F.col(url) if isinstance(url, str) else url
    # [\w-] is ASCII-only in Java regex, as in JavaScript.
    return F.nullif(F.regexp_extract(url, WATCH_URL_PATTERN, 1), F.lit(""))
