"""JSON text as variant values."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

END = "#end#"


def parse_whole_json(text) -> Column:
    """The JSON value that is the whole of ``text``, else null.

    Spark's parser stops after the first value, so the text is parsed as the
    first of two elements; anything after the value then breaks the pair.  Of
    a repeated key the last value counts; the session is set to accept these.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    whole = ((F.try_variant_get(pair, "$[1]", "string") == END)
             & F.try_variant_get(pair, "$[2]", "string").isNull())
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))
