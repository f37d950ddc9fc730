"""Recognising licence texts by the digest of a canonical form, and notices by the names in them.

Case, punctuation, line breaks, copyright statements and equivalent spellings
do not matter to a licence.  Texts are reduced to what does, hashed whole, and
joined with the digests of known licences.  All of it is Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm.license_texts import GNU_LICENSES, LICENSE_NAMES, LICENSE_TEXTS

#: Words with which licences and notices go on after a copyright statement.
OPENINGS = ("permission", "redistribution and use", "everyone is permitted", "licensed under", "released under", "notice to user",
            "contributor s", "gnomovision comes",
            "this (?:work|software|program|library|file|project|package|font software|source code form) (?:is|comes)")
_GAP = r"[ \n]+"
_OPENING = f"(?={_GAP}(?:{'|'.join(OPENINGS).replace(' ', _GAP)})\\b)"
#: A word of a holder's name; terms of use are none.
_NAME = rf"{_GAP}(?!(?:not|no|only|except|must|may|without)\b)[\p{{L}}\p{{N}}©]+"
#: The sign or a year and the holder, who ends where a licence opens, else with a line that is not long; or a holder alone
#: before such an opening.
COPYRIGHT_STATEMENT = (
    rf"(?:(?:\bcopyright{_GAP})?©|\bcopyright(?={_GAP}(?:[12][0-9]{{3}}|year|yyyy)\b))"
    rf"(?:(?:{_NAME}){{0,30}}?{_OPENING}|(?: +[\p{{L}}\p{{N}}©]+){{0,16}} *(?=\n|$)|(?: +[12][0-9]{{3}}\b)*+)"
    rf"|\bcopyright(?!{_GAP}(?:notices?|holders?|owners?|laws?|licenses?|interest|statements?|and|or)\b)(?:{_NAME}){{1,30}}?{_OPENING}")
#: Equivalent spellings in canonical text, and the one that is kept.
SPELLINGS = (
    (r"licence", "license"),
    (r"\blicense[sd]? under (the )?terms of\b", "licensed under"),
    (r"\bsub license", "sublicense"),
    (r"\bnon infringement\b", "noninfringement"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bv(ersion)? ?(?=[0-9])", "version "),
    (r"\bhttps\b", "http"),
    # Addresses, numbers of list items and names of holders differ from copy to copy.
    (r"\b(51 franklin st(reet)?|59 temple place|675 mass ave)\b[a-z0-9 ]{0,40}?\b(02110 1301|02111 1307|02139)( usa)?\b", ""),
    (r"\b[1-4] (?=redistributions (of|in) |neither the name|the origin of this|altered source|this notice may)", ""),
    (r"\bneither the names? of .{1,100}? nor the names of (its|any|their) contributors\b", "neither the name of the holder nor its contributors"),
    (r"\bthis software is provided by .{1,100}? as is\b", "this software is provided as is"),
    (r"\bin no event shall .{1,100}? be liable\b", "in no event shall the holder be liable"),
    # Short licences are the same without their title.
    (r"^(the )?(mit no attribution|mit|isc|zlib|boost software|0bsd|((simplified|new|modified) )?bsd( (zero|[023]) clause)?"
     r"( simplified| new or revised)?|(zero|[023]) clause bsd)( license)?( mit( 0)?| isc| version 1 0( august 17th 2003)?)? "
     r"(?=permission |redistribution and use |this software is provided )", ""),
)
_NAMES = "|".join(pattern for _, pattern in LICENSE_NAMES)
#: A notice in canonical text, with all licences that it names.  Repeats give nothing back (+), so that long ones need no stack.
NOTICE = (r"\b(?<!not )(?:(?:licensed|released|distributed|published|available|provided|redistribute it and or modify it"
          r"|modify this document|covered|governed|subject) (?:under|by|to)|spdx license identifier)"
          rf"(?: (?:either|both|the|a|an|terms|conditions|of)\b)*+ (?:(?:{_NAMES})\b(?: (?:and|or)(?: the)? (?=(?:{_NAMES})\b))?)++")


def canonical(text: Column) -> Column:
    """A text in lower case without copyright statements, its words separated by single spaces."""
    later = F.regexp_replace(F.lower(text), r"(gpl[-v .0-9]*[0-9])\+", "$1 or later")
    signs = F.regexp_replace(later, r"copyright\s*\(c\)|\(c\)\s*copyright|\(c\)(?=\s*[12][0-9]{3})", " © ")
    words = F.regexp_replace(F.regexp_replace(signs, r"\r\n?", "\n"), r"[^\p{L}\p{N}\n©]+", " ")
    words = F.regexp_replace(F.regexp_replace(words, COPYRIGHT_STATEMENT, " "), r"[ \n©]+", " ")
    return F.trim(reduce(lambda t, s: F.regexp_replace(t, *map(F.lit, s)), SPELLINGS, F.trim(words)))


def known_licenses(spark: SparkSession, texts: tuple[tuple[str, str], ...] = LICENSE_TEXTS) -> DataFrame:
    """Digest and identifier of each known text; a small table of fixed size."""
    known = spark.createDataFrame(list(texts), "license string, text string")
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").distinct()


def _named(notice: Column) -> Column:
    """Identifiers of the licences that a notice names."""
    def one(identifier: str, pattern: str) -> Column:
        name = F.regexp_extract(notice, rf"(?<= )(?:{pattern})(?= |$)", 0)
        found = F.lit(identifier)
        if identifier in GNU_LICENSES:
            found = F.concat(found, F.when(name.contains(" later"), "-or-later").otherwise("-only"))
        return F.when(name != "", found)

    return F.array_compact(F.array(*(one(*name) for name in LICENSE_NAMES)))


def stated_licenses(words: Column) -> Column:
    """Sorted identifiers of the licences that notices in a canonical text name."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(words, F.lit(NOTICE), F.lit(0)), _named))))


def find_licenses(docs: DataFrame, texts: tuple[tuple[str, str], ...] = LICENSE_TEXTS) -> DataFrame:
    """Known licences that a document is, or that notices in it state.

    Returns doc_id, digest (of the whole canonical text), license (what the
    whole text is, else null) and notices (sorted identifiers), one row per
    doc_id.  A text that is nothing but a notice of one licence counts as that
    licence; the sample notices in a licence's own text do not count.  Null
    texts count as empty; rows that repeat a doc_id are taken together.
    """
    known = F.broadcast(known_licenses(docs.sparkSession, texts))
    only_notice = F.col("words").rlike(rf"^(?:this [a-z]+ is )?{NOTICE}$")
    found = (docs.select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("words"))
             .select("doc_id", F.sha2("words", 256).alias("digest"), stated_licenses(F.col("words")).alias("notices"),
                     only_notice.alias("only_notice"))
             .join(known, "digest", "left"))
    notices = F.when(F.col("license").isNull(), F.col("notices")).otherwise(F.array().cast("array<string>"))
    stated = F.when(F.col("only_notice") & (F.size("notices") == 1), F.get("notices", F.lit(0)))
    return found.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), F.min(F.coalesce("license", stated)).alias("license"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(notices)))).alias("notices"))
