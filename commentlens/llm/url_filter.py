"""Judging URLs by host rules, and the rest by boosted trees on their spelling.

The trees learn from the URLs that a rule decides.  Features are Spark
expressions: lengths, depth, share of digits, character entropy and numbers of
parameters.  What other rules say about the same host suffix shifts the score
afterwards: trees that saw it would learn the rules' labels from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled URLs that training reads at most.
MAX_TRAINING_URLS = 20_000
TREES, DEPTH = 10, 3
#: Parts in which URLs of one host suffix are joined with its counts, so that a frequent one does not fill a task.
SUFFIX_PARTS = 32
LEXICAL = ["length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters",
           "hyphens"]


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    block: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", True), Rule("example.net", "/en/", False),
         Rule("example.com", "/de/", True), Rule("org", "/fr/", False))


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add the lower-case host and the path; both are empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (urls.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null."""
    def fits(rule: Rule) -> Column:
        host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        return host & F.col("path").startswith(rule.path)

    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*(F.when(fits(r), r.name) for r in longest_first), F.lit(None).cast("string"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features, and the host's last two labels as ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))

    def information(char: Column) -> Column:
        share = (F.char_length(url) - F.char_length(F.replace(url, char, F.lit("")))) / size
        return -share * F.log2(share)

    chars = F.array_distinct(F.regexp_extract_all(url, F.lit("(?s)."), F.lit(0)))

    def count(pattern: str) -> Column:
        return F.regexp_count(url, F.lit(pattern)).cast("double")

    return urls.withColumns({
        "length": F.char_length(url).cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "path_length": F.char_length("path").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
        "digits": count("[0-9]") / size,
        "entropy": F.aggregate(F.transform(chars, information), F.lit(0.0), lambda a, b: a + b),
        "parameters": count("[?&][^&#]"),
        "hyphens": count("-"),
        "suffix": F.substring_index("host", ".", -2),
    })


def with_suffix_odds(pages: DataFrame) -> DataFrame:
    """Add ``suffix_odds``: rules that block URLs of the same suffix to rules that allow some, each plus one.

    The rule that decides a URL does not count for it.
    """
    counts = (pages.where("label is not null").groupBy("suffix", "rule").agg(F.max("label").alias("blocks"))
              .groupBy("suffix").agg(F.sum("blocks").alias("blocking"), F.sum(1 - F.col("blocks")).alias("allowing"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SUFFIX_PARTS - 1)))))
    odds = ((F.col("blocking") - F.coalesce("label", F.lit(0.0)) + 1)
            / (F.col("allowing") - F.coalesce(1 - F.col("label"), F.lit(0.0)) + 1))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(SUFFIX_PARTS)).cast("int")
    return (pages.withColumn("part", part).join(counts, ["suffix", "part"], "left")
            .withColumn("suffix_odds", F.coalesce(odds, F.lit(1.0))).drop("part", "blocking", "allowing"))


def judge_urls(urls: DataFrame, rules: tuple[Rule, ...] = RULES, max_training: int = MAX_TRAINING_URLS) -> DataFrame:
    """Block or allow every URL of ``urls`` (page_id, url).

    Returns page_id, host, path, rule (the longest that fits, else null),
    verdict (``block`` or ``allow``) and block_score, one row per row of
    ``urls``.  Where no rule fits, boosted trees decide, trained on at most
    ``max_training`` URLs that rules decide, chosen by a hash; if those are
    all blocked or all allowed, or there are none, the rest is allowed.
    """
    pages = with_host_and_path(urls.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    blocked = [r.name for r in rules if r.block]
    pages = with_features(pages.withColumn(
        "label", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("double"))))
    training = (pages.where("label is not null").orderBy(F.xxhash64("url"), "page_id").limit(max_training)
                .select("label", *LEXICAL).cache())
    both = training.agg(F.count_distinct("label")).head()[0] == 2
    columns = ["page_id", "host", "path", "rule"]
    if both:
        vectors = VectorAssembler(inputCols=LEXICAL, outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=32, seed=1).fit(vectors.transform(training))
        pages = trees.transform(vectors.transform(with_suffix_odds(pages)))
        spelling = vector_to_array("probability")[1]
        weight = spelling * F.col("suffix_odds")
        pages = pages.withColumn("block_score", weight / (weight + 1 - spelling))
    else:
        pages = pages.withColumn("block_score", F.lit(0.0))
    training.unpersist()
    block = F.coalesce(F.col("label") == 1, F.col("block_score") >= 0.5)
    return pages.select(*columns, F.when(block, "block").otherwise("allow").alias("verdict"), "block_score")
