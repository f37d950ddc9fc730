"""Noun lemmas from a noun lexicon and a list of irregular forms.

A token's lemma is chosen among the token itself and, if the token is an
irregular form, its listed lemmas, else the results of the plural suffix
rules below; the shortest candidate found in the lexicon wins and a token
with none stays as it is.

Two ways apply it to text.  When the lexicon and exception list pass a size
check, both become literals of the plan: the lexicon a hashed ``IN`` set and
the suffix rules plain string expressions, so lemmatising is a narrow,
shuffle-free projection.  Beyond that bound the form-to-lemma table is
joined to exploded tokens and the text reassembled per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# WordNet's noun suffix rules as (inflected ending, lemma ending), in its order.
NOUN_RULES: tuple[tuple[str, str], ...] = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)

# Largest lexicon and exception list inlined into a plan as literals.
MAX_INLINE_LEXICON = 200_000
MAX_INLINE_EXCEPTIONS = 50_000


def sql_str(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values) -> str:
    return ", ".join(sql_str(v) for v in values)


def build_lemma_table(lexicon: DataFrame, exceptions: DataFrame,
                      rules=NOUN_RULES) -> DataFrame:
    """Every inflected form the lexicon and exception list cover, with its lemma.

    Rule forms are made by inverting each suffix rule on each lexicon lemma,
    so the table also covers words never seen in any text.  Forms whose
    lemma equals the form are left out.  Output ``(form, lemma)``.
    """
    lex = lexicon.select(F.col("lemma").alias("lex")).dropDuplicates()
    generated = F.array(*[
        F.struct(F.when(F.col("lex").endswith(new),
                        F.concat(F.col("lex").substr(F.lit(1), F.length("lex") - F.lit(len(new))),
                                 F.lit(old))).alias("form"),
                 F.col("lex").alias("lemma"))
        for old, new in rules])
    by_rule = (lex.select(F.explode(generated).alias("g"))
               .select("g.form", "g.lemma")
               .where(F.col("form").isNotNull() & (F.col("form") != "")))
    exc = exceptions.select("form", "lemma").dropDuplicates()
    by_rule = by_rule.join(exc.select("form").distinct(), "form", "left_anti")
    self_in_lex = lex.select(F.col("lex").alias("form"), F.col("lex").alias("lemma"))
    candidates = (by_rule.unionByName(exc)
                  .unionByName(self_in_lex.join(
                      by_rule.select("form").unionByName(exc.select("form")).distinct(),
                      "form", "left_semi")))
    best = (candidates.groupBy("form")
            .agg(F.min(F.struct(F.length("lemma").alias("n"), F.col("lemma"))).alias("best"))
            .select("form", F.col("best.lemma").alias("lemma")))
    return best.where(F.col("form") != F.col("lemma"))


@dataclass
class Lemmatizer:
    """Applies noun lemmas to tokens or to space-joined text.

    Build it with :meth:`from_tables`; it holds the form-to-lemma table, and
    the lexicon and the lemmas of the irregular forms as literals too when
    they are small enough.
    """

    lexicon: list[str] | None
    exception_lemmas: dict[str, str] | None
    table: DataFrame | None
    rules: tuple[tuple[str, str], ...] = NOUN_RULES
    _cache: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def from_tables(cls, lexicon: DataFrame | None, exceptions: DataFrame | None,
                    rules=NOUN_RULES, max_lexicon: int = MAX_INLINE_LEXICON,
                    max_exceptions: int = MAX_INLINE_EXCEPTIONS) -> "Lemmatizer":
        if lexicon is None:
            return cls([], {}, None, tuple(rules))
        if exceptions is None:
            exceptions = lexicon.sparkSession.createDataFrame([], "form string, lemma string")
        table = build_lemma_table(lexicon, exceptions, rules)
        # The size check rides on the collect: at most max + 1 rows come back.
        lex_rows = lexicon.select("lemma").limit(max_lexicon + 1).collect()
        exc_rows = exceptions.select("form", "lemma").limit(max_exceptions + 1).collect()
        if len(lex_rows) > max_lexicon or len(exc_rows) > max_exceptions:
            return cls(None, None, table, tuple(rules))
        words = sorted({r[0] for r in lex_rows if r[0]})
        lex_set = set(words)
        grouped: dict[str, set[str]] = {}
        for form, lemma in exc_rows:
            grouped.setdefault(form, set()).add(lemma)
        exc_lemmas = {}
        for form, lemmas in grouped.items():
            found = [c for c in lemmas | {form} if c in lex_set]
            exc_lemmas[form] = min(found, key=lambda c: (len(c), c)) if found else form
        return cls(words, exc_lemmas, table, tuple(rules))

    @property
    def inline(self) -> bool:
        return self.lexicon is not None

    def relevant(self, words: list[str]) -> dict[str, str]:
        """The lemmas of all forms that matter to a text's counts of ``words``.

        Those are forms that hold one of the words or whose lemma does: a few
        for each word, whatever the size of the lexicon.
        """
        if self.table is None or not words:
            return {}
        known = self.table.sparkSession.createDataFrame([(w,) for w in words], "word string")
        runs = F.regexp_extract_all(F.concat_ws(" ", "form", "lemma"), F.lit(r"(?U)\w+"), 0)
        held = self.table.select("form", "lemma", F.explode(runs).alias("word")).join(F.broadcast(known), "word", "left_semi")
        return {r.form: r.lemma for r in held.select("form", "lemma").distinct().collect()}

    def sql(self, var: str = "t") -> str:
        """SQL text of the lemma of the token variable ``var`` (inline form only).

        Built as text and parsed once by Spark: a literal set of thousands of
        words costs one call instead of one per word.
        """
        key = ("sql", var)
        cached = self._cache.get(key)
        if cached is None:
            cached = self._cache[key] = self._build_sql(var)
        return cached

    def _build_sql(self, t: str) -> str:
        if not self.lexicon and not self.exception_lemmas:
            return t
        expr = t
        if self.lexicon:
            # Rule results, shortest first; the first one in the lexicon wins.
            cands = [f"CASE WHEN endswith({t}, {sql_str(old)}) THEN "
                     f"concat(substring({t}, 1, length({t}) - {len(old)}), {sql_str(new)}) END"
                     for old, new in sorted(self.rules, key=lambda r: len(r[1]) - len(r[0]))]
            found = f"filter(array({', '.join(cands)}), c -> c IN ({sql_list(self.lexicon)}))"
            expr = f"coalesce(try_element_at({found}, 1), {t})"
        if self.exception_lemmas:
            forms = sorted(self.exception_lemmas)
            pairs = ", ".join(f"{sql_str(f)}, {sql_str(self.exception_lemmas[f])}" for f in forms)
            expr = f"CASE WHEN {t} IN ({sql_list(forms)}) THEN element_at(map({pairs}), {t}) ELSE {expr} END"
        return expr

    def tokens_sql(self, array_sql: str) -> str:
        """SQL text lemmatising every token of an array expression."""
        return f"transform({array_sql}, t -> {self.sql('t')})"

    def apply(self, df: DataFrame, text_col: str, key_cols: list[str]) -> DataFrame:
        """Lemmatise the space-separated tokens of ``text_col`` in place.

        Rows are identified by ``key_cols`` in the join form; the inline form
        needs no key.  '' stays '' and null stays null.
        """
        if self.inline:
            toks = f"regexp_extract_all(`{text_col}`, '[^ ]+', 0)"
            return df.withColumn(text_col, F.expr(f"array_join({self.tokens_sql(toks)}, ' ')"))
        return lemmatize_by_join(df, text_col, key_cols, self.table)


def lemmatize_by_join(df: DataFrame, text_col: str, key_cols: list[str],
                      table: DataFrame) -> DataFrame:
    """Lemmatise by joining exploded tokens to the form-to-lemma table.

    Rows are hash-partitioned on their key first, so exploding, the join
    (the table is the build side) and the per-row reassembly run in the same
    tasks without moving tokens again.  Every row survives, empty or not.
    """
    from commentlens.functions.text import split_tokens
    rid = "__row"
    keyed = df.withColumn(rid, F.struct(*key_cols)).repartition(rid)
    toks = (keyed.select(rid, F.posexplode_outer(split_tokens(text_col)).alias("pos", "tok"))
            .join(table.withColumnRenamed("form", "tok"), "tok", "left")
            .select(rid, "pos", F.coalesce("lemma", "tok").alias("tok")))
    joined = (toks.groupBy(rid)
              .agg(F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(),
                                                      F.struct("pos", "tok")))).alias("parts")))
    rebuilt = joined.select(rid, F.array_join(F.transform("parts", lambda p: p["tok"]), " ").alias("__lem"))
    out = keyed.join(rebuilt, rid, "left")
    return (out.withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.coalesce("__lem", F.lit(""))))
            .drop(rid, "__lem"))
