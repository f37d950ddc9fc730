"""The sentiment model: TF-IDF features and class-weighted boosted trees.

Vocabulary, idf and class weights are fitted on all training rows by Spark.
The trees grow on all rows too.  A round's trees need those of the rounds
before, so they grow where the rows are: in one task up to a stated number of
rows, beyond it in several tasks that share out the rows and whose sums are
averaged.  Scoring cleans text on the JVM, then finds terms and their leaves in
all trees for a whole Arrow batch at once, so it needs no shuffle and works in
streams as well.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import features as FX
from commentlens.operators.boosting import Growth, SparseRows, Trees, fit_trees
from commentlens.operators.lemmas import Lemmatizer
from commentlens.operators.normalize import with_normalized
from commentlens.tables import read_if_present

LABELS = (-1, 0, 1)
TREE_SCHEMA = ("tree int, feature array<bigint>, threshold array<float>, left array<bigint>, right array<bigint>, "
               "value array<double>, base array<double>")
_TREE_COLUMNS = ("feature", "threshold", "left", "right", "value")


@dataclass
class TrainParams:
    """Training settings; the defaults are the production model's.

    A task grows trees on about ``max_rows`` training rows at most; more rows
    are dealt out over several tasks by a hash of their id.
    """

    max_features: int = 10_000
    ngram_max: int = 3
    max_rows: int = 1_000_000
    growth: Growth = field(default_factory=Growth)

    def key(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_key(cls, key: str) -> "TrainParams":
        raw = json.loads(key)
        return cls(**raw | {"growth": Growth(**raw["growth"])})


@dataclass
class SentimentModel:
    """A fitted vocabulary with idf, the lemmas that lead to its words, and the trees."""

    vectorizer: FX.Vectorizer
    lemmas: dict[str, str]
    trees: Trees
    params: TrainParams = field(default_factory=TrainParams)

    def predict(self, df: DataFrame, text_col: str = "text", out: str = "sentiment",
                normalized: bool = False) -> DataFrame:
        """Add ``out`` in {-1, 0, 1} for every row; other columns pass through and null text counts as ''."""
        vectorizer, trees, lemmas = self.vectorizer, self.trees, None if normalized else self.lemmas

        def label(texts: pd.Series) -> pd.Series:
            sums = trees.sums(vectorizer.rows(texts, lemmas), len(vectorizer.terms))
            return pd.Series(np.array(LABELS, np.int32)[sums.argmax(axis=1)])

        labelled = F.pandas_udf(label, "int")
        text = F.coalesce(F.col(text_col), F.lit(""))
        staged = df.withColumn("__text", text) if normalized else with_normalized(df, text, "__text")
        return staged.withColumn(out, labelled("__text")).drop("__text")

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as tables in a new folder."""
        self.vectorizer.table(spark).write.parquet(f"{path}/vocabulary")
        spark.createDataFrame(sorted(self.lemmas.items()), "form string, lemma string").write.parquet(f"{path}/lemmas")
        base = self.trees.base.tolist()
        columns = [getattr(self.trees, c).tolist() for c in _TREE_COLUMNS]
        spark.createDataFrame([(k, *tree, base) for k, tree in enumerate(zip(*columns, strict=True))],
                              TREE_SCHEMA).write.parquet(f"{path}/trees")
        spark.createDataFrame([(self.params.key(),)], "params string").write.parquet(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        params = TrainParams.from_key(spark.read.parquet(f"{path}/params").first().params)
        vectorizer = FX.Vectorizer.from_table(spark.read.parquet(f"{path}/vocabulary"), params.ngram_max)
        lemmas = {r.form: r.lemma for r in spark.read.parquet(f"{path}/lemmas").collect()}
        return cls(vectorizer, lemmas, _trees(spark.read.parquet(f"{path}/trees")), params)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Whether a whole model is stored at ``path``: its settings are written last."""
        return read_if_present(spark, f"{path}/params") is not None


def _trees(table: DataFrame, n_together: int | None = None) -> Trees:
    """The trees of a model, a row each; the sums of every ``n_together`` that grew in one task are averaged."""
    rows = table.orderBy("tree").collect()
    bases = [r["base"] for r in rows[::n_together or len(rows)]]
    kinds = (np.int64, np.float32, np.int64, np.int64, float)
    columns = {c: np.array([r[c] for r in rows], kind) for c, kind in zip(_TREE_COLUMNS, kinds, strict=True)}
    return Trees(**columns | {"value": columns["value"] / len(bases)}, base=np.mean(bases, axis=0))


def fit_sentiment_model(train: DataFrame, lemmatizer: Lemmatizer, params: TrainParams | None = None,
                        text_col: str = "text", label_col: str = "category",
                        id_col: str = "line_no") -> SentimentModel:
    """Fit vocabulary, idf, class weights and trees on ``train``.

    ``train`` holds normalised text (null counts as '') and a label per row;
    everything is fitted on these rows only.  ``lemmatizer`` is what their text
    was normalised with.
    """
    params = params or TrainParams()
    rows = FX.spread(train.where(F.col(label_col).isin(*LABELS)).select(
        id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).alias("label")), id_col)
    rows = rows.checkpoint(eager=True)
    n_docs = rows.count()
    vocab = FX.fit_vocabulary(FX.extract_terms(rows, "text", id_col, params.ngram_max), params.max_features)
    vectorizer = FX.Vectorizer.from_table(FX.fit_idf(vocab, n_docs), params.ngram_max)
    if not vectorizer.terms:
        raise ValueError("the training rows hold no words")
    weights = {r["label"]: r["weight"] for r in FX.class_weights(rows, "label").collect()}
    n_parts = max(1, math.ceil(n_docs / params.max_rows))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = vectorizer.rows(batch["text"].to_pylist())
            lists = [pa.ListArray.from_arrays(pa.array(found.starts, pa.int32()), pa.array(a)) for a in (found.columns, found.values)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], *lists], names=["id", "label", "columns", "values"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by("id")
        labels = table["label"].to_numpy()
        starts = np.append(0, np.cumsum(pc.list_value_length(table["columns"]).to_numpy(), dtype=np.int64))
        found = SparseRows(starts, *(pc.list_flatten(table[c]).to_numpy() for c in ("columns", "values")))
        trees = fit_trees(found, labels - LABELS[0], np.array([weights[k] for k in labels.tolist()]), len(LABELS), params.growth)
        n, task = len(trees.feature), TaskContext.get().partitionId()
        columns = [pa.array(list(getattr(trees, c))) for c in _TREE_COLUMNS]
        yield pa.RecordBatch.from_arrays([pa.array(range(task * n, task * n + n), pa.int32()), *columns, pa.array([trees.base] * n)],
                                         names=["tree", *_TREE_COLUMNS, "base"])

    texts = rows.select(F.col(id_col).alias("id"), "text", F.col("label").cast("int").alias("label"))
    id_type = texts.schema["id"].dataType.simpleString()
    parts = texts.mapInArrow(weigh, f"id {id_type}, label int, columns array<bigint>, values array<float>").repartitionById(
        n_parts, F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int"))
    trees = _trees(parts.mapInArrow(grow, TREE_SCHEMA).checkpoint(eager=True), len(LABELS) * params.growth.rounds)
    words = sorted({w for term in vectorizer.terms for w in term.split(" ")})
    return SentimentModel(vectorizer, lemmatizer.relevant(words), trees, params)
