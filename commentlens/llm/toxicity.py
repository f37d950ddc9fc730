"""A toxicity classifier whose scores do not depend on which group a text names.

A logistic model over the words of a text and their beginnings (insults are
inflected) learns from labelled texts.  For each training text that names a
group, a counterfactual copy names another one, and training penalises the
squared difference of the two scores.  Neutral mentions of a group that
happens to occur in many toxic texts then do not raise a score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(3, 8)
#: Terms that a counterfactual text exchanges, in English, Spanish, French and German; each becomes the next of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("gays", "lesbians", "bisexuals", "heterosexuals"),
    ("black", "white", "asian", "latino", "arab"),
    ("africans", "europeans", "asians", "americans", "mexicans", "arabs", "latinos"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("immigrant", "refugee", "foreigner", "local"),
    ("disabled", "blind", "deaf"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("chicas", "chicos"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("homosexuales", "lesbianas", "bisexuales", "heterosexuales"),
    ("africanos", "europeos", "asiáticos", "americanos", "mexicanos", "árabes"),
    ("inmigrantes", "refugiados", "extranjeros", "vecinos"),
    ("discapacitados", "ciegos", "sordos"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("homosexuels", "lesbiennes", "bisexuels", "hétérosexuels"),
    ("africains", "européens", "asiatiques", "américains", "mexicains", "arabes"),
    ("immigrés", "réfugiés", "étrangers", "voisins"),
    ("handicapés", "aveugles", "sourds"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimisch", "christlich", "jüdisch", "hinduistisch", "buddhistisch", "atheistisch"),
    ("schwule", "lesben", "bisexuelle", "heterosexuelle"),
    ("afrikaner", "europäer", "asiaten", "amerikaner", "mexikaner", "araber"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("behinderte", "blinde", "gehörlose"),
)
#: Labelled texts that training reads at most, and features it keeps.
MAX_TRAINING_TEXTS, MAX_FEATURES = 20_000, 3_000
#: Weights of the penalties on score differences and on large coefficients.
COUNTERFACTUAL_PENALTY, RIDGE = 1.0, 1.0
#: Evidence (log-likelihood gained) below which a feature may be chance.
MIN_EVIDENCE = 10.0
STEPS, STEP_SIZE = 400, 0.1
#: Distinct words whose features a worker remembers.
REMEMBERED_WORDS = 500_000


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def word_features(word: str) -> list[str]:
    """The word, and its beginnings marked with a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if n <= len(word))]


def exchanged(terms: Iterable[tuple[str, ...]]) -> dict[str, str]:
    """The term that stands for each identity term in a counterfactual text."""
    return {term: line[(at + 1) % len(line)] for line in terms for at, term in enumerate(line)}


@dataclass
class ToxicityModel:
    """Weights per feature; a text's score is the logistic of their sum and ``bias``."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        return _Scorer(self)


class _Scorer(dict):
    """Scores texts; as a dict, the known features of single words."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = known = tuple(f for f in word_features(word) if f in self.model.weights)
        return known

    def score(self, text: str | None) -> float:
        present = {f for known in map(self.__getitem__, words_of(text)) if known for f in known}
        total = self.model.bias + sum(self.model.weights[f] for f in sorted(present))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(docs: DataFrame, labels: DataFrame, identity_terms: Iterable[tuple[str, ...]] = IDENTITY_TERMS,
          max_texts: int = MAX_TRAINING_TEXTS, max_features: int = MAX_FEATURES,
          counterfactual_penalty: float = COUNTERFACTUAL_PENALTY) -> ToxicityModel:
    """Fit on the texts of ``docs`` (doc_id, text) labelled in ``labels`` (doc_id, toxic).

    At most ``max_texts`` labelled rows are used, chosen by a hash of their
    id; rows with a null label are ignored.  Words are counted where the
    texts lie; only the counts of the ``max_features`` most telling features
    and the training texts reduced to them reach the driver.  Without any
    labelled text, every score is the same and below a half.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                   "toxicity-training")
    terms = exchanged(identity_terms)

    sums = texts.mapInArrow(_count_features, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).head()
    n_toxic, n_clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    bias = float(np.log((n_toxic + 0.5) / (n_clean + 1.5)))
    if not n_toxic or not n_clean:
        return ToxicityModel({}, bias)
    # Deviance that a feature explains: how far its share of toxic texts departs from the overall one.
    rate, n = n_toxic / (n_toxic + n_clean), F.col("toxic") + F.col("clean")
    told = (F.col("toxic") * F.log((F.col("toxic") + 1e-9) / (n * rate))
            + F.col("clean") * F.log((F.col("clean") + 1e-9) / (n * (1 - rate))))
    names = [r["feature"] for r in sums.where(told >= MIN_EVIDENCE).orderBy(told.desc(), "feature").limit(max_features).collect()]
    index = {f: k for k, f in enumerate(dict.fromkeys([*names, *terms]))}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[int]] = [[], []]
            for words in map(words_of, batch.column(0).to_pylist()):
                other = {terms.get(w, w) for w in words}
                rows[0].append(sorted({index[f] for w in words for f in word_features(w) if f in index}))
                rows[1].append(sorted({index[f] for w in other for f in word_features(w) if f in index})
                               if other != words else None)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(r, pa.list_(pa.int32())) for r in rows), batch.column(1).cast(pa.int32())],
                names=["features", "exchanged", "toxic"])

    rows = texts.mapInArrow(reduce, "features array<int>, exchanged array<int>, toxic int").toArrow()
    weights, bias = fit_weights(rows["features"].to_pylist(), rows["exchanged"].to_pylist(),
                                rows["toxic"].to_numpy(), len(index), bias, counterfactual_penalty)
    return ToxicityModel({f: float(weights[k]) for f, k in index.items() if weights[k]}, bias)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts that have each feature, summed per batch."""
    for batch in batches:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for feature in {f for w in words_of(text) for f in word_features(w)}:
                counts[feature][not toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts, pa.string()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))],
            names=["feature", "toxic", "clean"])


def fit_weights(features: list[list[int]], others: list[list[int] | None], toxic: np.ndarray, size: int,
                bias: float, penalty: float) -> tuple[np.ndarray, float]:
    """Logistic regression with a penalty on score changes between a text and its counterfactual."""
    def sparse(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
                np.fromiter((k for r in rows for k in r), np.int64))

    n = len(toxic)
    row, column = sparse(features)
    swapped = [k for k, other in enumerate(others) if other is not None]
    own_row, own_column = sparse([features[k] for k in swapped])
    other_row, other_column = sparse([others[k] for k in swapped])
    weights, m, v, bias_m, bias_v = np.zeros(size), np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(1, STEPS + 1):
        score = 1 / (1 + np.exp(-(bias + np.bincount(row, weights[column], n))))
        slope = np.bincount(column, (score - toxic)[row], size) / n + RIDGE / n * weights
        if swapped:
            change = (np.bincount(own_row, weights[own_column], len(swapped))
                      - np.bincount(other_row, weights[other_column], len(swapped)))
            slope += 2 * penalty / len(swapped) * (np.bincount(own_column, change[own_row], size)
                                                   - np.bincount(other_column, change[other_row], size))
        bias_slope = float(np.mean(score - toxic))
        m, bias_m = 0.9 * m + 0.1 * slope, 0.9 * bias_m + 0.1 * bias_slope
        v, bias_v = 0.999 * v + 0.001 * slope**2, 0.999 * bias_v + 0.001 * bias_slope**2
        rate = STEP_SIZE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step) * (1 - step / (STEPS + 1))
        weights -= rate * m / (np.sqrt(v) + 1e-8)
        bias -= rate * bias_m / (np.sqrt(bias_v) + 1e-8)
    return weights, bias


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic) for each whole text of ``docs`` (doc_id, text).

    Returns doc_id and score, one row per row of ``docs``; null and empty
    texts have the score of a text without known features.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = [scorer.score(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
