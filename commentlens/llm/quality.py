"""A quality classifier: boosted trees over statistics of whole documents.

Each document becomes a row of numbers that say how its text is made up, such
as shares of capitals and symbols, repeated words and lengths of lines.  Trees
are grown on histograms of those numbers, and stored as flat arrays in which
the children of node k are 2k + 1 and 2k + 2.  Scoring walks all trees for all
documents of a batch at once, level by level.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.storage import stored

#: Labelled texts that training reads at most.
MAX_TRAINING_TEXTS = 20_000
TREES, DEPTH, BINS, LEARNING_RATE = 80, 4, 64, 0.15
#: Weight of the penalty on leaf values, and the least weight of rows in a leaf.
RIDGE, MIN_LEAF_WEIGHT = 1.0, 2.0

#: Characters whose shares of a text's bytes are statistics.
CHARACTERS = {
    "capitals": string.ascii_uppercase, "letters": string.ascii_letters, "digits": string.digits,
    "blanks": " \t", "stops": ".!?", "commas": ",;:", "exclamations": "!", "bars": "|", "markup": "<>{}[]=/\\_",
    "symbols": "#$%&*@^~+", "quotes": "\"'()-", "lines": "\n",
}
STATISTICS = [*CHARACTERS, "length", "words", "word_length", "distinct_words", "repeated_neighbours",
              "capital_words", "longest_word", "distinct_lines", "line_length"]


def text_statistics(text: str | None) -> list[float]:
    """The numbers of STATISTICS for a whole text; all are 0 for null and empty ones."""
    data = (text or "").encode("utf-8", "surrogatepass")
    size = len(data) or 1
    shares = [(len(data) - len(data.translate(None, kinds.encode()))) / size for kinds in CHARACTERS.values()]
    words, lines = data.split(), data.split(b"\n") if data else []
    n = len(words) or 1
    return [*shares, np.log1p(len(data)), np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, sum(map(bytes.isupper, words)) / n,
            max(map(len, words), default=0), len(set(lines)) / (len(lines) or 1), len(data) / (len(lines) or 1)]


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth as arrays; a score is the logistic of their leaves' sum and ``bias``.

    A row goes to the right child of a node where its ``features[tree, node]``
    exceeds ``thresholds[tree, node]``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        at = np.arange(len(rows))[:, None]
        inner = self.features.shape[1]
        while len(trees) and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (rows[at, self.features[trees, node]] > self.thresholds[trees, node])
        total = self.bias + self.leaves[trees, node - inner].sum(axis=1) if len(trees) else np.full(len(rows), self.bias)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def grow_trees(rows: np.ndarray, good: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Fit boosted trees to ``good`` (0 or 1) by Newton steps on histograms of the columns of ``rows``."""
    n, width = rows.shape
    rate = (good.sum() + 0.5) / (n + 1)
    bias, inner = float(np.log(rate / (1 - rate))), 2**depth - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), bias)
    if not 0 < good.sum() < n:
        return model
    edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(width)]
    bins = np.stack([np.searchsorted(e, rows[:, k], side="left") for k, e in enumerate(edges)], axis=1)
    cells = bins + np.arange(width) * BINS
    total = np.full(n, bias)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = good - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            place = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            sums = [np.bincount(place, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS)
                    .cumsum(axis=2) for v in (slope, weight)]
            (left_g, left_w), (all_g, all_w) = sums, (s[:, :, -1:] for s in sums)
            right_g, right_w = all_g - left_g, all_w - left_w
            gain = left_g**2 / (left_w + RIDGE) + right_g**2 / (right_w + RIDGE) - all_g**2 / (all_w + RIDGE)
            gain[(left_w < MIN_LEAF_WEIGHT) | (right_w < MIN_LEAF_WEIGHT)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                feature, cut = divmod(int(best[k]), BINS)
                if gain[k, feature, cut] > 1e-9 and cut < len(edges[feature]):
                    model.features[tree, first + k] = feature
                    model.thresholds[tree, first + k] = edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(n), model.features[tree, node]] > model.thresholds[tree, node])
        leaf = node - inner
        step = LEARNING_RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + RIDGE)
        model.leaves[tree] = step
        total += step[leaf]
    return model


def _statistics_of(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts.to_pylist()], float).reshape(-1, len(STATISTICS))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> BoostedTrees:
    """Fit on the texts of ``docs`` (doc_id, text) labelled in ``labels`` (doc_id, quality: 1 good, 0 poor).

    At most ``max_texts`` labelled rows are used, chosen by a hash of their id;
    rows with a null label are ignored.  Statistics are taken where the texts
    lie, and only they reach the driver.  Without texts of both labels, every
    document gets the same score.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _statistics_of(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.list_(pa.float64())), batch.column(1)],
                                             names=["numbers", "quality"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = stored(texts.select("text", F.col("quality").cast("int")).mapInArrow(
        measure, "numbers array<double>, quality int"), "quality-training").orderBy("numbers", "quality").toArrow()
    numbers = np.array(rows["numbers"].to_pylist(), float).reshape(-1, len(STATISTICS))
    return grow_trees(numbers, rows["quality"].to_numpy().astype(float))


def score_texts(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) for each whole text of ``docs`` (doc_id, text).

    Returns doc_id and score, one row per row of ``docs``; null texts score as
    empty ones.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_statistics_of(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
