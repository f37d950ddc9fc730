"""Finding benchmark questions and answers inside training documents.

Benchmark items are lower-cased and reduced to words.  A document word counts
as a hit if it lies in ``WINDOW_WORDS`` consecutive words of an item, or in the
whole of a shorter item.  Each such window holds one whole seed if items are
cut into seeds of half its length, so one Aho-Corasick automaton of the seeds
(a seventh of the size that all windows would take) scans each document once.
Where it finds a seed, the windows around it are looked up.  Matches map back
to places in the original text.

A large benchmark is taken in blocks, one Spark job after another, so that
neither a worker nor the driver ever holds more than one block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import blake2b

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from commentlens.llm.storage import stored

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many lies in a match.
WORDS_PER_HIT = 20
#: Benchmark text that one automaton holds, about; it takes some hundred times as much memory.
BLOCK_BYTES = 4_000_000
#: Longer items are cut, so that blocks are of like size.
PIECE_WORDS = 10_000

#: Words are letters, digits and everything beyond ASCII; upper case becomes lower case.
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
NORMAL = bytes(c if WORD.fullmatch(bytes([c])) else 32 for c in bytes(range(256)).lower())

_RUNS, _MATCHES = pa.list_(pa.list_(pa.int32())), "runs array<array<int>>, item_ids array<string>"

_matchers: dict[int, Matcher] = {}


@dataclass
class Matcher:
    """The seeds of some items and the windows that confirm them."""

    window: int
    seeds: ahocorasick.Automaton = field(default_factory=ahocorasick.Automaton)
    #: The items of each window, and of each whole item that is shorter.
    owners: dict[bytes, tuple[str | None, ...]] = field(default_factory=dict)

    @property
    def seed_words(self) -> int:
        return (self.window + 1) // 2

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Runs of matched words (first, end) in ``words``, and the ids of the items they come from."""
        text = f" {b' '.join(words).decode('latin-1')} "
        runs: list[list[int]] = []
        found: set[str | None] = set()
        seen = at = unchecked = 0  # seen: spaces before ``at``; a match ends with the space after its last word
        for last, (length, is_seed, is_item) in self.seeds.iter(text) if len(self.seeds) else ():
            seen += text.count(" ", at, last)
            at = last
            if is_item:
                found.update(self.owners[b" ".join(words[seen - length:seen])])
                runs.append([seen - length, seen])
            if is_seed:
                for first in range(max(unchecked, seen - self.window), min(seen - length, len(words) - self.window) + 1):
                    if ids := self.owners.get(b" ".join(words[first:first + self.window])):
                        found.update(ids)
                        runs.append([first, first + self.window])
                unchecked = max(unchecked, seen - length + 1)
        return merge_runs(runs), found - {None}


def build_matcher(items: list[Row], window: int = WINDOW_WORDS) -> Matcher:
    """A matcher for ``items`` (item_id, text); bytes stand as characters of the same code."""
    matcher = Matcher(window)
    patterns: dict[bytes, tuple[int, bool, bool]] = {}
    for item_id, text in items:
        words = bytes(text or b"").translate(NORMAL).split()
        owner = (item_id,)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            key = b" ".join(words[at:at + window])
            known = matcher.owners.setdefault(key, owner)
            if item_id not in known:
                matcher.owners[key] = (*known, item_id)
        step = matcher.seed_words if len(words) >= window else max(1, len(words))
        for at in range(0, len(words) - step + 1, step):
            key = b" ".join(words[at:at + step])
            _, is_seed, is_item = patterns.get(key, (step, False, False))
            patterns[key] = (step, is_seed or len(words) >= window, is_item or len(words) < window)
    for key, kind in patterns.items():
        matcher.seeds.add_word(f" {key.decode('latin-1')} ", kind)
    matcher.seeds.make_automaton()
    return matcher


def merge_runs(runs: list[list[int]]) -> list[list[int]]:
    """Join runs that touch or overlap: (first, end), or (first, end, start, stop) with places in the text."""
    merged: list[list[int]] = []
    for run in sorted(runs):
        if not merged or run[0] > merged[-1][1]:
            merged.append(list(run))
        elif run[1] > merged[-1][1]:
            merged[-1][1::2] = run[1::2]
    return merged


def with_places(text: bytes, runs: list[list[int]]) -> list[list[int]]:
    """Add to each word run where it starts and stops in the original text, in characters."""
    if not runs:
        return []
    places = [m.span() for m in WORD.finditer(text.lower())]
    return [[first, end, len(text[:places[first][0]].decode("utf-8", "replace")),
             len(text[:places[end - 1][1]].decode("utf-8", "replace"))] for first, end in runs]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in every whole text of ``docs``.

    Returns doc_id, n_words, n_hit (words inside a match), item_ids (sorted,
    distinct), spans (start and end character of each matched run in the
    original text) and contaminated, one row per row of ``docs``.  A null text
    has no words; items without words match nothing, items that share an id
    count as one, and items without an id mark words but are not listed.
    Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).head()[0]
    blocks = 1 + size // block_bytes
    pieces = items.mapInArrow(_cut(window, PIECE_WORDS), "item_id string, text binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts, passes = docs.select("doc_id", F.col("text").cast("binary").alias("text")), []
    for block in range(blocks):
        part = pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = texts.mapInArrow(_scanner(part, window), f"doc_id {kind}, n_words long, digest binary, {_MATCHES}")
        if blocks > 1:
            found = stored(found if block == 0 else found.where("size(runs) > 0"), "benchmark-matches")
        passes.append(found)
    found = passes[0]
    if blocks > 1:
        matches = reduce(DataFrame.union, [p.where("size(runs) > 0").select("digest", "runs", "item_ids") for p in passes])
        # Equal texts have equal matches, so a set holds one entry per block at most.
        matches = matches.groupBy("digest").agg(
            F.flatten(F.collect_set("runs")).alias("runs"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
        none = [F.coalesce(c, F.array().cast(matches.schema[c].dataType)).alias(c) for c in ("runs", "item_ids")]
        found = found.select("doc_id", "n_words", "digest").join(
            matches.mapInArrow(_merge, f"digest binary, {_MATCHES}"), "digest", "left").select("doc_id", "n_words", *none)
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    spans = F.transform("runs", lambda run: F.struct(run[2].alias("start"), run[3].alias("end")))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "item_ids", spans.alias("spans")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words")))


def _cut(window: int, size: int):
    """Cut items of more than ``size`` words so that every window lies in one of their pieces."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = (text or b"").translate(NORMAL).split()
                starts = range(0, max(1, len(words) - window + 1), size)
                pieces = [b" ".join(words[at:at + size + window - 1]) for at in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id] * len(pieces), pa.string()), pa.array(pieces, pa.binary())], names=["item_id", "text"])

    return cut


def _scanner(items: list[Row], window: int):
    """Scan batches of texts for one block of items."""
    key = hash((window, *items))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _matchers:
            _matchers.clear()
            _matchers[key] = build_matcher(items, window)
        matcher = _matchers[key]
        for batch in batches:
            counts, digests, runs, item_ids = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = (text or b"").translate(NORMAL).split()
                matched, ids = matcher.scan(words)
                counts.append(len(words))
                digests.append(blake2b(text or b"", digest_size=16).digest())
                runs.append(with_places(text, matched))
                item_ids.append(sorted(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(runs, _RUNS), pa.array(item_ids, pa.list_(pa.string()))],
                names=["doc_id", "n_words", "digest", "runs", "item_ids"])

    return scan_batches


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs that different blocks found in a text."""
    for batch in batches:
        runs = pa.array([merge_runs(r) for r in batch.column(1).to_pylist()], _RUNS)
        yield pa.RecordBatch.from_arrays([batch.column(0), runs, batch.column(2)], names=["digest", "runs", "item_ids"])
