"""Phrases whose words occur together far more often than apart.

All phrases are counted by sorting suffixes: every place in the texts stands
for the words that follow it.  Suffixes are routed by their leading words, so
that all that begin alike meet in one task; there a multikey quicksort splits
them into smaller, equal and greater ones, word by word.  The size of an equal
part is the count of a phrase, and parts too small to hold a frequent phrase
are abandoned.  Leading words too common for one task are routed by more words,
and rare words end a suffix, since no frequent phrase holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.storage import stored

#: Words of a phrase at most, and occurrences at least.
MAX_WORDS, MIN_COUNT = 4, 30
#: Percentage of a phrase's occurrences within a longer one from which only the longer one is told.
CONTAINED = 80
PHRASES_PER_LANG = 2_000
#: Suffixes that meet in one task, about; and bytes of text that a task takes apart at once.
TASK_SUFFIXES, CHUNK_BYTES = 1_000_000, 4 << 20
#: Words of the sample of documents that tells which beginnings are common, about.
SAMPLE_WORDS = 2_000_000
#: Bits of the filter that tells rare words (8 MB).
FILTER_BITS = 1 << 26
#: Rows of a part that is split by all its words at once.
SMALL_PART = 8_192
#: Occurrences in the sample below which a beginning counts as not common.
MIN_SAMPLED = 20

#: Lower-cases A-Z, turns tabs into blanks and all ends of pieces into full stops, which no word holds.
END = b"."
_CLEAN = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_CLEAN = _CLEAN.translate(bytes.maketrans(b"\t,;:!?\n\v\f\r", b" " + END * 9))

_COUNTS = "lang string, words int, phrase binary, n long"
_ROUTED = "lang string, depth int, bucket long, words binary, suffixes binary, n binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, bool]]:
    """The words of texts (lang, text, sampled) of one language at a time: distinct ones, and their order.

    The first distinct word is END, which also follows every text.
    """
    def encoded(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        words = [END, *END.join([*texts, b""]).translate(_CLEAN).replace(END, b" . ").split(b" ")]
        told = pa.array(words, pa.binary()).dictionary_encode()
        order = told.indices.to_numpy()
        blank = told.dictionary.index(pa.scalar(b"", pa.binary())).as_py()
        return told.dictionary, order[order != blank] if blank >= 0 else order

    for batch in batches:
        kept: dict[tuple[str, bool], list[bytes]] = {}
        sizes: dict[tuple[str, bool], int] = {}
        for lang, text, sampled in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            key = (lang, sampled)
            kept.setdefault(key, []).append(text)
            sizes[key] = sizes.get(key, 0) + len(text)
            if sizes[key] >= CHUNK_BYTES:
                yield lang, *encoded(kept.pop(key)), sampled
                del sizes[key]
        for (lang, sampled), texts in kept.items():
            yield lang, *encoded(texts), sampled


def _suffixes(order: np.ndarray) -> np.ndarray:
    """The places of at least two words of a piece, each with MAX_WORDS words; END fills up those beyond the piece."""
    padded = np.concatenate([order, np.zeros(MAX_WORDS, order.dtype)])
    rows = np.stack([padded[k:k + len(order)] for k in range(MAX_WORDS)], axis=1)
    for k in range(1, MAX_WORDS):
        rows[rows[:, k - 1] == 0, k] = 0
    return rows[rows[:, 1] != 0]


def _distinct(rows: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of word numbers below ``n_words``, sorted, and how often each occurs."""
    width = rows.shape[1]
    if n_words**width < 2**63:  # a row fits one number
        places = n_words ** np.arange(width - 1, -1, -1, dtype=np.int64)
        keys, n = np.unique(rows @ places, return_counts=True)
        return keys[:, None] // places % n_words, n
    return np.unique(rows, axis=0, return_counts=True)


def _joined(words: pa.Array, rows: np.ndarray) -> pa.Array:
    """The words of each row, joined by blanks."""
    return pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in rows.T), pa.scalar(b" ", pa.binary()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of single words; and of longer beginnings in sampled documents."""
    def counted(lang: str, n_words: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(n)), pa.repeat(pa.scalar(n_words, pa.int32()), len(n)), phrases,
             pa.array(n, pa.int64())], names=["lang", "words", "phrase", "n"])

    for lang, words, order, sampled in _chunks(batches):
        n = np.bincount(order, minlength=len(words))
        n[0] = 0
        some = np.flatnonzero(n)
        yield counted(lang, 1, words.take(pa.array(some)), n[some])
        if sampled:
            rows = _suffixes(order)
            for k in range(2, MAX_WORDS + 1):
                beginnings, n = _distinct(rows[:, :k], len(words))
                yield counted(lang, k, _joined(words, beginnings), n)


def _hash_of(lang: str) -> int:
    """Where the checksums of the words of a language start."""
    return crc32(f"{lang} ".encode())


def _frequent_words(counts: DataFrame) -> np.ndarray:
    """A filter, as bytes of bits, that lets through at least the words of ``counts`` (lang, phrase)."""
    own = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b" "), "phrase")) % FILTER_BITS + 1
    blocks = counts.groupBy(F.bitmap_bucket_number(own).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("bits"))
    found = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in blocks.toLocalIterator():
        found[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _route(common: dict[str, dict[bytes, int]], frequent: np.ndarray, buckets: int):
    """Deal suffixes to buckets by as many leading words as it takes to make them uncommon."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for salt, (lang, words, order, _) in enumerate(_chunks(batches)):
            start = _hash_of(lang)
            hashes = np.fromiter((crc32(w, start) for w in words.to_pylist()), np.int64, len(words))
            bit = hashes % FILTER_BITS
            kept = (frequent[bit >> 3] >> (bit & 7) & 1).astype(bool)
            kept[0] = True
            words, hashes = words.filter(pa.array(kept)), hashes[kept].astype(np.uint64)
            order = np.where(kept, kept.cumsum() - 1, 0)[order]
            rows, n = _distinct(_suffixes(order), len(words))
            if not len(rows):
                continue
            # Walk down the common beginnings, each known by its number; -1 once a suffix has left them.
            own = {word: at for at, word in enumerate(words.to_pylist())}
            steps = _steps(common.get(lang, {}), own)
            depth, at = np.ones(len(rows), np.int32), np.zeros(len(rows), np.int64)
            key = hashes[rows[:, 0]]
            for k in range(MAX_WORDS):
                wanted = at * len(own) + rows[:, k]
                found = np.minimum(np.searchsorted(steps[0], wanted), len(steps[0]) - 1)
                at = np.where((at >= 0) & (steps[0][found] == wanted), steps[1][found], -1)
                more = at >= 0
                depth[more] += 1
                key[more] = key[more] * np.uint64(1_000_003) + (
                    hashes[rows[more, k + 1]] if k + 1 < MAX_WORDS else np.uint64(salt))
            bucket = (key % np.uint64(buckets)).astype(np.int64)

            sort = np.argsort(depth * np.int64(buckets) + bucket, kind="stable")
            rows, n, depth, bucket = rows[sort], n[sort].astype("<i8"), depth[sort], bucket[sort]
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(bucket) != 0) | (np.diff(depth) != 0)]))
            texts, blocks = np.array(list(own), object), []
            for a, b in zip(starts, np.append(starts[1:], len(rows)), strict=True):
                used = np.zeros(len(texts), bool)
                used[0] = used[rows[a:b]] = True
                blocks.append((b" ".join(texts[used]), (used.cumsum() - 1)[rows[a:b]].astype("<i4").tobytes(),
                               n[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(starts)), pa.array(depth[starts]), pa.array(bucket[starts]),
                 *(pa.array(c, pa.binary()) for c in zip(*blocks, strict=True))],
                names=["lang", "depth", "bucket", "words", "suffixes", "n"])

    return run


def _steps(common: dict[bytes, int], own: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The common beginnings made of ``own`` words: (beginning without its last word, last word) and the longer one."""
    found = []
    for phrase, number in common.items():
        before, _, last = phrase.rpartition(b" ")
        if last in own:
            found.append(((common[before] if before else 0) * len(own) + own[last], number))
    return tuple(np.array(sorted(found), np.int64).reshape(-1, 2).T) if found else (np.array([-1]), np.array([-1]))


def frequent_beginnings(rows: np.ndarray, n: np.ndarray, least: list[int]) -> Iterator[tuple[np.ndarray, int]]:
    """Beginnings of two or more words of ``rows``, and how often they occur.

    ``n`` tells how often each row occurs, ``least[k]`` how often a beginning
    of k + 1 words must; 0 stands for the end of a piece.  A multikey quicksort
    of pointers to the rows, word by word, that sorts small parts directly.
    """
    parts = [(np.arange(len(rows)), 0)]
    while parts:
        part, at = parts.pop()
        column = rows[part, at]
        if len(part) <= SMALL_PART:
            order = np.argsort(column, kind="stable")
            part, column = part[order], column[order]
            starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
            sizes = np.add.reduceat(n[part], starts)
            ends = np.append(starts[1:], len(part))
            equals = [(part[starts[k]:ends[k]], int(sizes[k]))
                      for k in np.flatnonzero((sizes >= least[at]) & (column[starts] != 0))]
        else:
            pivot = np.sort(column[[0, len(column) // 2, -1]])[1]
            less, equal = column < pivot, column == pivot
            for rest in (part[less], part[~(less | equal)]):
                if len(rest) and n[rest].sum() >= least[at]:
                    parts.append((rest, at))
            same = part[equal]
            size = int(n[same].sum())
            equals = [(same, size)] if pivot and size >= least[at] else []
        for same, size in equals:
            if at:
                yield rows[same[0], :at + 1], size
            if at + 1 < rows.shape[1]:
                parts.append((same, at + 1))


def _sort_suffixes(min_count: int):
    """Count the frequent phrases of a bucket.

    Shorter beginnings than those that it was routed by lie in several
    buckets, so they are told however seldom they occur in this one.
    """
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang, depth = key[0].as_py(), key[1].as_py()
        numbers, rows = {END: 0}, []
        for words, suffixes in zip(table["words"].to_pylist(), table["suffixes"].to_pylist(), strict=True):
            own = np.array([numbers.setdefault(w, len(numbers)) for w in words.split(b" ")], np.int32)
            rows.append(own[np.frombuffer(suffixes, "<i4")])
        n = np.frombuffer(b"".join(table["n"].to_pylist()), "<i8")
        least = [1 if k + 1 < depth else min_count for k in range(MAX_WORDS)]
        phrases, sizes = [], []
        for beginning, size in frequent_beginnings(np.concatenate(rows).reshape(-1, MAX_WORDS), n, least):
            phrases.append(beginning)
            sizes.append(size)
        told = list(numbers)
        return pa.table({"lang": pa.repeat(lang, len(sizes)),
                         "words": pa.array([len(p) for p in phrases], pa.int32()),
                         "phrase": pa.array([b" ".join(told[w] for w in p) for p in phrases], pa.binary()),
                         "n": pa.array(sizes, pa.int64())})

    return run


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each word and phrase of up to MAX_WORDS words occurs in the texts of a language.

    Returns lang, words (their number), phrase (joined by blanks) and n, for
    those with at least ``min_count`` occurrences; and for each language a row
    of words = 0 with the number of all its words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    n_words = size // 6 + 1
    share = min(1.0, SAMPLE_WORDS / n_words)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
                        (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).alias("sampled"))

    # Beginnings that would fill more than half a task; all others are rarer, so there are few of these.
    found = texts.mapInArrow(_count_words, _COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    counts = stored(found.where(F.col("n") >= F.when(F.col("words") == 1, 1).otherwise(MIN_SAMPLED)), "word-counts")
    many = F.when(F.col("words") == 1, TASK_SUFFIXES / 2).otherwise(F.greatest(
        F.lit(TASK_SUFFIXES / 2 * share), F.lit(MIN_SAMPLED)))
    common: dict[str, dict[bytes, int]] = {}
    for row in counts.where(F.col("n") >= many).orderBy("words").toLocalIterator():
        known, phrase = common.setdefault(row["lang"], {}), bytes(row["phrase"])
        if row["words"] == 1 or phrase.rpartition(b" ")[0] in known:
            known[phrase] = len(known) + 1

    single = counts.where("words = 1")
    frequent = _frequent_words(single.where(F.col("n") >= min_count))
    routed = texts.mapInArrow(_route(common, frequent, n_words // TASK_SUFFIXES + 1), _ROUTED)
    phrases = (routed.groupBy("lang", "depth", "bucket").applyInArrow(_sort_suffixes(min_count), _COUNTS)
               .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")))
    totals = single.groupBy("lang").agg(F.sum("n").alias("n")).select(
        "lang", F.lit(0).alias("words"), F.lit(b"").alias("phrase"), "n")
    return stored(single.union(phrases).where(F.col("n") >= min_count).union(totals)
                  .withColumn("phrase", F.col("phrase").cast("string")), "phrase-counts")


def _part(first: Column | int, length: Column | int) -> Column:
    """``length`` words of the array ``split``, from the ``first`` one on."""
    return F.array_join(F.slice("split", first, length), " ")


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_lang: int = PHRASES_PER_LANG) -> DataFrame:
    """The ``per_lang`` best phrases of each language of ``docs`` (lang, text).

    A phrase is cut in two where that gives the lowest score, 2,000,000 a /
    (l + r): a, l and r are the occurrences of the phrase and of its parts.
    Phrases that mostly occur within a longer one are left out.  Null
    languages are ``und``; null and empty texts have no words; other columns
    are ignored.  Returns lang, rank (from 1), phrase, a, l, r, n (words of
    the language) and score.
    """
    counts = count_phrases(docs, min_count)
    split = counts.where("words > 1").withColumn("split", F.split("phrase", " "))
    parts = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))

    cuts = split.select("lang", "words", "phrase", "split", "n", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    sides = cuts.select("lang", "phrase", "n", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), _part(1, F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("first"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("part"))))
        .alias("side")).select("*", "side.*")
    side = lambda first: F.max(F.when(F.col("first") == first, F.col("part_n")))
    big = lambda c: F.col(c).cast("decimal(20,0)")
    scored = (sides.join(parts, ["lang", "part"]).groupBy("lang", "phrase", "n", "k")
              .agg(side(True).alias("l"), side(False).alias("r"))
              .withColumns({"a": big("n"), "both": big("l") + big("r")})
              .withColumn("score", F.expr("(a * 2000000) div both"))
              .groupBy("lang", "phrase", F.col("n").alias("a"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    # Every shorter phrase within a longer one, and how often the most frequent such longer one occurs.
    within = F.array(*(F.struct(F.lit(first).alias("first"), F.lit(length).alias("length"))
                       for length in range(2, MAX_WORDS) for first in range(1, MAX_WORDS - length + 2)))
    covered = (split.select("lang", "words", "split", "n", F.explode(within).alias("at"))
               .where("at.length < words and at.first + at.length - 1 <= words")
               .groupBy("lang", _part(F.col("at.first"), F.col("at.length")).alias("phrase"))
               .agg(F.max("n").alias("longer")))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_lang)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
