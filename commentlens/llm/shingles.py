"""Hashed word shingles of whole texts, and PartEnum signatures of such sets.

Two sets whose Jaccard similarity is 3/4 or more differ in at most a seventh
of their summed sizes.  Sets are put in bands of similar size, each with a
fixed partition of the hash domain into slightly more parts than two similar
sets of the band can differ in; they then agree on a whole part, and so share
a signature.  Very small sets instead enumerate their large subsets, one of
which is the intersection with any similar set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, pairwise

import numpy as np

SHINGLE_WORDS = 5
#: Text hashed at once; longer texts are cut at white space.
GROUP_BYTES = 1 << 20
#: Lower-cases ASCII letters and makes all white space a space.
NORMAL = bytes(32 if 9 <= c <= 13 else c for c in bytes(range(256)).lower())

_odd = (np.random.default_rng(7).integers(1 << 62, size=SHINGLE_WORDS + 5, dtype=np.uint64) << np.uint64(1)) + np.uint64(1)
WORD_FACTORS, LENGTH_FACTOR = _odd[:SHINGLE_WORDS], _odd[SHINGLE_WORDS]
VALUE_FACTOR, PART_FACTOR, BAND_FACTOR, BASE = _odd[SHINGLE_WORDS + 1:]
BYTE_VALUES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the 0, 1, 2, ... and the inverses, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)], dtype=np.uint64) for b in (BASE, inverse))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of normalised ``data`` start, and their hashes."""
    codes = np.frombuffer(b" " + data + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(codes == 32))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(1 << max(16, len(data).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[codes[1:-1]] * powers[:len(data)], dtype=np.uint64)]
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts])


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text cut at spaces into pieces of about GROUP_BYTES."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + GROUP_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than a shingle has one for all its words; a null
    text or one without words has none.
    """
    texts = [(t or b"").translate(NORMAL) for t in texts]
    group: list[bytes] = []
    for k, text in enumerate(texts):
        group.append(text)
        if k + 1 == len(texts) or sum(map(len, group)) + len(texts[k + 1]) > GROUP_BYTES:
            if len(text) > GROUP_BYTES and len(group) == 1:
                words = np.concatenate([_word_hashes(p)[1] for p in _pieces(text)])
                bounds = np.array([0, len(words)])
            else:
                starts, words = _word_hashes(b" ".join(group))
                bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in group)]))
            yield from _sets(words, bounds)
            group = []


def _sets(words: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Shingle sets of the texts whose words lie between the bounds."""
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    whole = mix(sum((words[k:k + count] * f for k, f in enumerate(WORD_FACTORS)), np.zeros(count, np.uint64)))
    for first, end in pairwise(bounds.tolist()):
        if end - first >= SHINGLE_WORDS:
            yield np.unique(whole[first:end - SHINGLE_WORDS + 1])
        elif first == end:
            yield np.empty(0, np.uint64)
        else:
            part = words[first:end]
            yield mix(np.array([part.size], np.uint64) * LENGTH_FACTOR
                      + np.sum(part * WORD_FACTORS[:part.size], dtype=np.uint64))


def _band_ends(first: int = 11, last: int = 1 << 31) -> list[int]:
    """Largest set size of each band; a set is similar to none beyond the next band."""
    ends = [first]
    while ends[-1] < last:
        ends.append(ends[-1] * 4 // 3)
    return ends


BAND_ENDS = _band_ends()
#: Parts per band: more than similar sets differ in, even less those that happen to be empty.
BAND_PARTS = [int(0.3 * end + 1.3 * end**0.5) + 1 for end in BAND_ENDS]


@lru_cache(None)
def _removals(size: int) -> np.ndarray:
    """All choices of at most a quarter of ``size`` elements, as rows of 0 and 1."""
    chosen = [c for n in range(size // 4 + 1) for c in combinations(range(size), n)]
    rows = np.zeros((len(chosen), size), np.uint64)
    for row, c in zip(rows, chosen, strict=True):
        row[list(c)] = 1
    return rows


def signatures(hashes: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """PartEnum signatures of a shingle set, for its size band and the next.

    Each comes with the least number of the set's signatures that any
    similar set of that band shares; 0 if nothing but one is certain.
    """
    size = len(hashes)
    own = int(np.searchsorted(BAND_ENDS, size))
    values = mix(hashes * VALUE_FACTOR)
    found = []
    for band in range(own, own + 1 + (size * 4 // 3 > BAND_ENDS[own])):
        if band == 0:
            kept = np.sum(values, dtype=np.uint64) - (_removals(size) * values).sum(axis=1, dtype=np.uint64)
            found.append((mix(kept), 0))
            continue
        # Hashes are sorted, so the parts of the domain are stretches of the set.
        part = ((hashes >> np.uint64(32)) * np.uint64(BAND_PARTS[band])) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        place = part[first] * PART_FACTOR + np.array([band], np.uint64) * BAND_FACTOR
        found_here = mix(np.add.reduceat(values, first) + place)
        shared = len(first) - (size + BAND_ENDS[band]) // 7
        if shared <= 0:  # similar sets might agree on nothing but empty parts
            found_here = np.r_[found_here, mix(np.array([band], np.uint64) * BAND_FACTOR)]
        found.append((found_here, max(0, shared)))
    return found
