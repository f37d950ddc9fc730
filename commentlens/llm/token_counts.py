"""Token counts from a byte-level merge vocabulary compiled to a transducer.

The tokenizer becomes a deterministic finite-state transducer over bytes whose
transitions carry the change in the number of tokens.  After each byte the
transducer knows the last token of the text so far, and the number of tokens
is one more than before that token began.  A state holds only the bytes that a
longer token could still absorb, with the last token at each of their
positions, so there are finitely many; they are compiled when first reached.

Texts are cut into chunks.  What a chunk does depends on the state in which it
is entered only up to its first certain token boundary, so its state map is
three parts: the bytes before that boundary, the tokens up to the last
boundary, and the bytes after it.  Such maps compose associatively, and a
pairwise scan joins those of a text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.byte_level import byte_symbols

#: How byte-level tokenizers split text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Tokens never span the place before a space that a visible character follows.
#: (Lead bytes C3 to DF start letters and signs, none of them white space.)
BOUNDARY = re.compile(rb" (?=[!-~\xc3-\xdf])")
CHUNK_BYTES = 1 << 16
#: States and remembered segments that a worker keeps before it starts afresh.
MAX_STATES, MAX_SEGMENTS, SEGMENT_BYTES = 300_000, 600_000, 48

_counters: dict[int, TokenCounter] = {}


class State:
    """``moves`` maps a byte to (next state, change in the token count)."""

    __slots__ = ("moves", "pending", "lasts")

    def __init__(self, pending: bytes, lasts: tuple[tuple[bytes, int], ...]) -> None:
        self.moves: dict[int, tuple[State, int]] = {}
        self.pending = pending  # the longest end of the input that begins a longer token
        self.lasts = lasts  # at each position of pending: the last token, and the count less the current one


class Transducer:
    """Counts the tokens that merge rules make of one pre-split word."""

    def __init__(self, merges: list, vocabulary: dict[str, int]) -> None:
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}

        def raw(token: str) -> bytes:
            return bytes(byte_of[c] for c in token)

        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.made_at = {a + b: rank for (a, b), rank in self.ranks.items()}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.tokens = {raw(t) for t in vocabulary if all(c in byte_of for c in t)}
        self.beginnings = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.adjacent = lru_cache(1 << 18)(self._adjacent)
        self._restart()

    def _restart(self) -> None:
        self.start = State(b"", ((b"", 0),))
        self.states = {(b"", self.start.lasts): self.start}

    def count(self, word: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self._restart()
        state, tokens = self.start, 0
        for byte in word:
            move = state.moves.get(byte) or self._compile(state, byte)
            state = move[0]
            tokens += move[1]
        return tokens

    def _compile(self, state: State, byte: int) -> tuple[State, int]:
        """The transition from ``state`` on ``byte``."""
        seen = state.pending + bytes([byte])
        for at, (before, tokens) in enumerate(state.lasts):
            last = seen[at:]
            if last in self.tokens and (not before or self.adjacent(before, last)):
                change = tokens + 1
                break
        keep = next(at for at in range(len(seen) + 1) if at == len(seen) or seen[at:] in self.beginnings)
        lasts = tuple((token, n - change) for token, n in (*state.lasts, (last, change))[keep:])
        key = (seen[keep:], lasts)
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = State(*key)
        state.moves[byte] = target, change
        return state.moves[byte]

    def _adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens' joined bytes are merged to the same two tokens again.

        Takes their merges back, latest first, and looks for a merge across
        the border that would have come before the one just taken back.
        Among equal merges the leftmost comes first.
        """
        until = len(self.ranks)
        while True:
            if self.ranks.get((left, right), until) < until:
                return False
            left_rank, right_rank = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                until, left = left_rank, self.halves[left][1]
            else:
                until, right = right_rank + 1, self.halves[right][0]


class ChunkMap(NamedTuple):
    """What a chunk adds to the count, for any state it is entered in.

    ``tokens`` lie between the first and last certain boundary; it is None
    for a chunk without one, whose bytes are all in ``head``.
    """

    head: bytes
    tokens: int | None = None
    tail: bytes = b""


class TokenCounter(dict):
    """Counts the tokens of texts; as a dict, those of segments that follow a space."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        settings = json.loads(definition)
        self.transducer = Transducer(settings["model"]["merges"], settings["model"]["vocab"])
        specials = [re.escape(t["content"].encode()) for t in settings["added_tokens"]]
        self.special = re.compile(b"|".join(specials)) if specials else None

    def __missing__(self, segment: bytes) -> int:
        tokens = self.plain(b" " + segment)
        if len(segment) <= SEGMENT_BYTES:
            if len(self) >= MAX_SEGMENTS:
                self.clear()
            self[segment] = tokens
        return tokens

    def plain(self, text: bytes) -> int:
        """Tokens of a text that starts and ends at certain boundaries."""
        return sum(self.transducer.count(word.encode()) for word in WORDS.findall(text.decode("utf-8", "replace")))

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        head, *segments = BOUNDARY.split(chunk)
        if not segments:
            return ChunkMap(head)
        tail = segments.pop()
        return ChunkMap(head, sum(map(self.__getitem__, segments)), b" " + tail)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two adjacent chunks."""
        if first.tokens is None:
            return second._replace(head=first.head + second.head)
        if second.tokens is None:
            return first._replace(tail=first.tail + second.head)
        between = self.plain(first.tail + second.head)
        return ChunkMap(first.head, first.tokens + between + second.tokens, second.tail)

    def count(self, text: bytes) -> int:
        """Tokens of a whole text; special strings in it count as one each."""
        if self.special and b"<" in text and (parts := self.special.split(text))[1:]:
            return len(parts) - 1 + sum(map(self.count, parts))
        maps = [self.chunk_map(text[at:at + CHUNK_BYTES]) for at in range(0, len(text), CHUNK_BYTES)]
        while len(maps) > 1:
            joined = [self.compose(*pair) for pair in zip(maps[::2], maps[1::2], strict=False)]
            maps = joined + maps[len(joined) * 2:]
        return sum(self.plain(m.head) + (m.tokens or 0) + self.plain(m.tail) for m in maps)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit``
    tokens), one row per row of ``docs``.  A null text counts as empty, which
    has no tokens.  ``tokenizer_file`` is a ``tokenizers`` JSON file of a
    byte-level merge vocabulary; only the driver reads it.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        if key not in _counters:
            _counters[key] = TokenCounter(definition)
        counter = _counters[key]
        for batch in batches:
            tokens = [counter.count(text) if text else 0 for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        text.cast("binary").alias("text"))
            .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
