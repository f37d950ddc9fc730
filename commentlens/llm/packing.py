"""Packing tokenised documents into training sequences of a fixed capacity.

Documents become token ids followed by a separator id; only those longer than
the capacity are cut.  Sequences are planned by best-two-fit: fill a sequence
greedily with the longest piece that fits, then replace its smallest piece by
two unpacked ones if they fill the widened gap more tightly.

Pieces of one length are interchangeable, so the plan needs only the number
of pieces per length: at most ``capacity`` numbers reach the driver however
large the corpus is.  Spark then numbers the pieces of each length and every
piece finds its place from its number.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.byte_level import byte_symbols
from commentlens.llm.storage import stored

CAPACITY = 2048
#: Pieces of one length that one task numbers, about.
PIECES_PER_GROUP = 500_000
#: Distinct words whose ids a worker remembers, and their longest length in bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 600_000, 48
#: Characters below this one have no combining forms, and lower-case without regard to their neighbours.
LATIN_END = "\u0250"

_word_ids: dict[int, WordIds] = {}


class WordIds(dict):
    """Token ids of single words as little-endian 32-bit integers, made on demand.

    For tokenizers that lower-case, split words by a pattern and never let a
    token span white space: a text's ids are then those of its words one after
    another.  Latin words go straight to the tokenizer's merge model, which is
    several times faster; all others take the tokenizer's whole path.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern).findall
        symbols = byte_symbols()
        self.symbols = {code: "".join(symbols[b] for b in chr(code).encode()) for code in range(ord(LATIN_END))}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if max(text) >= LATIN_END or "<|" in text:
            encoded = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.asarray(encoded, "<u4").tobytes()
        elif (parts := self.split(text.lower())) == [text]:
            ids = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(text.translate(self.symbols)))
        else:
            ids = b"".join([self[part.encode()] for part in parts])
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 separator: int = 0) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids (little-endian unsigned 32-bit integers).  A null or empty
    text is the separator alone; other columns of ``docs`` are ignored.
    ``tokenizer_file`` is a ``tokenizers`` JSON file whose tokens do not span
    white space; only the driver reads it.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end, step = np.asarray([separator], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        if key not in _word_ids:
            _word_ids[key] = WordIds(definition)
        ids_of = _word_ids[key].__getitem__
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = text or b""
                if b"<|" not in text:  # special tokens are matched before lower-casing
                    text = text.lower()
                ids = b"".join(map(ids_of, text.split())) + end
                rows += [(doc_id, k, at // 4, min(step, len(ids) - at) // 4, ids[at:at + step])
                         for k, at in enumerate(range(0, len(ids), step))]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field(0).type, pa.int32(), pa.int64(),
                                                          pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary"))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Best-two-fit over pieces given as length -> number of pieces.

    Returns (lengths in one sequence, number of such sequences).  A filled
    sequence is repeated for as long as the pieces it needs last, so the work
    depends on the number of distinct lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        free, filled, gap = left.copy(), [], capacity
        while (fitting := np.flatnonzero(free[:gap + 1])).size:
            filled.append(int(fitting[-1]))
            free[filled[-1]] -= 1
            gap -= filled[-1]
        if gap and (pair := _tighter_pair(free, gap + filled[-1], filled[-1])):
            filled[-1:] = pair
        repeats = min(int(left[length]) // n for length, n in Counter(filled).items())
        for length in filled:
            left[length] -= repeats
        plan.append((filled, repeats))
    return plan


def _tighter_pair(free: np.ndarray, room: int, smallest: int) -> list[int] | None:
    """The two unpacked lengths that fill ``room`` best, if better than ``smallest`` does."""
    lengths = np.flatnonzero(free[:room])
    if not lengths.size:
        return None
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    single = (partner == np.arange(lengths.size)) & (free[lengths] < 2)
    partner = partner - single
    total = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(total.argmax())
    return [int(lengths[best]), int(lengths[partner[best]])] if total[best] > smallest else None


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece in a sequence: adds sequence_id and offset.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``) and may have
    any other columns, which are kept.  It is read more than once, so it
    should be a stored table.  Sequences are filled gapless from offset 0.
    """
    per_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = 1 + max(per_length.values(), default=0) // PIECES_PER_GROUP
    slots = _slots(plan_sequences(per_length, capacity))

    # Number the pieces of each length: within salted groups, plus the sizes of the groups before.
    salted = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (salted.groupBy("length", "_group").agg(F.count("*").alias("_n"))
             .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    numbered = (salted.withColumn("_row", F.row_number().over(
                    Window.partitionBy("length", "_group").orderBy("doc_id", "piece")))
                .join(sizes, ["length", "_group"])
                .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
                .select(*pieces.columns, "_rank"))
    width = len(pieces.columns)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            slot = slots[np.searchsorted(slots["key"], _slot_key(length, rank), "right") - 1]
            nth = rank - slot["first_rank"]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(slot["sequence"] + nth // slot["copies"]),
                 pa.array(slot["offset"] + nth % slot["copies"] * length)],
                names=[*batch.schema.names[:width], "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def _slot_key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (length.astype(np.int64) << 48) + rank


def _slots(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Per length, from which rank on pieces go to which sequences and offset."""
    rows, used, sequence = [], Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, copies in Counter(lengths).items():
            rows.append(((length << 48) + used[length], used[length], sequence, copies, offset))
            used[length] += copies * repeats
            offset += copies * length
        sequence += repeats
    kinds = [(n, np.int64) for n in ("key", "first_rank", "sequence", "copies", "offset")]
    return np.sort(np.array(rows, kinds), order="key")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents; one row per piece with its span and place.

    Returns doc_id, piece, start, length, ids_crc32 (of the piece's ids as
    little-endian 32-bit integers), sequence_id and offset.  An empty table
    gives an empty result; repeated rows are packed once per row.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity).withColumn("ids", F.crc32("ids"))
    return pack_pieces(stored(pieces.withColumnRenamed("ids", "ids_crc32"), "token-pieces"), capacity)
