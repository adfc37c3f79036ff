"""Packing tokenised documents into training sequences with little room to spare.

Each partition cuts its documents to the sequence length and packs the pieces
best-fit. Nearly full sequences are final. The others travel on as single
items: they are gathered from several partitions and packed again, in fewer
and fewer partitions, until nothing is gained.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arbor.llm.words import texts
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Tokens in a sequence.
CAPACITY = 4096
#: The id put behind every document.
END = 1
#: A sequence with at most this much room left is final.
SPARE = 16
#: Items packed at once; bounds a task's memory.
WINDOW = 50_000
#: Remembered words per Python worker, of about 200 bytes each. Beyond it the memory starts afresh.
REMEMBERED_WORDS = 700_000
#: Partitions of open sequences that meet in one of the next round.
FAN_IN = 8

_MEMBER = pa.struct(
    {name: pa.int32() if name == "piece" else pa.int64() for name in ("doc_id", "piece", "start", "length", "ids_crc32", "offset")}
)
_BINS = (
    "sequence_id long, used int, open boolean, "
    "members array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long, offset: long>>"
)


class WordTokens(dict):
    """White-space separated word to its token ids as little-endian bytes.

    The tokenizer drops white space before it splits a text, so no token
    spans two words and a text's ids are those of its words in order.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._encode = Tokenizer.from_str(definition).encode

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # a letter and a mark are never in one token
            value = self[word] = self[word[:-1]] + self[word[-1:]]
            return value
        ids = self._encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        value = self[word] = np.array(ids, "<u4").tobytes()
        return value

    def of(self, text: bytes | None) -> bytes:
        """The ids of a whole text, with the closing id."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        text = text or b""
        if b"<|" not in text:  # the tokenizer ignores case but in the names of its special tokens
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split())) + END.to_bytes(4, "little")


_known: dict[int, WordTokens] = {}


def _tokens(definition: str) -> WordTokens:
    """The worker's tokenizer; words stay known from one task to the next."""
    key = hash(definition)
    if key not in _known:
        _known[key] = WordTokens(definition)
    return _known[key]


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per bin: longest items first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has room for exactly r more
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, len(bins)
            bins.append([])
        bins[bin_].append(item)
        left = room - length
        if left:
            with_room.setdefault(left, []).append(bin_)
            rooms |= 1 << left
    return bins


def _packed(items: Iterable[tuple[int, list[dict]]], capacity: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Sequences of ``(length, members)`` items, packed window by window."""
    made = 0
    first_id = (turn << 56) | (TaskContext.get().partitionId() << 32)

    def joined(bin_: list[int], window: list[tuple[int, list[dict]]]) -> list[dict]:
        members, end = [m for i in bin_ for m in window[i][1]], 0
        for member in members:
            member["offset"] = end
            end += member["length"]
        return members

    def emit(window: list[tuple[int, list[dict]]]) -> pa.RecordBatch:
        nonlocal made
        bins = best_fit([length for length, _ in window], capacity)
        used = [sum(window[i][0] for i in b) for b in bins]
        ids = range(first_id + made, first_id + made + len(bins))
        made += len(bins)
        return pa.record_batch(
            {
                "sequence_id": pa.array(ids, pa.int64()),
                "used": pa.array(used, pa.int32()),
                "open": pa.array([capacity - u > SPARE for u in used], pa.bool_()),
                "members": pa.array([joined(b, window) for b in bins], pa.list_(_MEMBER)),
            }
        )

    window: list[tuple[int, list[dict]]] = []
    for item in items:
        window.append(item)
        if len(window) == WINDOW:
            yield emit(window)
            window = []
    yield emit(window)


def _pieces(batches: Iterator[pa.RecordBatch], tokens: WordTokens, capacity: int) -> Iterator[tuple[int, list[dict]]]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
            ids = tokens.of(text)
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                size = len(part) // 4
                yield size, [
                    {"doc_id": doc_id, "piece": piece, "start": start // 4, "length": size, "ids_crc32": crc32(part)}
                ]


def pack(docs: DataFrame, tokenizer_file: str | os.PathLike, capacity: int = CAPACITY) -> DataFrame:
    """Assign every piece of every document to a place in a sequence.

    ``docs(doc_id, text)``: a text's token ids are followed by one closing id;
    only documents longer than ``capacity`` are cut. Returns ``doc_id, piece,
    start, length, ids_crc32, sequence_id, offset``. A null or empty text is
    the closing id alone. Repeated rows are packed each; null ids are kept;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_pieces(batches, _tokens(definition.value), capacity), capacity, 0)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bins = cut_lineage(source.mapInArrow(first, _BINS), "sequences")
    final, turn, parts = [], 0, bins.rdd.getNumPartitions()
    while True:
        final.append(bins.where("not open"))
        open_bins = bins.where("open")
        waiting = open_bins.count()
        parts = max(-(-parts // FAN_IN), -(-waiting // WINDOW))
        turn += 1

        def again(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("used", "members"))))
            return _packed(rows, capacity, turn)

        if waiting < 2:
            final.append(open_bins)
            break
        bins = cut_lineage(open_bins.repartition(parts).mapInArrow(again, _BINS), "sequences")
        if parts == 1 or bins.count() > 0.99 * waiting:
            final.append(bins)
            break
    sequences = final[0]
    for more in final[1:]:
        sequences = sequences.unionByName(more)
    placed = sequences.select("sequence_id", F.explode("members").alias("m"))
    return placed.select("m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; the tokenizer lies in the folder ``TOKENIZER_DIR`` names."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), tokenizer)
