"""Token ids of documents in Arrow stream files of equal-length sequences.

Documents are ordered by id, tokenised, and laid end to end. Each task writes
its share as one Arrow stream file whose batches hold fixed-size lists: ``ids``
and ``mask`` (true where the position holds an id; only the end of a file is
filled up). All lists are equally long, so a reader maps a file into memory and
takes any sequence from it without copying.

A folder holds ``sequences/*.arrow`` and ``documents``, a Parquet table that
tells where each document lies. Files that ``documents`` does not name were left
by tasks that failed or ran twice; they are no part of the result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arbor.sources.tables import read_table
from arbor.workspace import fresh_path

#: Ids in a sequence.
LENGTH = 2048
#: Sequences in a batch; the last batch of a file may hold fewer.
BATCH = 256
#: The id put behind every document.
END = 2
#: Remembered words per Python worker, of about 200 bytes each. Beyond it the memory starts afresh.
REMEMBERED_WORDS = 700_000

#: A space between white space, or at the end behind some: splitting there could cut a token.
_LONG_GAP = re.compile(r" (?!\S)(?<=\s )")
#: How a byte-level vocabulary writes a byte: as its Latin-1 character if that is visible, else as the next from U+0100.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTES = dict(zip((b for b in range(256) if b not in _VISIBLE), range(0x100, 0x200)))


class SpacedTokens(dict):
    """A word to the ids of the word with a space before it, as bytes of ``dtype``.

    A byte-level tokenizer puts a single space into the token of the word that
    follows it, so a text's ids are those of its words in order. Texts where
    this does not hold are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._marks = {mark: self._ids(mark) for mark in ".,\n"}
        self._unspaced: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _parts(self, text: str) -> bytes:
        """The ids of a word, with or without its space."""
        if text.strip(" ").isalpha() and max(text) < "\u0250":  # Latin letters stay together, so only merges are left to do
            spelled = text.encode().decode("latin-1").translate(_BYTES)
            return array("H" if self.dtype.itemsize == 2 else "I", [token.id for token in self._merge(spelled)]).tobytes()
        return self._ids(text)

    def _first(self, word: str) -> bytes:
        """The ids of a word that no space precedes."""
        value = self._unspaced.get(word)
        if value is None:
            value = self._unspaced[word] = self._parts(word)
        return value

    def __missing__(self, word: str) -> bytes:
        # No token holds a letter and a mark, or a single line break and its neighbours.
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            return self[word[:-1]] + self._marks[word[-1]]
        line, _, following = word.partition("\n")
        if following[:1].isalpha() and not line[-1:].isspace() and line:
            return self[line] + self._marks["\n"] + self._first(following)
        value = self[word] = self._parts(f" {word}")
        return value

    def of(self, text: str | None, end: int) -> bytes:
        """The ids of a whole text and the closing id."""
        closing = end.to_bytes(self.dtype.itemsize, "little")
        if not text:
            return closing
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self._unspaced.clear()
        if _LONG_GAP.search(text) or any(token in text for token in self._special):
            return self._ids(text) + closing
        first, *rest = text.split(" ")
        return b"".join([self._first(first), *map(self.__getitem__, rest), closing])


_known: dict[int, SpacedTokens] = {}


def _tokens(definition: str) -> SpacedTokens:
    """The worker's tokenizer; words stay known from one task to the next."""
    key = hash(definition)
    if key not in _known:
        _known[key] = SpacedTokens(definition)
    return _known[key]


def _place(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class _Writer:
    """One stream file; ids are added document by document."""

    def __init__(self, uri: str, dtype: np.dtype, length: int) -> None:
        system, path = _place(uri)
        system.create_dir(os.path.dirname(path), recursive=True)
        self._length, self._dtype, self._waiting = length, dtype, bytearray()
        kind = pa.from_numpy_dtype(dtype)
        self._schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
        self._file = system.open_output_stream(path)
        self._stream = pa.ipc.new_stream(self._file, self._schema)

    def add(self, ids: bytes) -> None:
        self._waiting += ids
        size = BATCH * self._length * self._dtype.itemsize
        full = len(self._waiting) // size * size
        for start in range(0, full, size):
            self._write(bytes(self._waiting[start : start + size]))
        del self._waiting[:full]

    def _write(self, ids: bytes) -> None:
        held = np.frombuffer(ids, self._dtype)
        places = -(-len(held) // self._length) * self._length
        columns = np.pad(held, (0, places - len(held))), np.arange(places) < len(held)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self._length) for c in columns]
        self._stream.write_batch(pa.record_batch(lists, schema=self._schema))

    def close(self) -> None:
        if self._waiting:
            self._write(bytes(self._waiting))
        self._stream.close()
        self._file.close()


def write_sequences(
    docs: DataFrame, tokenizer_file: str | os.PathLike, folder: str, length: int = LENGTH, end: int = END
) -> None:
    """Write the token ids of all ``docs(doc_id, text)`` under ``folder``, a path that all executors share.

    Every text is followed by the id ``end``; a null or empty text is that id
    alone. Rows without an id come first; repeated rows are written each. An
    empty table gives an empty ``documents`` table and no files.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tokens, writer, written = TaskContext.get(), _tokens(definition.value), None, 0
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for batch in batches:
            starts, sizes = [], []
            for text in batch.column("text").to_pylist():
                writer = writer or _Writer(f"{folder}/sequences/{name}", tokens.dtype, length)
                ids = tokens.of(text, end)
                writer.add(ids)
                starts.append(written)
                sizes.append(len(ids) // tokens.dtype.itemsize)
                written += sizes[-1]
            same = len(starts)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "part": pa.array([task.partitionId()] * same, pa.int32()),
                    "file": pa.array([name] * same, pa.string()),
                    "start": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                }
            )
        if writer:
            writer.close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    placed = ordered.sortWithinPartitions("doc_id").mapInArrow(
        write, "doc_id long, part int, file string, start long, n_tokens long"
    )
    placed.write.parquet(f"{folder}/documents")


class Sequences:
    """The sequences of one local file by number, as views of the mapped file."""

    def __init__(self, path: str | os.PathLike) -> None:
        self._batches = list(pa.ipc.open_stream(pa.memory_map(os.fspath(path))))

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self._batches)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the mask of a sequence."""
        batch, row = self._batches[number // BATCH], number % BATCH
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values


def _held(uri: str) -> Iterator[np.ndarray]:
    """The ids of a file in order, batch by batch, without the filling."""
    system, path = _place(uri)
    with system.open_input_stream(path) as file:
        for batch in pa.ipc.open_stream(file):
            yield batch["ids"].flatten().filter(batch["mask"].flatten()).to_numpy()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, read back from the files under ``folder``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the closing id) and ``ids``, as little-endian 32-bit numbers.
    """
    documents = spark.read.parquet(f"{folder}/documents")
    files = documents.groupBy("part", "file").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stream, waiting = None, iter(()), np.empty(0, np.uint32)
        for batch in batches:
            ids = []
            for name, size in zip(batch.column("file").to_pylist(), batch.column("n_tokens").to_pylist()):
                if name != current:
                    current, stream, waiting = name, _held(f"{folder}/sequences/{name}"), np.empty(0, np.uint32)
                parts, found = [waiting], len(waiting)
                while found < size:
                    parts.append(next(stream))
                    found += len(parts[-1])
                waiting = np.concatenate(parts) if len(parts) > 1 else waiting
                ids.append(waiting[:size].astype("<u4").tobytes())
                waiting = waiting[size:]
            columns = [batch.column(c) for c in ("doc_id", "part", "start", "n_tokens")]
            yield pa.record_batch([*columns, pa.array(ids, pa.binary())], ["doc_id", "part", "start", "n_tokens", "ids"])

    by_file = documents.repartition(max(1, files.count()), "file").sortWithinPartitions("file", "start")
    found = by_file.mapInArrow(read, "doc_id long, part int, start long, n_tokens long, ids binary")
    # One row per file.
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each as read back from them.

    The tokenizer lies in the folder ``TOKENIZER_DIR`` names.
    """
    folder = fresh_path(spark, "token-files")
    write_sequences(read_table(spark, data_dir, "documents"), Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    found = read_documents(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
