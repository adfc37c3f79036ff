"""Log-likelihoods of whole documents under a recurrent language model of the corpus.

All training documents are counted and learned from. The frequent words are
modelled by a small gated network, which many tasks train on their own
documents and whose parameters are then averaged. Other words keep their share
by count inside one class. The most frequent counts are sent to every task; only rarer words
are joined with the count table.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arbor.llm.gated_model import FREQUENT, LEARNING_LANES, Reader, initial, lanes
from arbor.llm.words import REMEMBERED_WORDS, signed, texts
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Counts of at most so many words are held by every task (about 10 MB).
HELD_WORDS = 1 << 19
#: Times that the network reads all training documents; its copies are averaged after each.
ROUNDS = 1
#: Documents per learning task, about.
DOCUMENTS_PER_TASK = 3000
#: Copies of the parameters (0.4 MB each) that are averaged in one place.
AVERAGED_AT_ONCE = 64
#: Words handled at once; bounds a task's memory.
CHUNK = 1_500_000

LEARNED = "read long, parameters binary"

#: Stands for the end of a text; no word contains a line break.
_END = b"\n"


class _Words(dict):
    """Numbers words as they come, so that each is hashed and looked up once, not at every occurrence."""

    def __init__(self, vocabulary: Vocabulary | None = None) -> None:
        self.vocabulary, self.new = vocabulary, []
        self.known = [np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(xxh64_intdigest(word))
        return number

    def of(self, text: bytes | None) -> np.ndarray:
        """Numbers of a text's words and its end."""
        words = (text or b"").lower().split()
        words.append(_END)
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def table(self) -> list[np.ndarray]:
        """Hash of every number so far and, with a vocabulary, its count and place there."""
        if self.new:
            hashes = np.array(self.new, np.uint64)
            more = [hashes, *(self.vocabulary.find(hashes) if self.vocabulary else ())]
            self.known = [np.concatenate(pair) for pair in zip(self.known, more)]
            self.new = []
        return self.known


def _chunks(
    batches: Iterator[pa.RecordBatch], column: str, vocabulary: Vocabulary | None = None
) -> Iterator[tuple[list, list[np.ndarray], list[np.ndarray]]]:
    """Values of ``column``, word numbers of whole texts, each with its end, and the table of the numbers."""
    numbers, keys, words, size = _Words(vocabulary), [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(column).to_pylist(), texts(batch), strict=True):
            keys.append(key)
            words.append(numbers.of(text))
            size += len(words[-1])
            if size > CHUNK:
                yield keys, words, numbers.table()
                keys, words, size = [], [], 0
                if len(numbers) > REMEMBERED_WORDS:
                    numbers = _Words(vocabulary)
    if keys:
        yield keys, words, numbers.table()


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Whole texts of ``places``, about ``CHUNK`` words at a time."""
    found, size = [], 0
    for batch in batches:
        for places in batch.column("places").to_pylist():
            found.append(np.frombuffer(places, np.int16))
            size += len(found[-1])
            if size > CHUNK:
                yield found
                found, size = [], 0
    if found:
        yield found


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every word, by its hash, and of the text end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, (hashes, *_) in _chunks(batches, "text"):
            times = np.bincount(np.concatenate(words), minlength=len(hashes))
            yield pa.record_batch({"word": signed(hashes[times > 0]), "n": times[times > 0]})

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words by ascending hash, with their counts and places in the network."""

    keys: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    tokens: int
    words: int

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not held) and place (``FREQUENT``: the rest) of each word."""
        if not len(self.keys):
            return np.full(len(words), -1), np.full(len(words), FREQUENT, np.int32)
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        held = self.keys[at] == words
        return np.where(held, self.counts[at], -1), np.where(held, self.places[at], FREQUENT).astype(np.int32)

    def chances(self) -> np.ndarray:
        """Shares of the network's words and, last, of all others."""
        found = np.zeros(FREQUENT + 1)
        np.add.at(found, self.places, self.counts)
        found[-1] = max(self.tokens - found[:-1].sum(), 0)
        return (found + 0.5) / (found + 0.5).sum()

    @property
    def rest(self) -> float:
        """Counts plus one of all words outside the network, and one for unseen words."""
        inside = self.places < FREQUENT
        return float(self.tokens - self.counts[inside].sum() + self.words - inside.sum() + 1)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least, held = 1, 0
    # Few different counts are large, so the search for the cut is over a short list.
    for n, same in counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect():
        held += same
        if held > HELD_WORDS:
            least = n + 1
            break
    table = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    places = np.minimum(np.arange(len(table)), FREQUENT).astype(np.int32)
    keys = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Vocabulary(keys[order], table["n"].to_numpy(np.int64)[order], places[order], tokens, words)


def _places(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The network's numbers for the words of every text, as 16-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, (_, _, places) in _chunks(batches, "text", vocabulary.value):
            places = places.astype(np.int16)
            found = [places[w].tobytes() for w in words]
            yield pa.record_batch({"places": pa.array(found, pa.binary())})

    return docs.select("text").mapInArrow(run, "places binary")


def _average(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """One row ``read, parameters`` of several: their mean, weighted by the words read."""
    total, sums = 0, {}
    for batch in batches:
        for read, parameters in zip(*(batch.column(c).to_pylist() for c in ("read", "parameters")), strict=True):
            total += read
            for name, value in pickle.loads(parameters).items():
                sums[name] = sums.get(name, 0) + read * value.astype(np.float64)
    mean = {name: (value / max(total, 1)).astype(np.float32) for name, value in sums.items()}
    return pa.record_batch({"read": [total], "parameters": pa.array([pickle.dumps(mean)], pa.binary())})


def _train(docs: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Rounds of training on separate shares of all documents, and averaging by the words read."""
    context = docs.sparkSession.sparkContext
    places = cut_lineage(_places(docs, context.broadcast(vocabulary)), "places")
    tasks = -(-places.count() // DOCUMENTS_PER_TASK)
    parameters = initial(vocabulary.chances())
    for _ in range(ROUNDS if tasks else 0):
        start = context.broadcast(parameters)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            reader, read = Reader(start.value), 0
            for texts in _grouped(batches):
                reader.forget()
                for tokens, owner, starts in lanes(texts, LEARNING_LANES):
                    reader.read(tokens, owner, starts, learn=True)
                    read += int((owner >= 0).sum())
            yield pa.record_batch({"read": [read], "parameters": pa.array([pickle.dumps(reader.p)], pa.binary())})

        learned, copies = places.repartition(tasks).mapInArrow(run, LEARNED), tasks
        while copies > AVERAGED_AT_ONCE:
            copies = -(-copies // AVERAGED_AT_ONCE)
            learned = learned.repartition(copies).mapInArrow(lambda batches: iter([_average(batches)]), LEARNED)
        found = _average(learned.toArrow().to_batches())
        if found.column("read")[0].as_py():
            parameters = pickle.loads(found.column("parameters")[0].as_py())
    return parameters


def _score_texts(docs: DataFrame, vocabulary: Vocabulary, parameters: dict[str, np.ndarray]) -> DataFrame:
    """A row of sums per document, and rows ``(row, word, times)`` of its words outside the held vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, parameters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        reader, row = Reader(start), TaskContext.get().partitionId() << 33
        for doc_ids, words, (hashes, *table) in _chunks(batches, "doc_id", known):
            size = len(words)
            owner = np.repeat(np.arange(size), [len(w) for w in words])
            flat = np.concatenate(words)
            counts, places = (column[flat] for column in table)
            held, outside = counts >= 0, places == FREQUENT
            logs = np.log10(np.maximum(counts, 0) + 1.0)
            tokens = np.bincount(owner, minlength=size)
            base = np.bincount(owner, logs, size) - tokens * np.log10(known.tokens + known.words + 1.0)
            score = np.bincount(owner, logs * outside, size) - np.bincount(owner, outside, size) * np.log10(known.rest)
            reader.forget()
            for window in lanes(np.split(places, np.cumsum(tokens)[:-1])):
                there = window[1] >= 0
                score += np.bincount(window[1][there], reader.read(*window)[there], size) / np.log(10)

            rare, of = hashes[flat[~held]], owner[~held]
            order = np.lexsort((rare, of))
            rare, of = rare[order], of[order]
            first = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (of[1:] != of[:-1]))[: len(rare)])
            times = np.diff(np.append(first, len(rare)))
            many, none = len(first), np.zeros(len(first))
            yield pa.record_batch(
                {
                    "row": np.concatenate([row + np.arange(size), row + of[first]]),
                    "doc_id": pa.array(doc_ids + [None] * many, pa.int64()),
                    "word": pa.array(np.append(np.zeros(size, np.int64), signed(rare[first])), mask=np.arange(size + many) < size),
                    "times": np.append(tokens, times),
                    "known": np.append(np.bincount(owner, held, size), none).astype(np.int64),
                    "base": np.append(base, none),
                    "score": np.append(score, none),
                }
            )
            row += size

    schema = "row long, doc_id long, word long, times long, known long, base double, score double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by models of the rows where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: both
    scores are log10 probabilities of the whole text and its end, by smoothed
    word frequencies and by the network. A null text counts as empty: its end
    alone. Repeated rows and null ids are scored each. Without training rows
    every token is unknown. An empty table gives an empty result.
    """
    learned = docs.select("doc_id", "text").where(training)
    counts = cut_lineage(count_tokens(learned), "counts")
    vocabulary = _vocabulary(counts)
    scored = cut_lineage(_score_texts(docs, vocabulary, _train(learned, vocabulary)), "scores")
    rare = (
        scored.where("word is not null")
        .select("row", "word", "times")
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("logs"),
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("seen"),
        )
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.where("word is null").join(rare, "row", "left").select(
        "doc_id",
        F.col("times").alias("n_tokens"),
        (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihoods of all documents; a seventh of the ids, by their checksum, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
