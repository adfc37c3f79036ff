"""Phrases whose words occur together more often than apart.

Counting: each task counts the phrases of its documents by sorting, and hands
them on as compressed blocks of text, dealt into slices small enough to be added
up in memory.

Scoring needs, for each phrase, the counts of its beginnings, its endings and
its extensions. All are read off streams sorted by words: in prefix order
(first word first), a phrase directly follows its beginnings and precedes its
extensions to the right; in suffix order (last word first), the same holds for
its endings and its extensions to the left. So one walk along each stream joins
the counts of all lengths in step, without lookup tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arbor.llm.words import mixed
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Words in the longest phrase.
LONGEST = 3
#: Words that a task counts at once; bounds its memory.
CHUNK = 3_000_000
#: Bytes of a language's text whose phrases make up a slice; bounds the memory for adding up.
SLICE_BYTES = 4_000_000
#: Phrases whose text a task makes at once, or those of one slice if they are more.
PHRASES_AT_ONCE = 200_000

#: Marks that end a piece become full stops, and tabs become spaces.
_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")


def words_and_stops(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased; a full stop, which no word contains, ends each piece."""
    return (text or "").encode().lower().translate(_MARKS).replace(b".", b" . ").split()


def phrase_counts(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: where each distinct phrase first stands, and how often it occurs.

    ``words`` are word numbers from 1; 0 ends a piece. Phrases of one length
    are told apart by the number of the phrase one word shorter and the next word.
    """
    at, key = np.flatnonzero(words), words[words > 0]
    for size in range(1, longest + 1):
        _, first, number, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        yield size, at[first], counts
        inside = at + size < len(words)
        at, number = at[inside], number[inside]
        following = words[at + size]
        at, number, following = (x[following > 0] for x in (at, number, following))
        key = number * (words.max(initial=0) + 1) + following


def _blocks(lang: str, words: np.ndarray, known: dict[bytes, int], slices: int) -> Iterator[pa.RecordBatch]:
    """The phrases of one language, one compressed block a slice: lines of text, then their counts.

    Phrases are numbers until their slices are known. Their text is made for a
    few slices at a time, so that it never exists as a whole.
    """
    hashes = np.fromiter(map(xxh64_intdigest, known), np.uint64, len(known))
    hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    # The last number ends a piece. Its text is empty, and so it stands for the empty phrase.
    firsts, sizes, counts, slots = [[len(words) - 1]], [[1]], [[np.count_nonzero(words)]], [[0]]
    for size, first, n in phrase_counts(words, LONGEST):
        code = np.zeros(len(first), np.uint64)
        for i in range(size):
            code = mixed(code + hashes[words[first + i]])
        firsts.append(first)
        sizes.append(np.full(len(first), size, np.int8))
        counts.append(n.astype(np.uint32))
        slots.append((code % np.uint64(slices)).astype(np.int64))
    slot = np.concatenate(slots)
    order = np.argsort(slot, kind="stable")
    used, cuts = np.unique(slot[order], return_index=True)
    cuts = np.append(cuts, len(slot))
    del slots, slot
    firsts, sizes, counts = (np.concatenate(x)[order] for x in (firsts, sizes, counts))

    texts = pa.array([b"", *known], pa.binary())
    inner, last = (pc.binary_join_element_wise(texts, b"", mark) for mark in (b" ", b"\n"))
    texts = pa.concat_arrays([inner, last])
    here = 0
    while here < len(used):
        end = max(here + 1, int(np.searchsorted(cuts, cuts[here] + PHRASES_AT_ONCE, "right")) - 1)
        some, bounds = slice(cuts[here], cuts[end]), cuts[here : end + 1] - cuts[here]
        size = sizes[some].astype(np.int64)
        ends = np.cumsum(size)
        numbers = words[np.repeat(firsts[some] - ends + size, size) + np.arange(ends[-1])]
        numbers[ends - 1] += len(inner)
        _, offsets, text = texts.take(pa.array(numbers)).buffers()
        # Without the line's end after the last phrase.
        stops = np.frombuffer(offsets, np.int32)[np.append(0, ends)[bounds]].tolist()
        lines = [text[x : y - 1].to_pybytes() for x, y in zip(stops, stops[1:])]
        sums = [x.astype("<u4").tobytes() for x in np.split(counts[some], bounds[1:-1])]
        yield pa.record_batch(
            {
                "slice": pa.array(used[here:end], pa.int64()),
                "lang": pa.array([lang] * len(lines), pa.string()),
                "text_bytes": pa.array(map(len, lines), pa.int64()),
                "count_bytes": pa.array(map(len, sums), pa.int64()),
                "block": pa.array([pa.compress(x + y, "zstd", asbytes=True) for x, y in zip(lines, sums)], pa.binary()),
            }
        )
        here = end


def _frequent_phrases(docs: DataFrame, least: int, slice_bytes: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases with ``n >= least``; the empty phrase counts all words."""
    sizes = docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).where(F.col("size") >= slice_bytes)
    slices = {lang: 1 + size // slice_bytes for lang, size in sizes.collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        known: dict[str, dict[bytes, int]] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in waiting.items():
                yield from _blocks(lang, np.concatenate(parts), known[lang], slices.get(lang, 1))
            waiting.clear()
            known.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words, numbers = words_and_stops(text), known.setdefault(lang, {})
                found = [0 if word == b"." else numbers.setdefault(word, len(numbers) + 1) for word in words]
                waiting.setdefault(lang, []).append(np.array([*found, 0], np.int64))
                held += len(words)
                if held >= CHUNK:
                    yield from flush()
                    held = 0
        yield from flush()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (_, lang), same in groupby(rows, key=lambda row: row[:2]):
            phrases, counts = [], []
            for _, _, text_bytes, count_bytes, block in same:
                block = pa.decompress(block, text_bytes + count_bytes, "zstd", asbytes=True)
                phrases.append(pc.split_pattern(pa.array([block[:text_bytes]], pa.binary()), b"\n").flatten())
                counts.append(np.frombuffer(block, "<u4", offset=text_bytes).astype(np.int64))
            sums = pa.table({"phrase": pa.chunked_array(phrases), "n": np.concatenate(counts)})
            sums = sums.group_by("phrase", use_threads=False).aggregate([("n", "sum")])
            often = sums.filter(pc.greater_equal(sums["n_sum"], least)).combine_chunks()
            for batch in often.to_batches(max_chunksize=10_000):
                text = batch.column("phrase").cast(pa.string())
                yield pa.record_batch(
                    {"lang": pa.array([lang] * len(text), pa.string()), "phrase": text, "n": batch.column("n_sum")}
                )

    blocks = docs.mapInArrow(count, "slice long, lang string, text_bytes long, count_bytes long, block binary")
    sliced = blocks.repartition("lang", "slice").sortWithinPartitions("lang", "slice")
    return cut_lineage(sliced.mapInArrow(add_up, "lang string, phrase string, n long"), "phrases")


def _in_step(phrases: DataFrame, order: Column, names: tuple[str, str, str]) -> DataFrame:
    """Walk along ``phrases(lang, words, n, ...)`` in the order of ``order``, the words or their reverse.

    Adds, under ``names``, the counts of the phrase's first word and of its first
    two words in that order, and for two words the largest count of the phrases
    that extend them. Phrases that share two words lie in one partition. Those
    of one word may fill many: a partition that starts amid them takes the
    word's count from the last single word of the partitions before.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, pair, schema = TaskContext.get().partitionId(), None, None, None

        def table(rows: list[list]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema([*batch.schema, *(pa.field(x, pa.int64()) for x in ("part", *names))])
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                size, n = len(row[1]), row[2]
                if size > 2:
                    pair[-1] = max(pair[-1], n)
                    done.append([*row, part, first, pair[2], 0])
                    continue
                if pair:
                    done.append(pair)
                    pair = None
                if size == 2:
                    pair = [*row, part, first, None, 0]
                else:
                    first = n
                    done.append([*row, part, None, None, 0])
            if done:
                yield table(done)
        if pair:
            yield table([pair])

    by_words = phrases.withColumn("order", order)
    by_words = by_words.repartitionByRange("lang", F.col("order")[0], F.get("order", F.lit(1)))
    by_words = by_words.sortWithinPartitions("lang", "order").drop("order")
    added = ", ".join(f"{name} long" for name in ("part", *names))
    walked = cut_lineage(by_words.mapInArrow(walk, f"{_ddl(phrases)}, {added}"), "phrases")

    single = F.when(F.size("words") == 1, F.struct("lang", "words"))
    parts = walked.groupBy("part").agg(F.max_by("n", single).alias("last"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    # One row per partition.
    return walked.join(F.broadcast(parts), "part").withColumn(names[0], F.coalesce(names[0], "before")).drop("part", "before")


def _ddl(table: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in table.dtypes)


def collocations(
    docs: DataFrame, least: int = 10, absorbed: int = 50, most: int = 2000, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """The phrases of two or three words that stand out most in each language.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are
    ignored, repeated rows count each, and null or empty texts hold nothing. A
    phrase lies within a piece of text between marks. One that occurs ``a >=
    least`` times is cut in two, with counts ``l`` and ``r``, where ``a * a /
    (l * r)`` is least; that value, in millionths and rounded down, is its
    ``score``. Phrases inside a longer one of at least ``least`` occurrences and
    ``absorbed`` percent of their own are left out. Returns the ``most`` best
    of each language: ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the
    language's words. Equal scores go by ``a``, then by phrase. An empty table
    gives an empty result.
    """
    named = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    counted = _frequent_phrases(named, least, slice_bytes)
    totals = counted.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = counted.where("phrase <> ''").select("lang", F.split("phrase", " ").alias("words"), "n")
    starts = _in_step(phrases, F.col("words"), ("first", "start", "longer_right"))
    known = _in_step(starts, F.reverse("words"), ("last", "end", "longer_left"))

    def score(left: str, right: str) -> Column:
        exact = "cast({} as decimal(38, 0))".format
        return F.expr(f"({exact('n')} * {exact('n')} * 1000000) div ({exact(left)} * {exact(right)})")

    candidates = known.where(F.size("words") > 1)
    candidates = candidates.where(100 * F.greatest("longer_right", "longer_left") < absorbed * F.col("n"))
    whole = F.size("words") == 2
    after_one = F.struct(
        F.when(whole, score("first", "last")).otherwise(score("first", "end")).alias("score"),
        F.lit(1).alias("cut"), F.col("first").alias("l"), F.when(whole, F.col("last")).otherwise(F.col("end")).alias("r"),
    )
    after_two = F.when(~whole, F.struct(
        score("start", "last").alias("score"), F.lit(2).alias("cut"), F.col("start").alias("l"), F.col("last").alias("r")
    ))
    scored = candidates.select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.least(after_one, after_two).alias("best")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
