"""Removing lines that repeat, exactly or nearly, across a corpus.

Lines within a few edits of each other are found by segments: a line cut into
one more segment than the edits allowed keeps at least one segment unchanged.
Each distinct line's segments are indexed by length and place, and every line
looks up those of its substrings that could be such a segment. What meets is
verified by a banded bit-parallel edit distance, unless the neighbouring
characters of the two lines already differ by more than the edits could change.

A segment shared by very many lines does not make them all meet each other:
they first meet one of them, and then only lines that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from xxhash import xxh64_intdigest

from arbor.llm.components import connected_components
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Edits within which two lines count as the same.
EDITS = 2
#: Shorter lines are the same only if they are equal, and of these, single words always stay.
MIN_CHARS = 25
#: Lines that a task remembers so as not to send them again.
REMEMBERED_LINES = 500_000


def _signed(text: str, seed: int = 0) -> int:
    value = xxh64_intdigest(text, seed)
    return value - (1 << 64) if value >> 63 else value


def _long_lines(text: str | None) -> Iterator[str]:
    """Stripped contents of the lines that are long enough to be compared by edits."""
    for line in (text or "").split("\n"):
        if len(line) >= MIN_CHARS and len(line := line.strip()) >= MIN_CHARS:
            yield line


def _lines(text: str | None) -> Iterator[tuple[int, str]]:
    """Numbers and stripped contents of the lines that may go: the long ones, and short ones of several words.

    Single short words, brackets and rules are ordinary parts of lists, code
    and tables, which would fall apart without them.
    """
    for number, line in enumerate((text or "").split("\n")):
        line = line.strip()
        if len(line) >= MIN_CHARS or len(line.split(None, 1)) > 1:
            yield number, line


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of ``edits + 1`` segments of nearly equal size, the longer ones last."""
    size, longer = divmod(length, edits + 1)
    found, start = [], 0
    for k in range(edits + 1):
        own = size + (k > edits - longer)
        found.append((start, own))
        start += own
    return found


@lru_cache(maxsize=10_000)
def windows(own: int, edits: int) -> list[tuple[int, int, int, bool]]:
    """Where a line of ``own`` characters may hold a segment of a line as long or a little shorter.

    Of all places of a segment, only those are looked up that leave no more
    edits before and behind it than could be there if it is the first or the
    last to agree. Each is a start, an end, a number for the segment and that
    line's length, and whether it is one of the line's own segments.
    """
    found = []
    for length in range(max(1, own - edits), own + 1):
        gap = own - length
        for k, (place, size) in enumerate(segments(length, edits)):
            low = max(0, place - k, place + gap - (edits - k))
            high = min(own - size, place + k, place + gap + (edits - k))
            name = length * (edits + 1) + k
            found += [(start, start + size, name, not gap and start == place) for start in range(low, high + 1)]
    return found


def within(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most ``edits`` insertions, deletions or changes apart.

    Keeps, for each character of the longer string, the differences between
    neighbouring cells of ``2 * edits + 1`` diagonals as bits of two integers.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > edits:
        return False
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << (i + edits + 1)
    top = 2 * edits
    band = (2 << top) - 1
    up, down, distance = band & ~((2 << edits) - 1), 0, edits
    for j, char in enumerate(b, 1):
        up, down = up >> 1 | 1 << top, down >> 1
        same = places.get(char, 0) >> j & band
        level = (((same & up) + up) ^ up | same | down) & band
        distance += not level >> top
        right, left = (down | ~(level | up)) << 1 & band, (level & up) << 1 & band
        up, down = (left | ~(level | right)) & band, level & right
    for row in range(len(b) + edits - len(a)):
        distance -= (up >> (top - row) & 1) - (down >> (top - row) & 1)
    return distance <= edits


def letter_pairs(line: str) -> int:
    """64 bits: whether neighbouring characters that hash to each occur an odd number of times.

    An edit takes away and adds four pairs of neighbours at most, so ``n``
    edits change no more than ``4 * n`` bits.
    """
    codes = np.frombuffer(line.encode("utf-32-le"), "<u4")
    places = (codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(2246822519)) >> np.uint32(26)
    return int(np.bitwise_xor.reduce(np.uint64(1) << places.astype(np.uint64)).astype(np.int64))


def _may_be_near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= 4 * EDITS


def _occurrences(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, number, _signed(line))
                for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True)
                for number, line in _lines(text)
            ]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "number", "line"])

    return docs.mapInArrow(run, "doc_id long, number long, line long")


def _segment_keys(docs: DataFrame, own_only: bool) -> DataFrame:
    """``key, line, bits, own`` of the distinct lines of each task; ``bits`` are its letter pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, lines, bits, own = [], [], [], []
            for text in batch.column("text").to_pylist():
                for line in _long_lines(text):
                    if (name := _signed(line)) in seen:
                        continue
                    seen.add(name)
                    found = [w for w in windows(len(line), EDITS) if w[3] or not own_only]
                    keys += [_signed(line[start:end], segment) for start, end, segment, _ in found]
                    own += [w[3] for w in found]
                    lines += [name] * len(found)
                    bits += [letter_pairs(line)] * len(found)
            if len(seen) > REMEMBERED_LINES:
                seen.clear()
            columns = [pa.array(c, pa.int64()) for c in (keys, lines, bits)]
            yield pa.record_batch([*columns, pa.array(own, pa.bool_())], ["key", "line", "bits", "own"])

    return docs.select("text").mapInArrow(run, "key long, line long, bits long, own boolean")


def _near_pairs(docs: DataFrame, first: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those ``pairs(a, b)`` of line hashes whose lines are within the edits allowed."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {_signed(line): line for text in batch.column("text").to_pylist() for line in _long_lines(text)}
            yield pa.record_batch({"line": pa.array(list(found), pa.int64()), "content": pa.array(list(found.values()), pa.string())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("x", "y"))
            near = pa.array([within(a, b, EDITS) for a, b in zip(x, y, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    lines = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    holders = lines.join(first, "line").select("first.doc_id").distinct()
    contents = docs.join(holders, "doc_id").select("text").mapInArrow(read, "line long, content string")
    contents = cut_lineage(contents.join(lines, "line", "left_semi").dropDuplicates(["line"]), "lines")
    both = pairs.join(contents.select(F.col("line").alias("a"), F.col("content").alias("x")), "a").join(
        contents.select(F.col("line").alias("b"), F.col("content").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _near_lines(docs: DataFrame, first: DataFrame) -> DataFrame:
    """``id, component`` of distinct lines that are linked to others by small edits."""
    own = _segment_keys(docs, own_only=True).groupBy("key").agg(F.min(F.struct("line", "bits")).alias("first"), F.max("line").alias("last"))
    centre = own.select("key", F.col("first.line").alias("centre"), F.col("first.bits").alias("centre_bits"), "last")
    met = _segment_keys(docs, own_only=False).join(centre, "key").where("line <> centre or centre <> last")
    met = cut_lineage(met.withColumn("more", F.col("centre") != F.col("last")).drop("last"), "met")

    def pair(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    tried = met.where("line <> centre").where(_may_be_near("bits", "centre_bits")).select(*pair("line", "centre"))
    tried = cut_lineage(tried.distinct(), "pairs")
    groups = connected_components(_near_pairs(docs, first, tried))

    # Keys of several lines: whatever is not yet with the first line meets the others.
    placed = met.where("more")
    for name in ("line", "centre"):
        of = groups.select(F.col("id").alias(name), F.col("component").alias(f"{name}_group"))
        placed = placed.join(of, name, "left").withColumn(f"{name}_group", F.coalesce(f"{name}_group", name))
    placed = placed.select("key", "line", "bits", "own", "line_group", (F.col("line_group") != F.col("centre_group")).alias("open"))
    placed = cut_lineage(placed.distinct(), "placed")
    fields = F.struct("line", "bits", "own", "line_group", "open")
    x, y = (placed.select("key", fields.alias(side)) for side in "xy")
    rest = (
        x.where("x.open")
        .join(y, "key")
        .where("x.line_group <> y.line_group and (x.own or y.own) and (x.line < y.line or not y.open)")
        .where(_may_be_near("x.bits", "y.bits"))
        .select(*pair("x.line", "y.line"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    more = _near_pairs(docs, first, cut_lineage(rest, "pairs"))
    return connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """Keep the first of every group of equal or nearly equal lines and remove the others.

    ``docs(doc_id, text, ...)`` comes back with all its columns, ``text``
    without the removed lines, and ``removed_lines``, how many went. The first
    line is that of the smallest ``doc_id``, then the one highest up. Lines
    under ``MIN_CHARS`` characters go only if they equal an earlier one and
    have more than one word. Rows without an id or text stay
    unchanged. Rows that repeat an id and a text keep the same lines.
    """
    source = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held = cut_lineage(_occurrences(source), "occurrences")
    first = cut_lineage(held.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("held")), "lines")
    groups = _near_lines(source, first).withColumnRenamed("id", "line")
    grouped = first.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("held").alias("total")).where("total > 1")
    extra = (
        held.join(grouped.join(kept, "component").select("line", "kept"), "line")
        .where(F.struct("doc_id", "number") != F.col("kept"))
        .groupBy(F.col("doc_id").alias("_of_doc"))
        .agg(F.collect_set(F.struct("number", "line")).alias("_extra"))
    )
    joined = docs.join(extra, docs["doc_id"].cast("long") == F.col("_of_doc"), "left").drop("_of_doc")
    names = docs.columns
    position = names.index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new, removed = [], []
            for text, extra in zip(batch.column(position).to_pylist(), batch.column(len(names)), strict=True):
                gone = {(e["number"], e["line"]) for e in extra.as_py() or ()}
                if gone and text is not None:
                    known = dict(_lines(text))
                    lines = text.split("\n")
                    left = [line for i, line in enumerate(lines) if i not in known or (i, _signed(known[i])) not in gone]
                    removed.append(len(lines) - len(left))
                    text = "\n".join(left)
                else:
                    removed.append(0)
                new.append(text)
            columns = batch.columns[:-1]
            columns[position] = pa.array(new, pa.string())
            yield pa.record_batch([*columns, pa.array(removed, pa.int32())], [*names, "removed_lines"])

    schema = StructType([*docs.schema.fields, StructField("removed_lines", IntegerType())])
    return joined.mapInArrow(rebuild, schema)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left once lines that repeat in the corpus are removed."""
    deduped = dedupe_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return deduped.select(
        "doc_id",
        "removed_lines",
        F.length("text").alias("n_chars"),
        F.crc32("text").alias("text_crc32"),
    )
