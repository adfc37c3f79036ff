"""How far the vocabulary of each source lies from the other sources of its language.

Every task folds whole documents into stripes: a term's document count and its
occurrences by source. Full tables of stripes are spilled, brought together by
term and merged. The merged stripes give each term's share in every source at
once, and from those the divergences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Stripes held before they are spilled; about 400 bytes each.
HELD_STRIPES = 300_000
#: Shares are whole numbers of parts in this many.
SCALE = 10**9
#: Cells of the term-by-source table that are worked on at once; bounds a task's memory.
CELLS = 2_000_000

#: A-Z become a-z; bytes below 0x80 that are no letters separate terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_STRIPES = "lang string, term string, docs long, sources array<int>, counts array<long>"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, lower-cased, and characters beyond ASCII."""
    return (text or "").encode().translate(_LETTERS).split()


def _stripes(lang: pa.Array, term: pa.Array, docs: np.ndarray, held: np.ndarray, sources: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A batch of stripes; ``held`` says how many of the ``sources`` and ``counts`` belong to each."""
    ends = pa.array(np.concatenate([[0], np.cumsum(held)]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in ((sources, pa.int32()), (counts, pa.int64()))]
    return pa.record_batch([lang, term, pa.array(docs, pa.int64()), *lists], ["lang", "term", "docs", "sources", "counts"])


def _fold(batches: Iterator[pa.RecordBatch], number: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Stripes of the partition's documents: occurrences by source number, and under -1 the documents."""
    stripes: dict[tuple[str, bytes], dict[int, int]] = {}

    def spill() -> Iterator[pa.RecordBatch]:
        keys, rows = list(stripes), list(stripes.values())
        stripes.clear()
        for start in range(0, len(rows), 10_000):
            part, named = rows[start : start + 10_000], keys[start : start + 10_000]
            docs = [stripe.pop(-1) for stripe in part]
            yield _stripes(
                pa.array([lang for lang, _ in named], pa.string()),
                pa.array([term for _, term in named], pa.binary()).cast(pa.string()),
                docs,
                [len(stripe) for stripe in part],
                np.fromiter(chain.from_iterable(part), np.int32),
                np.fromiter(chain.from_iterable(stripe.values() for stripe in part), np.int64),
            )

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            place = number[source]
            for term, n in Counter(terms(text)).items():
                stripe = stripes.get((lang, term))
                if stripe is None:
                    stripes[lang, term] = {-1: 1, place: n}
                else:
                    stripe[-1] += 1
                    stripe[place] = stripe.get(place, 0) + n
            if len(stripes) >= HELD_STRIPES:
                yield from spill()
    yield from spill()


def _cells(stripes: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, source number and count of every entry of the stripes."""
    sources, counts = (stripes.column(c) for c in ("sources", "counts"))
    row = np.repeat(np.arange(len(sources)), pc.list_value_length(sources).to_numpy(zero_copy_only=False))
    return row, sources.flatten().to_numpy(zero_copy_only=False), counts.flatten().to_numpy(zero_copy_only=False)


def _first_of_runs(*columns: pa.Array) -> np.ndarray:
    """Where a row differs from the one before in any column."""
    new = np.ones(len(columns[0]), bool)
    for column in columns:
        changed = pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        new[1:] = changed if column is columns[0] else new[1:] | changed
    return np.flatnonzero(new)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One stripe per language and term, of rows sorted by both."""

    def merged(rows: pa.RecordBatch) -> pa.RecordBatch:
        lang, term = rows.column("lang"), rows.column("term")
        first = _first_of_runs(lang, term)
        stripe = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
        row, source, count = _cells(rows)
        keys, place = np.unique((stripe[row] << 32) | source, return_inverse=True)
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, place, count)
        docs = np.add.reduceat(rows.column("docs").to_numpy(), first)
        held = np.bincount(keys >> 32, minlength=len(first))
        at = pa.array(first)
        return _stripes(lang.take(at), term.take(at), docs, held, (keys & 0xFFFFFFFF).astype(np.int32), sums)

    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.concat_batches([waiting, batch])
        if len(batch):
            # The last stripe may go on in the next batch.
            done = merged(batch)
            yield done[:-1]
            waiting = done[-1:]
    if waiting is not None:
        yield waiting


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / total)`` without leaving 64 bits.

    Long division with three digits at a time; exact for totals up to 9 * 10**15.
    """
    quotient, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _best(found: pa.Table, most: int) -> pa.Table:
    """The ``most`` highest values, equal ones by item."""
    return found.take(pc.sort_indices(found, [("value", "descending"), ("item", "ascending")])[:most])


def source_divergences(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the term shares of every source with its language and with the other sources.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty, other
    columns are ignored, repeated rows count each. Terms in at least
    ``least_docs`` documents of a language are kept. With ``p`` and ``q`` two
    smoothed shares of a term, in billionths, its divergence is ``(p - q)^2 / q``,
    rounded down. Returns per language and source

    * ``part = 'pair'``: every other source as ``item``, with the sum over all kept
      terms against that source's shares (0 without terms), and
    * ``part = 'term'``: the ``top_terms`` terms that the source uses more than
      its language does, with their divergence,

    each with its ``value`` and ``rank``. An empty table gives an empty result.
    Tasks hold one number per pair of sources of a language, as the result does.
    """
    spark = docs.sparkSession
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = cut_lineage(named.select("lang", "source").distinct(), "sources")
    names = [row["source"] for row in groups.select("source").distinct().orderBy("source").collect()]
    number = spark.sparkContext.broadcast({name: i for i, name in enumerate(names)})

    partial = named.mapInArrow(lambda batches: _fold(batches, number.value), _STRIPES)
    merged = partial.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merge, _STRIPES)
    kept = cut_lineage(merged.where(F.col("docs") >= least_docs), "stripes")

    sizes = {row["lang"]: row["count"] for row in kept.groupBy("lang").count().collect()}
    sources: dict[str, dict[int, int]] = {}
    for lang, source in groups.collect():
        sources.setdefault(lang, {})[number.value[source]] = 0
    cells = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    for lang, source, n in cells.groupBy("lang", "cell.sources").agg(F.sum("cell.counts")).collect():
        sources[lang][source] = n
    shared = spark.sparkContext.broadcast((sizes, sources))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sources = shared.value
        pairs: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], pa.Table] = {}

        def add(lang: str, stripes: pa.RecordBatch) -> None:
            own = np.array(list(sources[lang]))
            totals = np.array(list(sources[lang].values()), np.int64)
            place = np.zeros(own.max() + 1, np.int64)
            place[own] = np.arange(len(own))
            row, source, count = _cells(stripes)
            counts = np.zeros((len(stripes), len(own)), np.int64)
            counts[row, place[source]] = count
            p = shares(counts, totals + sizes[lang])
            sums = pairs.setdefault(lang, np.zeros((len(own), len(own)), np.int64))
            for i in range(len(own)):
                sums[i] += _excess(p[:, i : i + 1], p).sum(axis=0)
            q = shares(counts.sum(axis=1), totals.sum() + sizes[lang])
            for i, source in enumerate(own):
                more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                items = stripes.column("term").take(pa.array(more))
                found = pa.table({"item": items, "value": _excess(p[more, i], q[more])})
                known = best.get((lang, source))
                best[lang, source] = _best(pa.concat_tables([known, found]) if known else found, top_terms)

        for batch in batches:
            starts = _first_of_runs(batch.column("lang")) if len(batch) else []
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                lang = batch.column("lang")[start].as_py()
                step = max(1, CELLS // len(sources[lang]))
                for at in range(start, end, step):
                    add(lang, batch[at : min(end, at + step)])

        def rows_of(lang: str, source: int, part: str, items: pa.Array, values: pa.Array) -> pa.RecordBatch:
            same = [pa.array([x] * len(items), pa.string()) for x in (lang, names[source], part)]
            return pa.record_batch([*same, items, values], ["lang", "source", "part", "item", "value"])

        for (lang, source), found in best.items():
            for batch in found.combine_chunks().to_batches():
                yield rows_of(lang, source, "term", batch.column(0), batch.column(1))
        for lang, sums in pairs.items():
            own = list(sources[lang])
            for i, source in enumerate(own):
                others = [j for j in range(len(own)) if j != i]
                items = pa.array([names[own[j]] for j in others], pa.string())
                yield rows_of(lang, source, "pair", items, pa.array(sums[i, others]))

    emitted = kept.mapInArrow(
        compare, "lang string, source string, part string, item string, value long"
    )
    other = groups.select("lang", F.col("source").alias("item"))
    no_terms = groups.join(other, "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")
    )
    values = emitted.unionByName(no_terms).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of all documents."""
    return source_divergences(read_table(spark, data_dir, "documents"))
