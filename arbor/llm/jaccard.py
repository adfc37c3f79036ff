"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Prefix filtering: shingles are put in one global order, rare ones first. Two
sets similar enough must share one of their first few shingles, so only
those are joined. Length, positional and suffix bounds discard pairs before
the exact comparison.

Large groups of near copies are never expanded into all pairs: each shared
shingle first links its members to one central document; afterwards only
pairs that are still in different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arbor.llm.components import connected_components
from arbor.llm.words import WordHashes, lists, shingle_set, signed, texts
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Shingle frequencies are summed in 2^18 hashed counters, whatever the corpus size (1 MB to each task).
COUNTER_BITS = 18
#: Equal hash ranges over which the suffix bound compares two sets.
RANGES = 64
#: Shingles counted at once; bounds a task's memory.
CHUNK = 1_000_000

_RANGE = np.uint64(64 - 6)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents the shingles of each hashed counter occur, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals, waiting, size = WordHashes(), np.zeros(1 << COUNTER_BITS, np.int64), [], 0
        for batch in batches:
            for text in texts(batch):
                waiting.append(shingle_set(hashes.of(text), width))
                size += len(waiting[-1])
                if size > CHUNK:
                    totals += np.bincount(_counter(np.concatenate(waiting)), minlength=len(totals))
                    waiting, size = [], 0
        if waiting:
            totals += np.bincount(_counter(np.concatenate(waiting)), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.record_batch({"counter": pa.array(used, pa.int32()), "n": pa.array(totals[used])})

    table = (
        docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    ).toPandas()
    totals = np.zeros(1 << COUNTER_BITS, np.int64)
    totals[table["counter"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return totals


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs``: set size, a hash naming the whole set, how common its
    shingles are, and the prefix of rarest shingles that any similar set must meet."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, frequency = WordHashes(), shared.value
        for batch in batches:
            sizes, nodes, common, prefixes, ranges = [], [], [], [], []
            for text in texts(batch):
                shingles = shingle_set(hashes.of(text), width)
                n = len(shingles)
                often = frequency[_counter(shingles)]
                needed = -(-percent * n // 100)
                # Hashes ascend and the sort is stable, so all documents share one order.
                rarest = np.argsort(often, kind="stable")[: n - needed + 1]
                sizes.append(n)
                nodes.append(xxh64_intdigest(shingles.tobytes()))
                common.append(float(np.log1p(often).mean()) if n else 0.0)
                prefixes.append(signed(shingles[rarest]))
                ranges.append(np.bincount((shingles >> _RANGE).astype(np.int64), minlength=RANGES))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n": pa.array(sizes, pa.int32()),
                    "node": pa.array(signed(np.array(nodes, np.uint64))),
                    "common": pa.array(common, pa.float32()),
                    "prefix": lists(prefixes, pa.int64()),
                    "ranges": lists(ranges, pa.int64()).cast(pa.list_(pa.int32())),
                }
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n int, node long, common float, prefix array<long>, ranges array<int>"
    )


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional bounds on two members of one shingle's list.

    Two sets of sizes n and m link when ``(100 + percent) * overlap >= percent * (n + m)``.
    The first shingle that linked sets share lies in both prefixes, and nothing before it
    is shared, so their overlap is at most what each set has from there on. A pair may
    fail this at later shared shingles; it is then still found at its first.
    """
    n, m, i, j = (F.col(f"{side}.{field}") for field in ("n", "place") for side in (a, b))
    most = F.least(n - i, m - j)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * most >= percent * (n + m))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Whole shingle sets of the documents in ``wanted(doc_id)``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(text), width) for text in texts(batch)]
            yield pa.record_batch(
                {
                    "node": pa.array(signed(np.array([xxh64_intdigest(s.tobytes()) for s in sets], np.uint64))),
                    "shingles": lists([signed(s) for s in sets], pa.int64()),
                }
            )

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id")
    return found.select("text").mapInArrow(build, "node long, shingles array<long>")


def _sides(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the columns of ``nodes`` for either end."""
    for side in "ab":
        pairs = pairs.join(nodes.select([F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in nodes.columns]), side)
    return pairs


def _candidates(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair once, without those that the suffix bound excludes: no range of
    hashes can overlap by more than the smaller of its two counts."""
    both = _sides(pairs.distinct(), sets.select("node", "n", "ranges"))
    most = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    kept = both.where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))
    return cut_lineage(kept.select("a", "b"), "pairs")


def _linked(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the candidate ``pairs(a, b)`` whose whole sets are similar enough."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(sets, "node").select("doc_id").distinct()
    both = _sides(pairs, cut_lineage(_shingle_sets(docs, wanted, width), "shingles"))
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(
        (100 + percent) * overlap >= percent * (F.size("shingles_a") + F.size("shingles_b"))
    ).select("a", "b")


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(f"{x}.node", f"{y}.node").alias("a"), F.greatest(f"{x}.node", f"{y}.node").alias("b")]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked by Jaccard similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two rows
    link when ``100 * intersection >= percent * union`` of their distinct
    ``width``-word shingles. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links. Null and empty texts have no shingles and stand alone. A row
    without a ``doc_id`` takes no part in links and has no component. Repeated
    rows are each returned. An empty table gives an empty result.
    """
    rows = cut_lineage(_signatures(docs, width, percent), "signatures")
    sets = cut_lineage(
        rows.where("n > 0 and doc_id is not null")
        .groupBy("node")
        .agg(*[F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", "common", "prefix", "ranges"))]),
        "sets",
    )
    members = sets.select("node", F.posexplode("prefix").alias("place", "shingle"))
    repeated = members.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1").select("shingle")
    met = cut_lineage(members.join(repeated, "shingle"), "met")
    met = cut_lineage(met.join(sets.select("node", "n", "common"), "node"), "members")

    # First every shingle's members against the most typical of them.
    centre = met.groupBy("shingle").agg(F.max(F.struct("common", "node", "n", "place")).alias("y"))
    near_centre = (
        met.select("shingle", F.struct("node", "n", "place").alias("x"))
        .join(centre, "shingle")
        .where((F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent))
    )
    tried = _candidates(near_centre.select(*_pair("x", "y")), sets, percent)
    found = connected_components(_linked(docs, sets, tried, width, percent))

    # Then whatever still lies in different components, against all members of the shingle.
    placed = met.join(found.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    placed = cut_lineage(placed, "members")
    split = (
        placed.groupBy("shingle")
        .agg(
            F.max_by("component", F.struct("common", "node")).alias("main"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        .where("low <> high")
        .select("shingle", "main")
    )
    fields = F.struct("node", "n", "place", "component")
    outside = placed.join(split, "shingle").where("component <> main").select("shingle", "main", fields.alias("x"))
    rest = (
        outside.join(placed.select("shingle", fields.alias("y")), "shingle")
        .where("x.component <> y.component and (y.component = main or x.node < y.node)")
        .where(_may_link("x", "y", percent))
        .select(*_pair("x", "y"))
        .join(tried, ["a", "b"], "left_anti")
    )
    more = _linked(docs, sets, _candidates(rest, sets, percent), width, percent)
    found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    groups = sets.select("node", "doc_id").join(found.withColumnRenamed("id", "node"), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        rows.join(groups.join(least, "component").select("node", "component_id"), "node", "left")
        .select(
            "doc_id",
            F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with all columns, without near duplicates: the smallest ``doc_id`` of each group stays.

    Of rows that repeat an id and its text one stays; rows without an id all stay.
    """
    groups = cut_lineage(near_duplicates(docs, width, percent), "groups")
    left_out = groups.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(left_out, "doc_id", "left_anti")
    again = kept.join(repeated, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    once = kept.join(repeated, "doc_id", "left_anti").unionByName(again.dropDuplicates(["doc_id", "_text"]).drop("_text"))
    return once.select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=85)
