"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards of bounded size, and each shard becomes a ball
tree. A query visits a tree's balls from the highest possible inner product
down, and stops when no ball left can beat its current k-th score. The first
shard a query block visits gives scores that all other shards start from.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Vectors in a shard and queries in a block, about; both bound a task's memory.
SHARD_ROWS = 20_000
BLOCK_ROWS = 2_000
#: Vectors in a leaf of a ball tree.
LEAF_ROWS = 64


def _quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` with ``floor(256 * x)`` for usable vectors only."""
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long"))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v"))


class BallTree:
    """Vectors in leaves of nearby ones; every node has a centre and a radius."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order, self.nodes = np.arange(len(ids)), []
        self._split(vectors, order, 0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres = np.array([n[0] for n in self.nodes])
        self.radii = np.array([n[1] for n in self.nodes])

    def _split(self, vectors: np.ndarray, order: np.ndarray, start: int, end: int) -> int:
        """Add the node of ``order[start:end]`` and those below it; its number."""
        own = vectors[order[start:end]]
        centre = own.mean(0)
        away = np.sqrt(((own - centre) ** 2).sum(1))
        number = len(self.nodes)
        self.nodes.append([centre, away.max(), start, end, None])
        if end - start > LEAF_ROWS and away.max() > 0:
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(1).argmax()]
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own @ (one - other), middle)]
            self.nodes[number][4] = (
                self._split(vectors, order, start, start + middle),
                self._split(vectors, order, start + middle, end),
            )
        return number

    def search(self, query: np.ndarray, own_id: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that score ``least`` or more, ties to the smaller id."""
        bound = self.centres @ query + self.radii * np.sqrt(query @ query)
        bound += 1e-9 * np.abs(bound) + 1e-6  # rounding must not hide a tie
        ids, scores = np.empty(0, np.int64), np.empty(0)
        waiting = [(-bound[0], 0)]
        while waiting:
            negative, number = heappop(waiting)
            if -negative < least:
                break
            _, _, start, end, below = self.nodes[number]
            if below:
                for child in below:
                    if bound[child] >= least:
                        heappush(waiting, (-bound[child], child))
                continue
            found = self.vectors[start:end] @ query
            good = (found >= least) & (self.ids[start:end] != own_id)
            if good.any():
                ids = np.concatenate([ids, self.ids[start:end][good]])
                scores = np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = max(least, scores[-1])
        return ids, scores


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A list column of equal lengths as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _index(vectors: DataFrame, shards: int) -> DataFrame:
    """One ball tree per shard and vector length: ``dim, shard, tree``."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree = BallTree(table["vec_id"].to_numpy(), _matrix(table["v"], len(table)))
        return pa.table({"dim": [key[0]], "shard": [key[1]], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    dealt = vectors.select("vec_id", "v", F.size("v").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
    return cut_lineage(dealt.groupBy("dim", "shard").applyInArrow(build, "dim int, shard long, tree binary"), "trees")


def _visit(queries: DataFrame, trees: DataFrame, shards: Column, k: int) -> DataFrame:
    """Search the ``shards`` (an array) of each query block; the best of each shard per query.

    Every tree goes to one task once; the blocks that ask it follow, one at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = tree = None
        for batch in batches:
            for row in range(len(batch)):
                key = batch.column("dim")[row].as_py(), batch.column("shard")[row].as_py()
                if batch.column("tree")[row].is_valid:
                    held, tree = key, pickle.loads(batch.column("tree")[row].as_py())
                    continue
                if key != held:  # no vectors of this length are in the shard
                    continue
                asked = batch.column("asked")[row].values
                found: list[list[np.ndarray]] = [[], [], []]
                vectors = _matrix(asked.field("v"), len(asked))
                for query, own, least in zip(vectors, asked.field("vec_id").to_pylist(), asked.field("least").to_pylist(), strict=True):
                    ids, scores = tree.search(query, own, k, least)
                    for part, values in zip(found, (np.full(len(ids), own), ids, scores), strict=True):
                        part.append(values)
                query_id, vec_id, score = map(np.concatenate, found)
                yield pa.record_batch(
                    {"query_id": query_id, "vec_id": vec_id, "score": score.astype(np.int64)}
                )

    blocks = (
        queries.groupBy("block", F.size("v").alias("dim"))
        .agg(F.collect_list(F.struct("vec_id", "v", "least")).alias("asked"))
        .select("dim", F.explode(shards).alias("shard"), "asked")
    )
    met = trees.unionByName(blocks, allowMissingColumns=True).repartition("dim", "shard")
    met = met.sortWithinPartitions("dim", "shard", F.col("tree").isNull())
    return met.mapInArrow(run, "query_id long, vec_id long, score long")


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``embedding``; components count as
    ``floor(256 * x)``. Returns ``query_id, rank, vec_id, score``, ties to the
    smaller ``vec_id``; fewer rows if there are fewer other vectors. A query is
    not compared with its own id, nor with vectors of another length. Null
    vectors, those with a null or non-finite component and rows without an id
    take no part. Repeated rows are each a candidate, but ask only once. Scores are exact below 2^53.
    """
    own, asked = (cut_lineage(_quantised(x).where("vec_id is not null"), "vectors") for x in (vectors, queries))
    asked = asked.dropDuplicates(["vec_id"])
    shards = max(1, -(-own.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)))
    trees = _index(own, shards)

    home = F.pmod(F.col("block"), F.lit(shards))
    nothing = F.lit(float("-inf"))
    first = cut_lineage(_visit(asked.withColumn("least", nothing), trees, F.array(home), k), "found")
    reached = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(nothing).alias("least")
    )
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != home)
    rest = asked.join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", nothing))
    found = first.unionByName(_visit(rest, trees, others, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 50 = 0"))
