"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.workspace import cut_lineage


def _towards_minimum(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one around it.

    With ``all_neighbours`` the larger neighbours of a node move to the
    minimum of its whole neighbourhood; otherwise the node and its smaller
    neighbours do. Minima are aggregated before the shuffle, so a node with
    very many neighbours is no burden for one task.
    """
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    around = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v"))) if all_neighbours else down
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = around.join(least, "u")
    if all_neighbours:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``: the smallest reachable id.

    Alternates the two linking steps until the edges form stars around the
    minima and no longer change; each round is a written table, so no plan
    grows and a lost executor costs one round at most. Edges with a null end
    and loops are ignored. Nodes without an edge are absent from the result.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = cut_lineage(_towards_minimum(_towards_minimum(edges, True), False), "edges")
