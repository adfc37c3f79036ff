"""Reduced-error pruning of exact trees with rows that did not grow them."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.workspace import cut_lineage

# Levels pruned in one job; a group then holds at most 2^8 - 1 nodes and as many
# results from below.
LEVELS = 8


def _prune_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Prune the top levels of one subtree. Rows that are ``known`` are the
    roots of subtrees already pruned; ``own`` then holds their errors."""
    errors, kept = {}, []
    for node, own, known in sorted(zip(rows["node"], rows["own"], rows["known"]), key=lambda row: -len(row[0])):
        below = [errors[child] for child in (f"{node}T", f"{node}F") if child in errors]
        is_leaf = not below or own <= sum(below)
        errors[node] = own if known or is_leaf else sum(below)
        if not known:
            kept.append((node, errors[node], is_leaf))
    return pd.DataFrame(kept, columns=["node", "errors", "is_leaf"])


def prune_tree(nodes: DataFrame, reached: DataFrame, label: str = "label") -> DataFrame:
    """Turn nodes into leaves where their subtree is no better on other rows.

    ``nodes`` is a node table (``node`` path, ``depth``, ``feature``,
    ``prediction`` and more); ``reached`` counts held-out rows as ``leaf``,
    ``label``, ``n``. From the deepest level up, a node becomes a leaf if its own
    prediction is wrong for no more of its held-out rows than its pruned
    subtree. A row without a label counts as wrong.

    Returns the nodes that are left, with ``n_test`` (held-out rows that reach
    the node), ``errors`` (those the pruned tree gets wrong) and ``is_leaf``.
    """
    # A row that reaches a leaf passes every node whose path begins the leaf's.
    path = F.transform(F.sequence(F.lit(0), F.length("leaf")), lambda i: F.substring(F.col("leaf"), F.lit(1), i))
    passed = reached.select(F.explode(path).alias("node"), F.col(label).alias("_actual"), "n")
    passed = passed.groupBy("node", "_actual").agg(F.sum("n").alias("_n"))
    wrong = F.when(~F.col("_actual").eqNullSafe(F.col("prediction")), F.col("_n"))
    nodes = cut_lineage(nodes, "tree-nodes")
    own = passed.join(nodes.select("node", "prediction"), "node").groupBy("node").agg(
        F.sum("_n").alias("n_test"), F.coalesce(F.sum(wrong), F.lit(0)).alias("_own")
    )
    table = cut_lineage(nodes.join(own, "node", "left").fillna(0, ["n_test", "_own"]), "tree-nodes")

    deepest = table.agg(F.max("depth")).collect()[0][0] or 0
    blocks, below = [], None
    for top in range(deepest // LEVELS * LEVELS, -1, -LEVELS):
        rows = table.where((F.col("depth") >= top) & (F.col("depth") < top + LEVELS)).select(
            "node", F.col("_own").alias("own"), F.lit(False).alias("known")
        )
        if below is not None:
            rows = rows.unionByName(below.select("node", F.col("errors").alias("own"), F.lit(True).alias("known")))
        block = rows.groupBy(F.substring("node", 1, top)).applyInPandas(_prune_block, "node string, errors long, is_leaf boolean")
        blocks.append(cut_lineage(block, "tree-pruned"))
        below = blocks[-1].where(F.length("node") == top)
    pruned = table.drop("_own").join(reduce(lambda a, b: a.unionByName(b), blocks), "node")

    above = F.transform(F.sequence(F.lit(1), F.length("node")), lambda i: F.substring(F.col("node"), F.lit(1), i - 1))
    ancestors = pruned.where(F.length("node") > 0).select("node", F.explode(above).alias("_ancestor"))
    leaves = pruned.where("is_leaf").select(F.col("node").alias("_ancestor"))
    cut_off = ancestors.join(leaves, "_ancestor", "left_semi").select("node").distinct()
    return pruned.join(cut_off, "node", "left_anti")
