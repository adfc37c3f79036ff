"""Cross-validation of exact Gini trees over contiguous folds.

All folds are grown as one forest: the training multiset of fold ``f`` is the
count of each distinct ``(features, label)`` row over all rows minus its count
in fold ``f``, so no raw row is copied ``k`` times; only the distinct rows
are, once per tree. Test rows are scored collapsed the same way, and the
result is a per-fold confusion table from which every measure follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.operators.sampling import contiguous_folds
from arbor.operators.tree import BROADCAST_ROW_LIMIT, grow_exact_trees
from arbor.workspace import cut_lineage


def leaf_predictions(nodes: DataFrame, routed: DataFrame, tree_col: str | None = None) -> DataFrame:
    """Join each routed row to the prediction of the leaf it reached."""
    keys = [tree_col] if tree_col else []
    leaves = nodes.where(F.col("_fpos").isNull()).select(*keys, F.col("node").alias("leaf"), "prediction")
    n = leaves.count()
    side = F.broadcast(leaves) if n <= BROADCAST_ROW_LIMIT else leaves
    return routed.join(side, keys + ["leaf"])


def exact_tree_fold_confusion(
    rows: DataFrame,
    features: list[str],
    label: str,
    order_cols: list[str],
    k: int,
    classes: list,
    reserve_last: bool = False,
    max_depth: int | None = None,
    rows_per_bucket: int | None = None,
    trees_per_batch: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cross-validate an exact tree over ``k`` contiguous folds of ``rows``.

    Rows (complete, labelled) are ordered by ``order_cols`` and cut into
    ``k`` folds, or ``k + 1`` chunks when ``reserve_last`` is set, the last
    chunk then only ever training data. Fold ``f`` is predicted by a tree grown
    on all other chunks.

    The working set holds one copy of the distinct rows per tree; with
    ``trees_per_batch`` the folds are grown that many at a time, bounding it
    for data whose rows rarely repeat.

    Returns ``(confusion, sizes)``: ``fold, label, prediction, n`` over the
    test rows of every fold, and ``fold, n_train, n_test``.
    """
    chunks = k + 1 if reserve_last else k
    extra = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    folded = contiguous_folds(rows.select(*order_cols, *features, label), order_cols, chunks, **extra)
    counts = folded.groupBy("fold", *[F.col(f).cast("double").alias(f) for f in features], label).agg(
        F.count(F.lit(1)).alias("_c")
    )
    counts = cut_lineage(counts)
    by_fold = F.map_from_entries(F.collect_list(F.struct("fold", "_c")))
    totals = cut_lineage(counts.groupBy(*features, label).agg(F.sum("_c").alias("_total"), by_fold.alias("_by_fold")))
    batch = trees_per_batch or k
    pieces = []
    for first in range(0, k, batch):
        last = min(k, first + batch) - 1
        per_tree = totals.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("tree"))
        own = F.coalesce(F.try_element_at("_by_fold", "tree"), F.lit(0))
        per_tree = per_tree.select("tree", *features, label, (F.col("_total") - own).alias("_w"), own.alias("_c"))
        nodes, routed = grow_exact_trees(
            per_tree, features, label, tree_col="tree", weight_col="_w", classes=classes, max_depth=max_depth,
            probe_weight="_c",
        )
        scored = leaf_predictions(nodes, routed, tree_col="tree")
        pieces.append(scored.groupBy(F.col("tree").alias("fold"), F.col(label).alias("label"), "prediction").agg(
            F.sum("n").cast("long").alias("n")
        ))
    confusion = reduce(lambda a, b: a.unionByName(b), pieces)
    total = counts.agg(F.sum("_c")).collect()[0][0]
    sizes = counts.where(F.col("fold") < k).groupBy("fold").agg(F.sum("_c").cast("long").alias("n_test")).select(
        F.col("fold").cast("int").alias("fold"), (F.lit(total) - F.col("n_test")).cast("long").alias("n_train"), "n_test"
    )
    return confusion.withColumn("fold", F.col("fold").cast("int")), sizes
