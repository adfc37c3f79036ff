"""Exact Gini trees on the balance-scale trials.

Training trials are the complete trials whose key hashes below 0.7; all other
trials are test trials. Trees are unpruned unless a depth is given. Each job
grows its tree in Spark (one aggregation and one routing join per level) and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators import metrics
from arbor.operators.crossval import exact_tree_fold_confusion, leaf_predictions
from arbor.operators.pruning import prune_tree
from arbor.operators.tree import (
    BROADCAST_ROW_LIMIT,
    count_column_names,
    grow_exact_trees,
    leaf_distribution,
    tree_rules,
)
from arbor.plans.trials import FOLDS, TRIAL_CLASSES, complete_trials, known_labels, split_trials
from arbor.sources.tables import TRIAL_FEATURES, scale_trials
from arbor.workspace import cut_lineage

COUNTS = count_column_names(TRIAL_CLASSES)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_trials(known_labels(scale_trials(spark, data_dir)))


def _grow(train: DataFrame, max_depth: int | None = None) -> DataFrame:
    return grow_exact_trees(train, TRIAL_FEATURES, "label", classes=TRIAL_CLASSES, max_depth=max_depth)


def _node_table(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        "node", F.col("depth").cast("int").alias("depth"), "feature",
        F.col("threshold").cast("int").alias("threshold"), "gain", "n", *COUNTS, "prediction",
    )


def grow_and_score(
    train: DataFrame,
    test: DataFrame,
    features: list[str],
    label: str,
    classes: list,
    tree_col: str | None = None,
    max_depth: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Grow exact trees on ``train`` and route every row of ``test`` with them.

    Test rows are collapsed to their distinct feature tuples, which ride
    along with the training rows through the level jobs; the reached leaf
    and its prediction are then joined back to the rows null-safely (nulls go
    to the false side). Returns ``(nodes, test with leaf and prediction)``.
    """
    keys = ([tree_col] if tree_col else []) + features
    tuples = test.select(*keys).distinct()
    nodes, routed = grow_exact_trees(
        train, features, label, tree_col=tree_col, classes=classes, max_depth=max_depth, probe=tuples
    )
    nodes = cut_lineage(nodes, "tree-nodes")
    routed = cut_lineage(leaf_predictions(nodes, routed.drop(label, "n"), tree_col), "tree-scored")
    n = routed.count()
    side = F.broadcast(routed) if n <= BROADCAST_ROW_LIMIT else routed
    side = side.select(*[F.col(c).alias(f"_k_{c}") for c in keys], F.col("leaf"), F.col("prediction"))
    cond = [test[c].cast("double").eqNullSafe(side[f"_k_{c}"]) if c in features else test[c].eqNullSafe(side[f"_k_{c}"])
            for c in keys]
    return nodes, test.join(side, cond).drop(*[f"_k_{c}" for c in keys])


def tree_exact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the unpruned exact tree on the training trials."""
    s = _split(spark, data_dir)
    return _node_table(_grow(s.where("train")))


def tree_exact_depth_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the exact tree grown only to depth 3."""
    s = _split(spark, data_dir)
    return _node_table(_grow(s.where("train"), max_depth=3))


def tree_exact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf reached by every test trial and that leaf's training counts."""
    s = _split(spark, data_dir)
    test = s.where(~F.col("train")).select("trial_id", *TRIAL_FEATURES)
    nodes, scored = grow_and_score(s.where("train"), test, TRIAL_FEATURES, "label", TRIAL_CLASSES)
    leaves = nodes.where(F.col("_fpos").isNull()).select(F.col("node").alias("leaf"), *COUNTS)
    return scored.join(F.broadcast(leaves), "leaf").select("trial_id", "leaf", *COUNTS)


def tree_exact_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the exact tree after pruning with the test trials."""
    s = _split(spark, data_dir)
    test = s.where(~F.col("train")).groupBy(*TRIAL_FEATURES, "label").agg(F.count(F.lit(1)).alias("_c"))
    nodes, routed = grow_exact_trees(
        s.where("train"), TRIAL_FEATURES, "label", classes=TRIAL_CLASSES, probe=test, probe_weight="_c"
    )
    reached = routed.groupBy("leaf", "label").agg(F.sum("n").alias("n"))
    kept = F.col("is_leaf") == F.lit(False)
    return prune_tree(nodes, reached).select(
        "node", F.col("depth").cast("int").alias("depth"), F.when(kept, F.col("feature")).alias("feature"),
        F.when(kept, F.col("threshold")).cast("int").alias("threshold"), "n", "n_test", "errors", "prediction",
    )


def leaf_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and truncated percentages of every leaf."""
    s = _split(spark, data_dir)
    return leaf_distribution(_grow(s.where("train")), TRIAL_CLASSES)


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-label prediction of the exact tree for every test trial."""
    s = _split(spark, data_dir)
    test = s.where(~F.col("train")).select("trial_id", "label", *TRIAL_FEATURES)
    _, scored = grow_and_score(s.where("train"), test, TRIAL_FEATURES, "label", TRIAL_CLASSES)
    return scored.select("trial_id", "label", "prediction")


def tree_predict_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction for every test trial from its leaf's truncated percentages.

    Of the labels with the highest percentage, the one whose first training
    trial in the leaf has the smallest key wins.
    """
    s = _split(spark, data_dir)
    _, scored = grow_and_score(
        s.where("train"), s.select("trial_id", "label", "train", *TRIAL_FEATURES), TRIAL_FEATURES, "label", TRIAL_CLASSES
    )
    scored = cut_lineage(scored.select("trial_id", "label", "train", "leaf"), "trial-leaves")
    seen = scored.where("train and label is not null").groupBy("leaf", "label").agg(
        F.count(F.lit(1)).alias("n"), F.min("trial_id").alias("first")
    )
    total = F.sum("n").over(Window.partitionBy("leaf"))
    pct = F.floor(F.col("n").cast("double") / total.cast("double") * F.lit(100.0))
    best = seen.withColumn("pct", pct).groupBy("leaf").agg(
        F.max_by("label", F.struct("pct", -F.col("first"))).alias("prediction")
    )
    return scored.where(~F.col("train")).join(best, "leaf").select("trial_id", "label", "prediction")


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conjunction of tests leading to every leaf, with its counts."""
    s = _split(spark, data_dir)
    nodes = _grow(s.where("train"))
    return tree_rules(nodes, TRIAL_CLASSES, threshold_text=F.col("threshold").cast("long").cast("string"))


def exact_ablation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in test accuracy when one feature is replaced by its training
    mean in all trials and the tree is regrown.

    The base tree and the four ablated trees grow together as one forest
    keyed by ``variant``; the four means are one small aggregate.
    """
    s = _split(spark, data_dir)
    means = s.where("train").agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in TRIAL_FEATURES]).collect()[0]
    variants = ["base"] + TRIAL_FEATURES
    tagged = s.select(
        "trial_id", "label", "train", *TRIAL_FEATURES,
        F.explode(F.sequence(F.lit(0), F.lit(len(TRIAL_FEATURES)))).alias("variant"),
    ).select(
        "trial_id", "label", "train", "variant",
        *[F.when(F.col("variant") == i + 1, F.lit(float(means[f]) if means[f] is not None else None))
          .otherwise(F.col(f).cast("double")).alias(f) for i, f in enumerate(TRIAL_FEATURES)],
    )
    test = tagged.where(~F.col("train"))
    _, scored = grow_and_score(
        tagged.where("train"), test, TRIAL_FEATURES, "label", TRIAL_CLASSES, tree_col="variant"
    )
    acc = scored.groupBy("variant").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    )
    acc = acc.withColumn("base", F.max(F.when(F.col("variant") == 0, F.col("accuracy"))).over(Window.partitionBy()))
    names = F.array(*[F.lit(v) for v in variants])
    return acc.where(F.col("variant") > 0).select(
        names[F.col("variant")].alias("feature"), "base", F.col("accuracy").alias("ablated"),
        F.abs(F.col("base") - F.col("accuracy")).alias("abs_diff"),
    )


def _fold_measures(confusion: DataFrame, convention: str, pseudocount: int) -> DataFrame:
    cells = metrics.class_cells(confusion, by=["fold"], convention=convention, pseudocount=pseudocount)
    return metrics.weighted_measures(metrics.class_measures(cells, by=["fold"]), by=["fold"])


def kfold_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold weighted one-vs-rest measures of exact trees over 100
    contiguous folds of the complete trials."""
    valid = complete_trials(known_labels(scale_trials(spark, data_dir))).where("label is not null")
    confusion, sizes = exact_tree_fold_confusion(valid, TRIAL_FEATURES, "label", ["trial_id"], FOLDS, TRIAL_CLASSES)
    m = _fold_measures(confusion, "standard", 0)
    return sizes.join(m, "fold").select(
        "fold", "n_train", "n_test", "accuracy", "precision", "specificity", "recall", "f1"
    )


def kfold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over the 100 folds of each weighted measure."""
    per_fold = kfold_measures(spark, data_dir)
    return per_fold.agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        *[F.avg(m).alias(m) for m in metrics.MEASURES],
    )


def kfold_measures_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation in the legacy style: 101 contiguous chunks, the
    first 100 tested, legacy cells with a pseudocount of one, weighted by
    support."""
    valid = complete_trials(known_labels(scale_trials(spark, data_dir))).where("label is not null")
    confusion, sizes = exact_tree_fold_confusion(
        valid, TRIAL_FEATURES, "label", ["trial_id"], FOLDS, TRIAL_CLASSES, reserve_last=True
    )
    m = _fold_measures(confusion, "legacy", 1)
    return sizes.join(m, "fold").select(
        "fold", "n_test", "accuracy", "precision", "specificity", "recall", "f1"
    )
