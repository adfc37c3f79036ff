"""MLlib models: logistic regression and binned decision trees, their
parameter tables and scoring outputs."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession


def logistic(max_iter: int = 100, reg: float = 0.0, l1_share: float = 0.0, tol: float = 1e-6,
             standardize: bool = True, label_col: str = "label", features_col: str = "features") -> LogisticRegression:
    """Binomial logistic regression with an intercept (threshold 0.5)."""
    return LogisticRegression(
        maxIter=max_iter, regParam=reg, elasticNetParam=l1_share, tol=tol, standardization=standardize,
        fitIntercept=True, threshold=0.5, family="binomial", labelCol=label_col, featuresCol=features_col,
    )


def binned_tree(max_depth: int = 5, max_bins: int = 32, label_col: str = "label", features_col: str = "features",
                seed: int = 12345) -> DecisionTreeClassifier:
    """Gini decision tree on binned thresholds (at most ``max_bins`` - 1
    candidate thresholds per continuous feature), at least one row per leaf."""
    return DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, impurity="gini", minInstancesPerNode=1,
        labelCol=label_col, featuresCol=features_col, seed=seed,
    )


def coefficient_table(spark: SparkSession, model, terms: list[str]) -> DataFrame:
    """``term, coefficient`` with the intercept first, then one row per slot.

    The coefficients are the fitted model's (small, driver-side) parameters,
    on the original feature scale.
    """
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(terms):
        raise ValueError(f"{len(coefs)} coefficients for {len(terms)} terms")
    rows = [("intercept", float(model.intercept))] + [(t, float(c)) for t, c in zip(terms, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def positive_probability(prob_col: str = "probability") -> Column:
    """P(label = 1) from an MLlib probability vector."""
    return vector_to_array(prob_col)[1]


def tree_node_table(spark: SparkSession, tree_model) -> DataFrame:
    """One row per node of a fitted MLlib decision tree: ``node_id`` (root 0,
    children of ``i`` at ``2i+1`` for the ``slot <= threshold`` side and
    ``2i+2``), ``depth``, ``slot`` and ``threshold`` (null at leaves),
    ``n`` training rows and ``prediction``.

    A binary categorical split is written as ``slot <= 0.5``, its children
    ordered so that the first one holds category 0. The walk reads the
    model's own node objects, which are bounded by ``2^(maxDepth+1)``.
    """
    rows = []
    stack = [(tree_model._java_obj.rootNode(), 0, 0)]
    while stack:
        node, node_id, depth = stack.pop()
        n = int(node.impurityStats().count())
        pred = int(node.prediction())
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            slot = int(split.featureIndex())
            left, right = node.leftChild(), node.rightChild()
            if split.getClass().getSimpleName() == "ContinuousSplit":
                threshold = float(split.threshold())
            else:
                threshold = 0.5
                if 0.0 not in list(split.leftCategories()):
                    left, right = right, left
            rows.append((node_id, depth, slot, threshold, n, pred))
            stack.append((left, 2 * node_id + 1, depth + 1))
            stack.append((right, 2 * node_id + 2, depth + 1))
        else:
            rows.append((node_id, depth, None, None, n, pred))
    return spark.createDataFrame(
        sorted(rows), "node_id int, depth int, slot int, threshold double, n bigint, prediction int"
    )
