"""Model jobs over the passenger register: fits, batch scoring, holdout
evaluation, contiguous-fold cross-validation and mean-ablation importance.

Encoders (category indexers, one-hot encoders, assembler) and the model are
always fitted on training rows only, as one MLlib pipeline. Splits are made
once by a seeded hash of the passenger key and reused by every fit of a job;
the fits of one job run concurrently on the same session.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.functions.ratios import ratio
from arbor.operators import features as feat
from arbor.operators import metrics, models
from arbor.operators.sampling import contiguous_folds
from arbor.operators.tree import grow_exact_trees
from arbor.plans.passengers import clean_rows, clean_split, numeric_means
from arbor.sources.tables import (
    PASSENGER_CATEGORICAL,
    PASSENGER_FEATURES,
    PASSENGER_KEY,
    PASSENGER_NUMERIC,
    passengers,
)
from arbor.workspace import cut_lineage, fresh_path

PASSENGER_CLASSES = [0, 1]
FOLDS = 10
PARALLEL_FITS = 4
EXACT_DEPTH = 4


def _training_frame(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("label").cast("double"))


def _pipeline(classifier):
    return feat.encoding_pipeline(PASSENGER_CATEGORICAL, PASSENGER_FEATURES, classifier)


def _prepared_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the train flag, written once so every fit of a job
    reads the same rows."""
    return cut_lineage(_training_frame(clean_split(spark, data_dir)), "passenger-split")


def _scored(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "label", F.col("label").cast("int")
    )


def _fit_logistic(train: DataFrame, **params):
    return _pipeline(models.logistic(**params)).fit(train)


def _fit_tree(train: DataFrame):
    return _pipeline(models.binned_tree()).fit(train)


def _in_parallel(tasks):
    with ThreadPoolExecutor(max_workers=min(PARALLEL_FITS, max(1, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of unpenalised logistic regression on clean training rows."""
    split = _prepared_split(spark, data_dir)
    model = _fit_logistic(split.where("train"))
    terms = feat.feature_terms(model, PASSENGER_CATEGORICAL, PASSENGER_FEATURES)
    return models.coefficient_table(spark, model.stages[-1], terms)


def logreg_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of elastic-net logistic regression (penalty 0.3, L1 share
    0.8, 10 iterations) on clean training rows."""
    split = _prepared_split(spark, data_dir)
    model = _fit_logistic(split.where("train"), max_iter=10, reg=0.3, l1_share=0.8)
    terms = feat.feature_terms(model, PASSENGER_CATEGORICAL, PASSENGER_FEATURES)
    return models.coefficient_table(spark, model.stages[-1], terms)


def tree_binned_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the default binned decision tree on clean training rows."""
    split = _prepared_split(spark, data_dir)
    model = _fit_tree(split.where("train"))
    return models.tree_node_table(spark, model.stages[-1])


def batch_score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and prediction of every usable clean test row from a
    logistic-regression pipeline fitted on the training rows."""
    split = _prepared_split(spark, data_dir)
    model = _fit_logistic(split.where("train"))
    scored = _scored(model, split.where(~F.col("train")))
    p = models.positive_probability()
    return scored.select(*PASSENGER_KEY, "label", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def score_unlabelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival for rows without a label, with logistic regression
    trained on all clean labelled rows; the scored rows are written as a
    table under the checkpoint folder and read back."""
    raw = passengers(spark, data_dir)
    train = _training_frame(clean_rows(raw))
    model = _fit_logistic(train)
    unlabelled = raw.where(F.col("survived").isNull()).select(*PASSENGER_KEY, *PASSENGER_FEATURES)
    unlabelled = unlabelled.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in PASSENGER_FEATURES]))
    unlabelled = unlabelled.where(~F.isnan("fare") & ~F.isnan("age"))
    p = models.positive_probability()
    scored = model.transform(unlabelled).select(
        *PASSENGER_KEY, p.alias("probability"), (p > 0.5).cast("int").alias("prediction")
    )
    path = fresh_path(spark, "scored-unlabelled")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def _holdout_counts(scored: DataFrame, n_train: int) -> DataFrame:
    """Zero-filled binary confusion counts, each row repeating the summary."""
    return _holdout_from_counts(scored.sparkSession, metrics.confusion_counts(scored), n_train)


def _holdout_from_counts(spark: SparkSession, cm: DataFrame, n_train: int) -> DataFrame:
    cells = spark.createDataFrame(
        [(a, b) for a in PASSENGER_CLASSES for b in PASSENGER_CLASSES], "label int, prediction int"
    )
    full = cells.join(cm, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
    everything = Window.partitionBy()
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).over(everything)
    support0 = F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).over(everything)
    hits0 = F.sum(F.when((F.col("label") == 0) & (F.col("prediction") == 0), F.col("n")).otherwise(0)).over(everything)
    n_test = F.sum("n").over(everything)
    return full.select(
        "label", "prediction", "n", F.lit(n_train).cast("long").alias("n_train"), n_test.cast("long").alias("n_test"),
        ratio(correct, n_test).alias("accuracy"), ratio(hits0, support0).alias("class0_recall"),
    )


def holdout_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts, accuracy and class-0 recall of logistic regression."""
    split = _prepared_split(spark, data_dir)
    train = split.where("train")
    model = _fit_logistic(train)
    return _holdout_counts(_scored(model, split.where(~F.col("train"))), train.count())


def holdout_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts, accuracy and class-0 recall of the binned tree."""
    split = _prepared_split(spark, data_dir)
    train = split.where("train")
    model = _fit_tree(train)
    return _holdout_counts(_scored(model, split.where(~F.col("train"))), train.count())


def _summary(name: str, scored: DataFrame, n_train: int) -> DataFrame:
    cm = metrics.confusion_counts(scored)
    return metrics.accuracy_and_recall(cm, 0).select(
        F.lit(name).alias("model"), F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"),
        "accuracy", F.col("class_recall").alias("class0_recall"),
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and the binned tree on one shared split, one
    summary row per model."""
    split = _prepared_split(spark, data_dir)
    train, test = split.where("train"), split.where(~F.col("train"))
    n_train = train.count()
    lr, tree = _in_parallel([lambda: _fit_logistic(train), lambda: _fit_tree(train)])
    return _summary("logistic", _scored(lr, test), n_train).unionByName(
        _summary("tree", _scored(tree, test), n_train)
    )


def _kfold(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    clean = _training_frame(clean_rows(passengers(spark, data_dir)))
    folded = cut_lineage(contiguous_folds(clean, PASSENGER_KEY, FOLDS), "passenger-folds")
    sizes = folded.groupBy("fold").agg(F.count(F.lit(1)).alias("_size")).collect()
    total = sum(r["_size"] for r in sizes)

    def one(f: int):
        def run():
            model = fit(folded.where(F.col("fold") != f))
            scored = _scored(model, folded.where(F.col("fold") == f))
            row = metrics.accuracy_and_recall(metrics.confusion_counts(scored), 0).collect()[0]
            size = next(r["_size"] for r in sizes if r["fold"] == f)
            return (f, total - size, row["n"], row["accuracy"], row["class_recall"])
        return run

    rows = _in_parallel([one(f) for f in range(FOLDS)])
    return spark.createDataFrame(
        rows, "fold int, n_train bigint, n_test bigint, accuracy double, class0_recall double"
    )


def kfold_logreg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold contiguous cross-validation of the logistic-regression model."""
    return _kfold(spark, data_dir, _fit_logistic)


def kfold_tree_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold contiguous cross-validation of the binned-tree model."""
    return _kfold(spark, data_dir, _fit_tree)


def ablation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in class-0 recall of the binned tree when one numeric feature
    is replaced by its training mean in all rows and the tree is refitted on
    the same split."""
    split = _prepared_split(spark, data_dir)
    means = numeric_means(split.where("train"))
    variants = [("base", split)] + [
        (c, split.withColumn(c, F.lit(float(means[c])))) for c in PASSENGER_NUMERIC
    ]

    def one(data: DataFrame):
        def run():
            model = _fit_tree(data.where("train"))
            cm = metrics.confusion_counts(_scored(model, data.where(~F.col("train"))))
            return metrics.class_recall(cm, 0).collect()[0]["class_recall"]
        return run

    recalls = _in_parallel([one(d) for _, d in variants])
    base = recalls[0]
    rows = [
        (name, base, r, abs(base - r) if base is not None and r is not None else None)
        for (name, _), r in zip(variants[1:], recalls[1:])
    ]
    return spark.createDataFrame(rows, "feature string, base double, ablated double, abs_diff double")


def _exact_tree_nodes(train: DataFrame) -> DataFrame:
    return grow_exact_trees(train, PASSENGER_NUMERIC, "label", classes=PASSENGER_CLASSES, max_depth=EXACT_DEPTH)


def tree_exact_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Gini tree to depth 4 on the numeric features of clean training
    rows, with thresholds at observed values."""
    nodes = _exact_tree_nodes(clean_split(spark, data_dir).where("train"))
    return nodes.select(
        "node", F.col("depth").cast("int").alias("depth"), "feature", "threshold", "gain", "n", "n_0", "n_1",
        F.col("prediction").cast("int").alias("prediction"),
    )



def tree_exact_passengers_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable rule of every leaf of the depth-4 exact passenger tree, with
    its class counts, so its predictions can be explained."""
    from arbor.operators.tree import tree_rules

    nodes = _exact_tree_nodes(clean_split(spark, data_dir).where("train"))
    return tree_rules(nodes, PASSENGER_CLASSES).select("leaf", "rule", "n_0", "n_1")


def holdout_exact_tree_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts, accuracy and class-0 recall of the depth-4
    exact tree on the numeric passenger features, on the same split as the
    MLlib models; test rows are routed while the tree grows."""
    split = clean_split(spark, data_dir)
    train, test = split.where("train"), split.where(~F.col("train"))
    tuples = test.select(*PASSENGER_NUMERIC, "label").groupBy(*PASSENGER_NUMERIC, "label").agg(
        F.count(F.lit(1)).alias("_c")
    )
    nodes, routed = grow_exact_trees(
        train, PASSENGER_NUMERIC, "label", classes=PASSENGER_CLASSES, max_depth=EXACT_DEPTH,
        probe=tuples, probe_weight="_c",
    )
    leaves = nodes.where(F.col("_fpos").isNull()).select(F.col("node").alias("leaf"), "prediction")
    scored = routed.join(F.broadcast(leaves), "leaf")
    cm = scored.groupBy(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")).agg(
        F.sum("n").cast("long").alias("n")
    )
    return _holdout_from_counts(spark, cm, train.count())


def kfold_exact_tree_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold contiguous cross-validation of the depth-4 exact tree on the
    numeric passenger features: accuracy and class-0 recall per fold, for
    comparison with the binned tree on the same folds. Folds are grown five
    at a time, since passenger rows rarely repeat."""
    from arbor.operators.crossval import exact_tree_fold_confusion

    clean = clean_rows(passengers(spark, data_dir))
    confusion, sizes = exact_tree_fold_confusion(
        clean, PASSENGER_NUMERIC, "label", PASSENGER_KEY, FOLDS, PASSENGER_CLASSES,
        max_depth=EXACT_DEPTH, trees_per_batch=5,
    )
    summary = metrics.accuracy_and_recall(confusion, 0, by=["fold"])
    return sizes.join(summary, "fold").select(
        "fold", "n_train", "n_test", "accuracy", F.col("class_recall").alias("class0_recall")
    )


def ablation_importance_exact_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in class-0 recall of the depth-4 exact passenger tree when one
    numeric feature is set to its clean-training mean in all rows and the
    tree is regrown on the same split.

    The base tree and the five ablated trees grow together as one forest
    keyed by ``variant``; test rows ride along and leave with their leaf.
    """
    split = clean_split(spark, data_dir)
    means = numeric_means(split.where("train"))
    variants = ["base"] + PASSENGER_NUMERIC
    tagged = split.select(
        "label", "train", *PASSENGER_NUMERIC,
        F.explode(F.sequence(F.lit(0), F.lit(len(PASSENGER_NUMERIC)))).alias("variant"),
    ).select(
        "label", "train", "variant",
        *[F.when(F.col("variant") == i + 1, F.lit(float(means[c]))).otherwise(F.col(c).cast("double")).alias(c)
          for i, c in enumerate(PASSENGER_NUMERIC)],
    )
    test = tagged.where(~F.col("train")).groupBy("variant", *PASSENGER_NUMERIC, "label").agg(
        F.count(F.lit(1)).alias("_c")
    )
    nodes, routed = grow_exact_trees(
        tagged.where("train"), PASSENGER_NUMERIC, "label", tree_col="variant", classes=PASSENGER_CLASSES,
        max_depth=EXACT_DEPTH, probe=test, probe_weight="_c",
    )
    leaves = nodes.where(F.col("_fpos").isNull()).select("variant", F.col("node").alias("leaf"), "prediction")
    cm = routed.join(F.broadcast(leaves), ["variant", "leaf"]).groupBy(
        "variant", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    ).agg(F.sum("n").cast("long").alias("n"))
    recall = metrics.accuracy_and_recall(cm, 0, by=["variant"]).select("variant", "class_recall")
    recall = recall.withColumn(
        "base", F.max(F.when(F.col("variant") == 0, F.col("class_recall"))).over(Window.partitionBy())
    )
    names = F.array(*[F.lit(v) for v in variants])
    return recall.where(F.col("variant") > 0).select(
        names[F.col("variant")].alias("feature"), "base", F.col("class_recall").alias("ablated"),
        F.abs(F.col("base") - F.col("class_recall")).alias("abs_diff"),
    )
