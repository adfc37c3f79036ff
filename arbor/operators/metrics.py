"""Classification metrics from label and prediction columns.

Everything starts from a confusion table ``(group..., label, prediction, n)``
that is small (classes squared per group), so one pass over the scored rows
serves all measures, for one model or for many folds at once.

Two per-class conventions are offered. ``standard`` is one-vs-rest. In the
``legacy`` convention every cell starts at a pseudocount, ``fp`` counts
other-class rows predicted *correctly* and ``tn`` other-class rows predicted
*wrongly*; it keeps results comparable with reports made that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbor.functions.ratios import ratio, ratio_or_zero
from arbor.operators.running import running_sums

MEASURES = ["accuracy", "precision", "specificity", "recall", "f1"]


def confusion_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None, weight: str | None = None
) -> DataFrame:
    """``(by..., label, prediction, n)`` for every pair that occurs."""
    by = list(by or [])
    n = F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))
    return df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(n.alias("n"))


def zero_filled(cm: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every (label, prediction) pair over the classes of each group, with
    ``n = 0`` for pairs that never occur. A class that is only predicted still
    gets its row and column."""
    by = list(by or [])
    classes = cm.groupBy(*by).agg(
        F.array_sort(F.array_distinct(F.concat(F.collect_set("label"), F.collect_set("prediction")))).alias("_cls")
    )
    pairs = classes.select(*by, F.explode("_cls").alias("label"), "_cls").select(
        *by, "label", F.explode("_cls").alias("prediction")
    )
    return pairs.join(cm, by + ["label", "prediction"], "left").select(
        *by, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def accuracy(cm: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``n``, ``correct`` and ``accuracy = correct / n`` (null when n = 0)."""
    by = list(by or [])
    agg = cm.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))), F.lit(0)).cast("long").alias("correct"),
    )
    return agg.withColumn("accuracy", ratio(F.col("correct"), F.col("n")))


def class_recall(cm: DataFrame, cls, by: list[str] | None = None) -> DataFrame:
    """Recall of one class: ``support``, ``hits`` and ``hits / support``."""
    by = list(by or [])
    agg = cm.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("label") == F.lit(cls), F.col("n"))), F.lit(0)).cast("long").alias("support"),
        F.coalesce(
            F.sum(F.when((F.col("label") == F.lit(cls)) & (F.col("prediction") == F.lit(cls)), F.col("n"))), F.lit(0)
        ).cast("long").alias("hits"),
    )
    return agg.withColumn("class_recall", ratio(F.col("hits"), F.col("support")))


def accuracy_and_recall(cm: DataFrame, cls, by: list[str] | None = None) -> DataFrame:
    """``n``, ``accuracy`` and the recall of class ``cls`` in one aggregation."""
    by = list(by or [])
    is_cls = F.col("label") == F.lit(cls)
    agg = cm.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))), F.lit(0)).alias("_correct"),
        F.coalesce(F.sum(F.when(is_cls, F.col("n"))), F.lit(0)).alias("_support"),
        F.coalesce(F.sum(F.when(is_cls & (F.col("prediction") == F.lit(cls)), F.col("n"))), F.lit(0)).alias("_hits"),
    )
    return agg.select(
        *by, "n", ratio(F.col("_correct"), F.col("n")).alias("accuracy"),
        ratio(F.col("_hits"), F.col("_support")).alias("class_recall"),
    )


def class_cells(
    cm: DataFrame, by: list[str] | None = None, convention: str = "standard", pseudocount: int = 0
) -> DataFrame:
    """Per group and class: ``support, tp, fp, fn, tn``.

    Classes are the labels and predictions that occur in the group. Every
    cell is derived from per-class totals (support, times predicted, hits)
    and the group's row and correct counts, so no class list is crossed with
    the data.
    """
    if convention not in ("standard", "legacy"):
        raise ValueError("convention must be 'standard' or 'legacy'")
    by = list(by or [])
    parts = cm.select(
        *by,
        F.explode(F.array(
            F.struct(F.col("label").alias("class"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted"),
                     F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("hits")),
            F.struct(F.col("prediction").alias("class"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted"),
                     F.lit(0).cast("long").alias("hits")),
        )).alias("p"),
    ).select(*by, "p.*")
    per = parts.groupBy(*by, "class").agg(
        F.sum("support").cast("long").alias("support"),
        F.sum("predicted").cast("long").alias("predicted"),
        F.sum("hits").cast("long").alias("hits"),
    )
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    per = per.withColumn("_N", F.sum("support").over(grp)).withColumn("_correct", F.sum("hits").over(grp))
    p = F.lit(pseudocount).cast("long")
    tp = F.col("hits")
    if convention == "standard":
        fp = F.col("predicted") - tp
        fn = F.col("support") - tp
        tn = F.col("_N") - tp - fp - fn
    else:
        fp = F.col("_correct") - tp
        fn = F.col("support") - tp
        tn = (F.col("_N") - F.col("support")) - (F.col("_correct") - tp)
    return per.select(
        *by, "class", "support",
        (p + tp).alias("tp"), (p + fp).alias("fp"), (p + fn).alias("fn"), (p + tn).alias("tn"),
    )


def measure_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    """Accuracy, precision, specificity, recall and F1 (0/0 gives 0)."""
    return [
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tn, tn + fp).alias("specificity"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(tp, tp.cast("double") + (fp + fn).cast("double") / F.lit(2.0)).alias("f1"),
    ]


def class_measures(cells: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The five measures of every class from its cells."""
    by = list(by or [])
    return cells.select(
        *by, "class", "support", *measure_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    )


def weighted_measures(measures: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each measure averaged over classes, weighted by ``support / n`` where
    ``n`` is the group's scored row count (a never-labelled class weighs 0)."""
    by = list(by or [])
    return measures.groupBy(*by).agg(
        F.sum("support").cast("long").alias("n"),
        *[ratio(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(m) for m in MEASURES],
    )


def accuracy_interval(acc: DataFrame, z: float = 1.96, n_col: str = "n", accuracy_col: str = "accuracy") -> DataFrame:
    """Normal-approximation interval ``a ± z * sqrt(a(1-a)/n)`` (not clipped)."""
    a = F.col(accuracy_col)
    half = F.lit(z) * F.sqrt(F.try_divide(a * (F.lit(1.0) - a), F.col(n_col).cast("double")))
    return acc.withColumn("half_width", half).withColumn("low", a - F.col("half_width")).withColumn(
        "high", a + F.col("half_width")
    )


def area_under_curve(scored: DataFrame, label: str, score: str, rows_per_range: int | None = None) -> float | None:
    """The chance that a row of label 1 scores above one of label 0, ties
    counting half: the area under the ROC curve. None if either is missing."""
    counts = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros")
    )
    beaten = F.col("ones").cast("double") * (F.col("zeros_before") + F.col("zeros") / 2)
    row = running_sums(counts, "score", ["zeros"], rows_per_range).agg(
        F.sum(beaten).alias("beaten"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")
    ).collect()[0]
    return row["beaten"] / row["ones"] / row["zeros"] if row["ones"] and row["zeros"] else None
