"""Threshold tests ``feature >= t`` and their Gini gains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.functions.cleaning import complete
from arbor.operators.tree import candidate_gains, class_labels, with_value_ranges


def threshold_partition(df: DataFrame, feature: str, threshold, label: str) -> DataFrame:
    """Class counts on each side of ``feature >= threshold``: ``side, label, n``.

    The comparison is numeric; a null value goes to the false side.
    """
    side = F.coalesce(F.col(feature) >= F.lit(threshold), F.lit(False))
    return df.groupBy(side.alias("side"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def split_gains(df: DataFrame, features: list[str], label: str, classes: list | None = None) -> DataFrame:
    """Gain of every test ``feature >= t`` over the complete rows of ``df``.

    ``t`` ranges over each feature's observed values; a test whose false side
    is empty is skipped. Columns: ``feature, threshold, n_true, n_false,
    gain, _fpos``. Without labelled, complete rows there are no tests.
    """
    rows = df.where(complete(df, features) & F.col(label).isNotNull())
    classes = classes if classes is not None else class_labels(rows, label)
    if not classes:
        return df.sparkSession.createDataFrame(
            [], "feature string, threshold double, n_true long, n_false long, gain double, _fpos int"
        )
    rows, ranges = with_value_ranges(rows.withColumn("_g", F.lit(0)), features)
    cand = candidate_gains(rows, features, label, classes, ["_g"], ranges=ranges)
    name = F.array(*[F.lit(f) for f in features])[F.col("_fpos")]
    return cand.where(F.col("_candidate")).select(
        name.alias("feature"), "threshold", F.col("n_true").cast("long").alias("n_true"),
        F.col("n_false").cast("long").alias("n_false"), "gain", "_fpos",
    )


def best_split(gains: DataFrame) -> DataFrame:
    """The candidate with the largest gain rounded to 12 places; ties go to
    the later feature, then the larger threshold. No row when there is no
    candidate."""
    best = gains.agg(
        F.max(F.struct(F.round("gain", 12).alias("_r"), "_fpos", "threshold", "gain", "n_true", "feature")).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select("b.feature", "b.threshold", "b.gain", "b.n_true")
