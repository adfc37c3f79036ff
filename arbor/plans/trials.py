"""Jobs over the balance-scale trials table.

Every function takes ``(spark, data_dir)``, reads ``scale_trials`` from that
folder and returns a DataFrame. The scale has four integer features (weight
and distance on each side) and a label ``L`` (tips left), ``B`` (balanced) or
``R`` (tips right).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.cleaning import complete
from arbor.functions.hashing import unit_hash
from arbor.functions.predictors import sum_rule_prediction
from arbor.operators import gain, metrics, sampling, stats
from arbor.sources.tables import TRIAL_FEATURES, scale_trials

# The label domain of the balance-scale trials, in sorted order.
TRIAL_CLASSES = ["B", "L", "R"]
FOLDS = 100
SPLIT_SEED = 12345
TRAIN_SHARE = 0.7


def known_labels(df: DataFrame) -> DataFrame:
    """The trials unchanged; a label other than B, L, R or null stops the job and is named."""
    label = F.col("label")
    unknown = F.raise_error(F.concat(F.lit("unknown trial label: "), label)).cast("boolean")
    return df.where(F.when(label.isNull() | label.isin(TRIAL_CLASSES), F.lit(True)).otherwise(unknown))


def complete_trials(df: DataFrame) -> DataFrame:
    """Trials with all four features present."""
    return df.where(complete(df, TRIAL_FEATURES))


def scored_trials(df: DataFrame) -> DataFrame:
    """Complete trials with the fixed sum-rule stand-in prediction."""
    return complete_trials(df).withColumn("prediction", sum_rule_prediction())


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(scored_trials(scale_trials(spark, data_dir)))


# --- counts and split search -------------------------------------------------

def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per label with its share of all trials and the total."""
    return stats.class_counts(scale_trials(spark, data_dir), "label")


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observed values of each feature: the exact tree's candidate
    thresholds, with how many trials carry each."""
    return stats.observed_values(scale_trials(spark, data_dir), TRIAL_FEATURES, "int")


def subject_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini impurity of the labels each subject gave."""
    return stats.gini_by_group(scale_trials(spark, data_dir), "label", ["subject_id"])


def left_weight_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts on each side of the test ``left_weight >= 3``."""
    return gain.threshold_partition(scale_trials(spark, data_dir), "left_weight", 3, "label")


def root_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini gain of every candidate test at the root, over complete trials."""
    g = gain.split_gains(scale_trials(spark, data_dir), TRIAL_FEATURES, "label")
    return g.select("feature", F.col("threshold").cast("int").alias("threshold"), "n_true", "n_false", "gain")


def root_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best test at the root."""
    g = gain.split_gains(scale_trials(spark, data_dir), TRIAL_FEATURES, "label")
    b = gain.best_split(g)
    return b.select("feature", F.col("threshold").cast("int").alias("threshold"), "gain", "n_true")


# --- metrics of the stand-in predictor ----------------------------------------

def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of every (label, prediction) pair."""
    return metrics.zero_filled(_confusion(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored trials predicted correctly."""
    return metrics.accuracy(_confusion(spark, data_dir))


def left_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of class ``L``."""
    return metrics.class_recall(_confusion(spark, data_dir), "L")


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest cells of every class."""
    return metrics.class_cells(_confusion(spark, data_dir))


def class_confusion_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class cells under the legacy convention with a pseudocount of one."""
    return metrics.class_cells(_confusion(spark, data_dir), convention="legacy", pseudocount=1)


def class_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five one-vs-rest measures of every class."""
    return metrics.class_measures(metrics.class_cells(_confusion(spark, data_dir)))


def weighted_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted average of the five one-vs-rest measures."""
    return metrics.weighted_measures(metrics.class_measures(metrics.class_cells(_confusion(spark, data_dir))))


def weighted_measures_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted average of the five measures from legacy cells."""
    cells = metrics.class_cells(_confusion(spark, data_dir), convention="legacy", pseudocount=1)
    return metrics.weighted_measures(metrics.class_measures(cells))


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% normal-approximation interval of the stand-in's accuracy, with n
    the number of scored trials."""
    acc = metrics.accuracy(_confusion(spark, data_dir))
    return metrics.accuracy_interval(acc).select("n", "accuracy", "half_width", "low", "high")


# --- folds ---------------------------------------------------------------------

def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 contiguous folds of all trials in ``trial_id`` order."""
    t = scale_trials(spark, data_dir).select("trial_id")
    return sampling.contiguous_folds(t, ["trial_id"], FOLDS)


def fold_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 100 folds, every trial's role: its test rows or training rows."""
    folded = assign_folds(spark, data_dir)
    return sampling.fold_roles(folded, FOLDS, key_cols=["trial_id"])


def split_trials(df: DataFrame) -> DataFrame:
    """Add ``train``: complete trials whose key hashes below 0.7; the rest
    (including incomplete trials) are test trials."""
    u = unit_hash("trial_id", SPLIT_SEED)
    return df.withColumn("train", complete(df, TRIAL_FEATURES) & (u < F.lit(TRAIN_SHARE)))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials whose label contradicts most trials with the same features.

    A group of equal features has a majority label if more than half of its
    trials carry it; the others of that group are suspect.
    """
    trials = complete_trials(scale_trials(spark, data_dir))
    counts = trials.groupBy(*TRIAL_FEATURES, "label").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy(*TRIAL_FEATURES).agg(
        F.sum("n").alias("n_group"), F.max(F.struct("n", "label")).alias("top")
    ).where(2 * F.col("top.n") > F.col("n_group"))
    return trials.join(groups, TRIAL_FEATURES).where(~F.col("label").eqNullSafe(F.col("top.label"))).select(
        "trial_id", "subject_id", "label", F.col("top.label").alias("majority_label"), "n_group", F.col("top.n").alias("n_majority")
    )
