"""Jobs over the raw, headerless balance-scale file (one row per line).

Lines are parsed with :mod:`arbor.sources.scale_lines`; invalid lines are
written to a quarantine table under the checkpoint folder and the job goes
on with the valid rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators import metrics, stats
from arbor.operators.crossval import exact_tree_fold_confusion
from arbor.plans.trials import FOLDS, TRIAL_CLASSES
from arbor.sources.scale_lines import parse_scale_lines, rejected_rows, valid_rows
from arbor.sources.tables import TRIAL_FEATURES, scale_lines
from arbor.workspace import cut_lineage, fresh_path

log = logging.getLogger(__name__)


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines parsed once and written, with invalid lines quarantined
    (``line_id, line, reason``) in their own table."""
    parsed = cut_lineage(parse_scale_lines(scale_lines(spark, data_dir)), "scale-lines")
    quarantine = fresh_path(spark, "scale-lines-quarantine")
    rejected_rows(parsed).write.parquet(quarantine)
    log.info("invalid scale lines written to %s", quarantine)
    return parsed


def scan_scale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid lines in file order."""
    return valid_rows(parsed_lines(spark, data_dir))


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the four features over the valid lines."""
    rows = valid_rows(parse_scale_lines(scale_lines(spark, data_dir)))
    return stats.correlation_matrix(rows, TRIAL_FEATURES, with_counts=False)


def kfold_exact_tree_scale_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 contiguous folds of the valid lines in file order, each predicted
    by an exact tree grown on the others: mean fold measures and an accuracy
    interval over all tested rows."""
    rows = valid_rows(parsed_lines(spark, data_dir))
    confusion, _ = exact_tree_fold_confusion(rows, TRIAL_FEATURES, "label", ["line_id"], FOLDS, TRIAL_CLASSES)
    confusion = cut_lineage(confusion, "scale-file-confusion")
    cells = metrics.class_cells(confusion, by=["fold"])
    per_fold = metrics.weighted_measures(metrics.class_measures(cells, by=["fold"]), by=["fold"])
    correct = metrics.accuracy(confusion, by=["fold"]).select("fold", "correct")
    summary = per_fold.join(correct, "fold").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("correct").cast("long").alias("_correct"),
        *[F.avg(m).alias(m) for m in metrics.MEASURES],
    ).withColumn("_a", F.try_divide(F.col("_correct").cast("double"), F.col("n_rows").cast("double")))
    interval = metrics.accuracy_interval(summary, n_col="n_rows", accuracy_col="_a")
    return interval.select("n_rows", *metrics.MEASURES, "half_width")
