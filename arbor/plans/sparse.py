"""Jobs over raw sparse ``label index:value`` lines."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators import models
from arbor.sources.libsvm import NUM_FEATURES, as_vectors, example_pairs, malformed_lines, parse_sparse_lines
from arbor.sources.tables import sparse_examples
from arbor.workspace import cut_lineage, fresh_path

log = logging.getLogger(__name__)


def parsed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines parsed once and written; malformed lines are quarantined
    (``example_id, line, reason``) in their own table."""
    parsed = cut_lineage(parse_sparse_lines(sparse_examples(spark, data_dir)), "sparse-lines")
    quarantine = fresh_path(spark, "sparse-quarantine")
    malformed_lines(parsed).write.parquet(quarantine)
    log.info("malformed sparse lines written to %s", quarantine)
    return parsed


def scan_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (example, pair) of the valid lines."""
    return example_pairs(parsed_examples(spark, data_dir))


def elastic_net_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net logistic regression (penalty 0.3, L1 share 0.8, 10
    iterations, standardised) on all valid lines: the intercept and one
    coefficient per feature index."""
    parsed = parsed_examples(spark, data_dir)
    data = as_vectors(spark, parsed, fresh_path(spark, "sparse-libsvm"), NUM_FEATURES)
    model = models.logistic(max_iter=10, reg=0.3, l1_share=0.8).fit(data)
    terms = [f"f{i}" for i in range(1, NUM_FEATURES + 1)]
    return models.coefficient_table(spark, model, terms)


FALSE_DISCOVERIES = 0.05


def sparse_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every sparse feature with the label, and which to keep.

    ``keep`` follows Benjamini and Hochberg: about 5% of the kept features have
    no relation to the label. A feature is 0 in examples that do not list it.
    """
    parsed = parse_sparse_lines(sparse_examples(spark, data_dir), indented=True).where("status = 'valid'")
    examples = cut_lineage(parsed.select("label", "indices", "values"), "sparse-examples")
    total = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).collect()[0]
    x, y = F.col("p.values"), F.col("label")
    sums = examples.select("label", F.explode(F.arrays_zip("indices", "values")).alias("p")).where(x != 0).groupBy(
        F.col("p.indices").alias("feature_index")
    ).agg(F.count(F.lit(1)).alias("n_lines"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    n, ones = F.lit(float(total["n"])), F.lit(total["ones"]).cast("double")
    spread = F.sqrt(F.greatest(n * F.col("xx") - F.col("x") ** 2, F.lit(0.0)) * (n * ones - ones * ones))
    r = F.coalesce(F.try_divide(n * F.col("xy") - F.col("x") * ones, spread), F.lit(0.0))
    # At most one row per index, of which there are NUM_FEATURES.
    rows = sums.select("feature_index", "n_lines", r.alias("r"), (n * r * r).alias("score")).orderBy(F.desc("score")).collect()
    chances = [math.erfc(math.sqrt(row["score"] / 2)) for row in rows]
    passed = [p for i, p in enumerate(chances, 1) if p <= i / len(rows) * FALSE_DISCOVERIES]
    return spark.createDataFrame(
        [(*row, p <= passed[-1] if passed else False) for row, p in zip(rows, chances)],
        "feature_index int, n_lines long, r double, score double, keep boolean",
    )
