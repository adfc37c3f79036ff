"""Reproducible train/test splits and contiguous folds.

Both are computed from the data's own keys, so they do not change when the
table is re-partitioned, re-ordered or re-read, and they need no shuffle of
whole rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.functions.hashing import side_of, unit_hash
from arbor.workspace import cut_lineage

# Rows per range bucket when ranking rows for contiguous folds.
ROWS_PER_BUCKET = 500_000


def hash_split(
    df: DataFrame,
    key: str,
    seed: int = 12345,
    weights: tuple[float, ...] = (0.7, 0.3),
    names: tuple[str, ...] = ("train", "test"),
    side_col: str = "side",
    unit_col: str | None = None,
) -> DataFrame:
    """Add the split side of every row from a seeded md5 hash of ``key``.

    Every row of one key lands on the same side. ``unit_col`` (optional) keeps
    the hash value in [0, 1).
    """
    u = unit_hash(key, seed)
    out = df.withColumn(unit_col or "_u", u).withColumn(side_col, side_of(F.col(unit_col or "_u"), weights, names))
    return out if unit_col else out.drop("_u")


def ranked(
    df: DataFrame,
    order_cols: list[str],
    rank_col: str = "_rank",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    total: int | None = None,
) -> tuple[DataFrame, int]:
    """Add the 0-based position of each row in ``order_cols`` order.

    A global ``row_number`` would pull every row into one task. Instead rows
    are range-partitioned on all order columns plus a seeded salt (so even a
    key repeated on a third of the rows is spread over many ranges), the
    ranges are written once, counted, and a row's position is its range's
    offset plus its ``row_number`` inside the range. Rows equal in every
    order column are interchangeable, so the salt only decides which copy
    takes which of their positions. Only the per-range counts reach the
    driver. Returns the ranked frame and the row count.
    """
    n = df.count() if total is None else total
    buckets = max(1, -(-n // rows_per_bucket))
    salted = df.withColumn("_salt", F.rand(seed=17))
    spread = salted.repartitionByRange(buckets, *order_cols, "_salt").withColumn("_bucket", F.spark_partition_id())
    spread = cut_lineage(spread, "ranked")
    sizes = spread.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(*order_cols, "_salt")
    out = spread.join(F.broadcast(offsets), "_bucket").withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("long")
    ).drop("_bucket", "_offset", "_salt")
    return out, n


def contiguous_folds(
    df: DataFrame,
    order_cols: list[str],
    k: int,
    fold_col: str = "fold",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Cut rows, in ``order_cols`` order, into ``k`` contiguous folds.

    With ``N`` rows, ``q, m = divmod(N, k)``: the first ``m`` folds hold
    ``q + 1`` rows and the rest ``q``. Fails when ``N < k``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    out, n = ranked(df, order_cols, "_rank", rows_per_bucket)
    if n < k:
        raise ValueError(f"{n} rows cannot be cut into {k} folds")
    q, m = divmod(n, k)
    r = F.col("_rank")
    big = m * (q + 1)
    fold = F.when(r < F.lit(big), F.floor(r / F.lit(q + 1))).otherwise(
        F.lit(m) + F.floor((r - F.lit(big)) / F.lit(q))
    )
    return out.withColumn(fold_col, fold.cast("int")).drop("_rank")


def fold_roles(folded: DataFrame, k: int, fold_col: str = "fold", key_cols: list[str] | None = None) -> DataFrame:
    """For every fold ``f`` and row: ``role`` is 'test' when the row is in
    fold ``f`` and 'train' otherwise (``k`` output rows per input row)."""
    keys = key_cols or [c for c in folded.columns if c != fold_col]
    return folded.select(
        *keys, F.col(fold_col).alias("_own"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias(fold_col)
    ).select(
        F.col(fold_col).cast("int").alias(fold_col), *keys,
        F.when(F.col("_own") == F.col(fold_col), F.lit("test")).otherwise(F.lit("train")).alias("role"),
    )
