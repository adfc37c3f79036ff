"""Running sums over a whole table in the order of one column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.workspace import cut_lineage

# Rows summed by one task.
ROWS_PER_RANGE = 500_000


def running_sums(df: DataFrame, order: str, cols: list[str], rows_per_range: int | None = None) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over all rows with a smaller ``order``.

    ``order`` must be unique. Rows are range-partitioned and written once; each
    range is summed by itself and starts from the total of the ranges before.
    """
    n = df.count()
    ranges = max(1, -(-n // (rows_per_range or ROWS_PER_RANGE)))
    spread = cut_lineage(
        df.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()), "running-sums"
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = spread.groupBy("_range").agg(*[F.sum(c).alias(c) for c in cols])
    starts = totals.select("_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_start_{c}") for c in cols])
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    joined = spread.join(F.broadcast(starts), "_range")
    return joined.select(*df.columns, *[
        (F.col(f"_start_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_before") for c in cols
    ])
