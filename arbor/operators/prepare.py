"""Selecting, cleaning and rewriting the columns a model uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from arbor.functions.cleaning import complete


def select_labelled(df: DataFrame, target: str, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, the target renamed ``label``, then the features.
    Values are passed through untouched (no trimming or case folding)."""
    return df.select(*(keep or []), F.col(target).alias("label"), *features)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null in ``cols`` and no NaN in their floating columns.
    Other columns do not matter; an empty string is not null."""
    return df.where(complete(df, cols))


def replace_with_mean(df: DataFrame, cols: list[str], means: dict[str, float], keep: list[str]) -> DataFrame:
    """One copy of ``df`` per column ``f`` of ``cols``, with ``f`` overwritten
    by ``means[f]`` in every row and the other columns unchanged (as double).

    The copies come from one scan: each row is exploded into ``len(cols)``
    variants tagged ``feature``. The means are a handful of literals; a mean
    of None (no rows) gives null.
    """
    tagged = df.select(*keep, *cols, F.explode(F.array(*[F.lit(c) for c in cols])).alias("feature"))
    return tagged.select(
        "feature", *keep,
        *[F.when(F.col("feature") == F.lit(c), F.lit(means[c]).cast("double")).otherwise(F.col(c).cast("double")).alias(c)
          for c in cols],
    )


def numeric_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` of every numeric column, in table
    order (positions count all columns). Read from the schema only."""
    rows = [
        (i, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
        if isinstance(f.dataType, NumericType)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def first_record_pairs(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """The first record in ``order_cols`` order as ``position, column_name,
    data_type, value`` rows, one per column; values rendered as text (nulls
    stay null). Uses a top-1 per partition, never a full sort."""
    first = df.orderBy(*order_cols).limit(1)
    cells = F.array(*[
        F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).cast("string").alias("value"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return first.select(F.inline(cells))
