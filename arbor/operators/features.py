"""Feature encoding: frequency-ranked category codes, one-hot slots and
vector assembly, as tables and as an MLlib pipeline.

Categories are ranked by their row count in the fitting rows, most frequent
first, ties in code-point order; text is compared exactly. With ``k``
categories a column gets ``k - 1`` one-hot slots and the last-ranked
category has all zeros. Rows whose category was never seen in fitting are
skipped when transforming.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, value, n, code`` for every value of each column.

    Code 0 goes to the most frequent value; equal counts are ordered by the
    value's text. Null values are not coded.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = df.select(F.inline(cells)).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    rank = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(rank) - 1).cast("double"))


def one_hot_slots(codes: DataFrame) -> DataFrame:
    """``column_name, value, slot, bit``: each coded value's one-hot slots
    with the last category dropped (its slots are all 0)."""
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    sized = codes.withColumn("_k", k)
    return sized.where(F.col("_k") > 1).select(
        "column_name", "value", "code", F.explode(F.sequence(F.lit(0), F.col("_k") - 2)).alias("slot")
    ).select(
        "column_name", "value", F.col("slot").cast("int").alias("slot"),
        (F.col("code") == F.col("slot").cast("double")).cast("int").alias("bit"),
    )


def encoding_pipeline(
    categorical: list[str],
    order: list[str],
    classifier=None,
    features_col: str = "features",
) -> Pipeline:
    """Indexers, one-hot encoders and an assembler (plus an optional
    classifier) as one MLlib pipeline, fitted on training rows only.

    ``order`` lists the assembled inputs: numeric column names and the
    categorical names, the latter replaced by their one-hot vectors.
    """
    idx = [f"_{c}_idx" for c in categorical]
    vec = [f"_{c}_vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="skip", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"),
        VectorAssembler(
            inputCols=[f"_{c}_vec" if c in categorical else c for c in order], outputCol=features_col,
            handleInvalid="error",
        ),
    ]
    if classifier is not None:
        stages.append(classifier)
    return Pipeline(stages=stages)


def feature_terms(pipeline_model, categorical: list[str], order: list[str]) -> list[str]:
    """Names of the assembled slots: numeric columns by name, and
    ``column=value`` for each categorical value that owns a slot."""
    labels = pipeline_model.stages[0].labelsArray
    by_col = dict(zip(categorical, labels))
    terms = []
    for c in order:
        if c in by_col:
            terms += [f"{c}={v}" for v in by_col[c][:-1]]
        else:
            terms.append(c)
    return terms


def slots(df: DataFrame, keys: list[str], features_col: str = "features") -> DataFrame:
    """One row per (row, slot) of an assembled vector: ``keys..., slot, value``."""
    return df.select(*keys, F.posexplode(vector_to_array(features_col)).alias("slot", "value")).select(
        *keys, F.col("slot").cast("int").alias("slot"), "value"
    )
