"""Parsing sparse ``label index:value ...`` lines.

A valid line is a label (``0`` or ``1``, also ``0.0`` / ``1.0``) followed by
space-separated ``index:value`` pairs with integer indices from 1 to the
feature count in strictly ascending order and decimal values; trailing
spaces are ignored. Empty lines and ``#`` comment lines are skipped; any
other line is malformed and set aside with a reason. Parsing uses built-in
array and string functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.sources.text_lines import numbered_lines

NUM_FEATURES = 4096
# A decimal value as written in a pair, e.g. 1, 0.3952, -2.5e-3.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# The accepted label spellings.
_LABELS = ["0", "1", "0.0", "1.0"]
# Indices of up to nine digits always fit an int; longer ones are out of
# range, so such lines are malformed before any cast.
_LINE = r"^(0|1|0\.0|1\.0)( +[0-9]{1,9}:" + _NUMBER + r")*$"


def parse_sparse_lines(
    lines: DataFrame, id_col: str = "example_id", text_col: str = "line", num_features: int = NUM_FEATURES,
    indented: bool = False,
) -> DataFrame:
    """Every line with ``status`` ('valid', 'skipped' or 'malformed'),
    ``reason``, the parsed ``label``, ``indices`` and ``values`` arrays, and
    ``text`` (the line without trailing spaces and, if lines may be
    ``indented``, without leading ones).

    The shape of a line is checked with one regular expression, indices and
    values are pulled out with ``regexp_extract_all`` and casts, and order is
    checked against the sorted, de-duplicated index array, so no per-element
    lambda runs.
    """
    rtrimmed = F.trim(F.col(text_col)) if indented else F.rtrim(F.col(text_col))
    # The parsed arrays come out of a generator, so a later filter on the
    # result stops there instead of being rewritten into copies of the parse.
    cells = F.array(F.struct(
        rtrimmed.alias("text"),
        F.substring_index(rtrimmed, " ", 1).alias("_label"),
        F.when(rtrimmed.rlike(_LINE), F.regexp_extract_all(rtrimmed, F.lit(r" +([0-9]+):"), 1).cast("array<int>"))
        .alias("indices"),
        F.regexp_extract_all(rtrimmed, F.lit(r":([^ ]+)"), 1).try_cast("array<double>").alias("values"),
    ))
    base = lines.select(F.col(id_col).alias("example_id"), F.col(text_col).alias("line"), F.inline(cells))
    text, label_tok, idx, vals = F.col("text"), F.col("_label"), F.col("indices"), F.col("values")
    empty = F.size(idx) == 0
    in_range = empty | ((F.array_min(idx) >= 1) & (F.array_max(idx) <= num_features))
    ascending = (F.sort_array(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx))
    skipped = (text == "") | text.startswith("#")
    reason = (
        F.when(skipped, F.lit(None))
        .when(~label_tok.isin(_LABELS), F.lit("bad label"))
        .when(idx.isNull() | vals.isNull(), F.lit("bad pair"))
        .when(~in_range, F.lit("index out of range"))
        .when(~ascending, F.lit("indices not strictly ascending"))
    )
    checked = base.withColumn("reason", reason)
    status = F.when(skipped, F.lit("skipped")).when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("malformed"))
    return checked.select(
        "example_id", "line", "text", status.alias("status"), "reason",
        F.when(~skipped & label_tok.isin(_LABELS), label_tok.cast("double")).alias("label"),
        "indices", "values",
    )


def example_pairs(parsed: DataFrame) -> DataFrame:
    """One row per pair of a valid line: ``example_id, label, feature_index, value``."""
    return parsed.where(F.col("status") == "valid").select(
        "example_id", "label", F.explode(F.arrays_zip(F.col("indices"), F.col("values"))).alias("p")
    ).select("example_id", "label", F.col("p.indices").alias("feature_index"), F.col("p.values").alias("value"))


def read_sparse_files(spark: SparkSession, path: str, quarantine: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Examples of a folder of sparse ``label index:value`` files.

    Returns one row per pair: ``line_no`` (from 1, over all files in name order),
    ``label``, ``feature_index`` and ``value``; an example without pairs gives
    one row with nulls for both. Malformed lines are written, with ``line_no``
    and the reason, to a new Parquet table at ``quarantine``.
    """
    parsed = parse_sparse_lines(numbered_lines(spark, path), "line_no", num_features=num_features, indented=True)
    malformed_lines(parsed).withColumnRenamed("example_id", "line_no").write.parquet(quarantine)
    pairs = parsed.where(F.col("status") == "valid").select(
        F.col("example_id").alias("line_no"), "label", F.explode_outer(F.arrays_zip("indices", "values")).alias("p")
    )
    return pairs.select("line_no", "label", F.col("p.indices").alias("feature_index"), F.col("p.values").alias("value"))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """``example_id, line, reason`` of the malformed lines."""
    return parsed.where(F.col("status") == "malformed").select("example_id", "line", "reason")


def as_vectors(spark: SparkSession, parsed: DataFrame, path: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Valid lines as ``(label double, features vector)`` with sparse vectors.

    The valid lines are written, normalised, as LIBSVM text under ``path``
    and read back with Spark's LIBSVM reader, which builds sparse vectors in
    the JVM.
    """
    out = parsed.where(F.col("status") == "valid").select(
        F.regexp_replace(F.col("text"), r"^[^ ]+ *", F.concat(F.col("label").cast("int").cast("string"), F.lit(" "))).alias("value")
    )
    out.write.text(path)
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
