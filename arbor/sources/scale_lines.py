"""Parsing headerless balance-scale lines: ``label,lw,ld,rw,rd``.

A valid line, after dropping one trailing carriage return and the spaces
around each field, has exactly five comma-separated fields: a label ``L``,
``B`` or ``R`` (case matters) and four digits from 1 to 5. Every other line
is set aside with a reason instead of failing the job. Parsing is a single
projection with built-in string functions, so it runs inside whole-stage
code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.sources.tables import TRIAL_FEATURES
from arbor.sources.text_lines import numbered_lines

LABELS = ["L", "B", "R"]


def parse_scale_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when valid).

    Columns: ``line_id, line, label, left_weight, left_distance,
    right_weight, right_distance, reason``.
    """
    stripped = F.regexp_replace(F.col(text_col), "\r$", "")
    fields = F.split(stripped, ",", -1)
    # The fields come out of a generator, so a later filter on the result
    # stops there instead of being rewritten into many copies of the split.
    cells = F.array(F.struct(
        F.trim(stripped).alias("_blank"), F.size(fields).alias("_n"),
        *[F.trim(F.get(fields, i)).alias(f"_p{i}") for i in range(5)],
    ))
    trimmed = lines.select(F.col(id_col).alias("line_id"), F.col(text_col).alias("line"), F.inline(cells))
    parts = [F.col(f"_p{i}") for i in range(5)]
    # Longer digit strings are out of range, so only single digits are cast.
    digits = [p.rlike("^[0-9]+$") for p in parts[1:]]
    short = [p.rlike("^[0-9]$") for p in parts[1:]]
    values = [F.when(d, p.cast("int")) for d, p in zip(short, parts[1:])]
    in_range = reduce(lambda a, b: a & b, [F.coalesce(v.between(1, 5), F.lit(False)) for v in values])
    reason = (
        F.when(F.col("_blank") == "", F.lit("empty line"))
        .when(F.col("_n") != 5, F.lit("wrong field count"))
        .when(~parts[0].isin(LABELS), F.lit("bad label"))
        .when(~reduce(lambda a, b: a & b, digits), F.lit("non-integer value"))
        .when(~in_range, F.lit("value out of range"))
    )
    return trimmed.select(
        "line_id", "line",
        F.when(F.col("_n") == 5, parts[0]).alias("label"),
        *[F.when(F.col("_n") == 5, v).alias(name) for v, name in zip(values, TRIAL_FEATURES)],
        reason.alias("reason"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "label", *TRIAL_FEATURES)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """``line_id, line, reason`` of the lines set aside."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def read_scale_files(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Typed rows of a folder of headerless trials files, in file order.

    Returns ``line_no`` (from 1, over all files in name order), the label and the
    four integers of every valid line. All other lines are written, with
    ``line_no`` and the reason, to a new Parquet table at ``quarantine``.
    """
    parsed = parse_scale_lines(numbered_lines(spark, path), id_col="line_no")
    rejected_rows(parsed).withColumnRenamed("line_id", "line_no").write.parquet(quarantine)
    return valid_rows(parsed).withColumnRenamed("line_id", "line_no")
