"""Comma-separated text: a sink that writes any table losslessly and a
reader that infers column types from the values.

The format is standard CSV: a header line, fields quoted with double quotes
when needed and quotes doubled inside them, an empty field for null, ``NaN``
for not-a-number, and timestamps in ISO form with microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nanValue": "NaN"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as CSV text that :func:`read_csv_inferred`
    reads back to the same values (leading and trailing spaces kept)."""
    cols = [
        F.date_format(F.col(f.name), _ISO_MICROS).alias(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    (df.select(*cols).write.options(**_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header: names from the header line, types inferred
    from the values (int, bigint, double, timestamp, else string)."""
    return (spark.read.options(**_OPTIONS).option("inferSchema", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
