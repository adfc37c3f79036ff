"""Row completeness tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def complete(df: DataFrame, cols: list[str]) -> Column:
    """True when none of ``cols`` is null and no floating column is NaN."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    tests = []
    for c in cols:
        t = F.col(c).isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            t = t & ~F.isnan(F.col(c))
        tests.append(t)
    return reduce(lambda a, b: a & b, tests, F.lit(True))
