"""Division helpers that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double; null when the denominator is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` in double, with 0/0 (and x/0) reported as 0."""
    return F.coalesce(ratio(num, den), F.lit(0.0))
