"""A fixed, imperfect predictor for the balance-scale trials.

It compares the sums ``weight + distance`` of each side instead of the
products the physics implies, so it is right often but not always. Metric
jobs use it as a stand-in model whose predictions need no fitting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_rule_prediction(
    left_weight: str = "left_weight",
    left_distance: str = "left_distance",
    right_weight: str = "right_weight",
    right_distance: str = "right_distance",
) -> Column:
    """'L' when the left sum is larger, 'R' when smaller, else 'B'."""
    left = F.col(left_weight) + F.col(left_distance)
    right = F.col(right_weight) + F.col(right_distance)
    return F.when(left > right, F.lit("L")).when(left < right, F.lit("R")).otherwise(F.lit("B"))
