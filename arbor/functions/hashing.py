"""Seeded, partitioning-independent hashing of keys into [0, 1)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def unit_hash(key: Column | str, seed: int = 12345) -> Column:
    """The first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    integer and divided by 2^32.

    The value depends only on the key and the seed, so a split built on it
    gives the same sides however the table is partitioned or ordered.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(TWO_TO_32)


def side_of(u: Column, weights: tuple[float, ...] = (0.7, 0.3), names: tuple[str, ...] = ("train", "test")) -> Column:
    """Name of the side whose cumulative weight range holds ``u``.

    Weights are normalised to sum to one; the last side takes the remainder.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    total = float(sum(weights))
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)
