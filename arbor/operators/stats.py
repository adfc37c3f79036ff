"""Summary statistics: class counts, means, candidate values, Gini impurity,
Pearson correlations, approximate quantiles and distinct counts.

Each is a single aggregation pass with map-side combine; results are small
and returned as DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from arbor.functions.ratios import ratio


def class_counts(df: DataFrame, label: str, by: list[str] | None = None) -> DataFrame:
    """Rows per label (per group): ``n``, ``share = n / total`` and ``total``."""
    by = list(by or [])
    counts = df.groupBy(*by, F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    counts = counts.withColumn("total", F.sum("n").over(grp).cast("long"))
    return counts.select(*by, "label", "n", ratio(F.col("n"), F.col("total")).alias("share"), "total")


def column_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``n`` rows and the mean of each column, as double."""
    return df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def observed_values(df: DataFrame, cols: list[str], value_type: str = "double") -> DataFrame:
    """Distinct non-null values of each column with their row counts:
    ``feature, threshold, n``. These are an exact tree's candidate tests."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("threshold")) for c in cols])
    long = df.select(F.inline(cells)).where(F.col("threshold").isNotNull())
    return long.groupBy("feature", "threshold").agg(F.count(F.lit(1)).alias("n"))


def gini_by_group(df: DataFrame, label: str, by: list[str]) -> DataFrame:
    """Per group: ``n`` rows and ``gini = 1 - sum_l (n_l / n)^2``.

    Counts are taken per (group, label) first, so a hot group is combined
    map-side before the shuffle.
    """
    per = df.groupBy(*by, F.col(label).alias("_l")).agg(F.count(F.lit(1)).alias("_n"))
    agg = per.groupBy(*by).agg(F.sum("_n").cast("long").alias("n"), F.collect_list("_n").alias("_ns"))
    shares = F.aggregate(
        "_ns", F.lit(0.0), lambda acc, x: acc + F.pow(x.cast("double") / F.col("n").cast("double"), 2)
    )
    return agg.select(*by, "n", (F.lit(1.0) - shares).alias("gini"))


def _usable(df: DataFrame, c: str):
    t = dict((f.name, f.dataType) for f in df.schema.fields)[c]
    ok = F.col(c).isNotNull()
    if isinstance(t, (DoubleType, FloatType)):
        ok = ok & ~F.isnan(F.col(c))
    return ok


def correlation_matrix(df: DataFrame, cols: list[str], with_counts: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``.

    Pairwise complete: a pair uses the rows where both values are non-null
    and not NaN. ``r`` is the population covariance over the product of the
    population standard deviations on those rows; null when fewer than two
    rows or either side is constant.

    Each row is unpivoted to one ``(pair, x, y)`` row per column pair, so the
    aggregations stay narrow (and code-generated) however many columns there
    are. Two scans of plain sums: the first gives each pair's count, sums,
    minima and maxima, the second the centred cross and square sums around
    the pair means. Centring keeps the result exact to rounding even for
    large values, constancy is decided exactly by min = max, and the
    symmetric half is mirrored so ``r(a, b)`` equals ``r(b, a)`` and the
    diagonal is exactly 1 where defined. Only per-pair sums (a few numbers
    per pair) reach the driver.
    """
    spark = df.sparkSession
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]

    def unpivoted(centre: dict | None) -> DataFrame:
        cells = []
        for j, (a, b) in enumerate(pairs):
            both = _usable(df, a) & _usable(df, b)
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            if centre is not None:
                xa, xb = xa - F.lit(centre[j][0]), xb - F.lit(centre[j][1])
            cells.append(F.struct(F.lit(j).alias("_j"), xa.alias("_x"), xb.alias("_y")))
        return df.select(F.inline(F.array(*cells)))

    first = {
        r["_j"]: r for r in unpivoted(None).groupBy("_j").agg(
            F.count("_x").alias("n"), F.sum("_x").alias("sx"), F.sum("_y").alias("sy"),
            F.min("_x").alias("lo_x"), F.max("_x").alias("hi_x"), F.min("_y").alias("lo_y"), F.max("_y").alias("hi_y"),
        ).collect()
    }
    centre = dict.fromkeys(range(len(pairs)), (0.0, 0.0))
    centre |= {j: (r["sx"] / r["n"], r["sy"] / r["n"]) for j, r in first.items() if r["n"]}
    second = {
        r["_j"]: r for r in unpivoted(centre).groupBy("_j").agg(
            F.sum(F.col("_x") * F.col("_y")).alias("sxy"), F.sum(F.col("_x") * F.col("_x")).alias("sxx"),
            F.sum(F.col("_y") * F.col("_y")).alias("syy"),
        ).collect()
    }
    rows = []
    for j, (a, b) in enumerate(pairs):
        one, two = first.get(j), second.get(j)  # absent for an empty table
        n = one["n"] if one else 0
        defined = n >= 2 and one["lo_x"] != one["hi_x"] and one["lo_y"] != one["hi_y"]
        if not defined:
            r = None
        elif a == b:
            r = 1.0
        else:
            r = max(-1.0, min(1.0, two["sxy"] / math.sqrt(two["sxx"] * two["syy"])))
        rows.append((a, b, n, r))
        if a != b:
            rows.append((b, a, n, r))
    out = spark.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")
    return out if with_counts else out.drop("n")


def quantile_cut_points(
    df: DataFrame, cols: list[str], parts: int = 32, accuracy: int = 10_000
) -> DataFrame:
    """Approximate ``p/parts`` quantiles (p = 1..parts-1) of each column over
    its non-null, non-NaN values: ``feature, p_index, threshold, n``.

    Each threshold is an observed value whose rank is within ``n / accuracy``
    of ``p * n / parts``; ``n`` is exact. All columns share one pass.
    """
    probs = [p / parts for p in range(1, parts)]
    masked = [F.when(_usable(df, c), F.col(c).cast("double")) for c in cols]
    row = df.agg(*[
        agg for c, m in zip(cols, masked)
        for agg in (F.percentile_approx(m, probs, accuracy).alias(f"q_{c}"), F.count(m).alias(f"n_{c}"))
    ])
    cells = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"q_{c}").alias("_q"), F.col(f"n_{c}").alias("n")) for c in cols
    ])
    return row.select(F.inline(cells)).select(
        "feature", F.posexplode("_q").alias("_i", "threshold"), "n"
    ).select("feature", (F.col("_i") + 1).cast("int").alias("p_index"), "threshold", F.col("n").cast("long").alias("n"))


def approx_distinct(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.04) -> DataFrame:
    """Estimated distinct non-null values (HyperLogLog++, relative standard
    error ``rsd``) and the exact null count of each column, in one pass."""
    cols = cols or df.columns
    row = df.agg(*[
        agg for c in cols
        for agg in (F.approx_count_distinct(F.col(c), rsd).alias(f"d_{c}"), F.count_if(F.col(c).isNull()).alias(f"z_{c}"))
    ])
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").cast("long").alias("distinct"), F.col(f"z_{c}").cast("long").alias("nulls"))
        for c in cols
    ])
    return row.select(F.inline(cells))
