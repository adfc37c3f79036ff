"""Summary statistics against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from arbor.operators import stats


def test_correlation_pairwise(spark):
    rnd = np.random.default_rng(1)
    rows = []
    for i in range(300):
        a = float(rnd.normal())
        b = a * 0.5 + float(rnd.normal())
        rows.append((a if i % 7 else None, b if i % 11 else float("nan"), 3.0, i))
    df = spark.createDataFrame(rows, "a double, b double, k double, i long")
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in stats.correlation_matrix(df, ["a", "b", "k", "i"]).collect()}
    assert len(got) == 16
    pairs = [(x, y) for x, y, *_ in rows if x is not None and not math.isnan(y)]
    want = np.corrcoef(np.array(pairs).T)[0, 1]
    assert got[("a", "b")][0] == len(pairs)
    assert got[("a", "b")][1] == pytest.approx(want, abs=1e-9)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")][1] == 1.0
    assert got[("k", "k")][1] is None and got[("a", "k")][1] is None


def test_quantiles_and_distinct(spark):
    values = [float(v) for v in range(1000)] + [float("nan"), None]
    df = spark.createDataFrame([(v, str(int(v) % 37) if v == v and v is not None else None) for v in values],
                               "x double, s string")
    q = stats.quantile_cut_points(df, ["x"], parts=4).collect()
    assert [r["p_index"] for r in q] == [1, 2, 3]
    for r in q:
        assert r["n"] == 1000
        assert abs(r["threshold"] - r["p_index"] * 250) <= 2
    d = {r["column_name"]: (r["distinct"], r["nulls"]) for r in stats.approx_distinct(df).collect()}
    assert d["s"][1] == 2 and abs(d["s"][0] - 37) <= 2
    assert abs(d["x"][0] - 1001) / 1001 < 0.05 and d["x"][1] == 1


def test_gini_and_class_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c")], "g long, y string")
    g = {r["g"]: (r["n"], r["gini"]) for r in stats.gini_by_group(df, "y", ["g"]).collect()}
    assert g[1][0] == 3 and g[1][1] == pytest.approx(1 - (4 + 1) / 9)
    assert g[2] == (1, 0.0)
    c = {r["label"]: (r["n"], r["share"], r["total"]) for r in stats.class_counts(df, "y").collect()}
    assert c["a"] == (2, 0.5, 4)


def test_correlation_of_an_empty_table(spark):
    found = stats.correlation_matrix(spark.createDataFrame([], "a double, b int"), ["a", "b"]).collect()
    assert len(found) == 4 and all(r["n"] == 0 and r["r"] is None for r in found)
