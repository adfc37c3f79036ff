"""Hash splits and contiguous folds."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from arbor.operators.sampling import contiguous_folds, fold_roles, hash_split


def expected_fold(r: int, n: int, k: int) -> int:
    q, m = divmod(n, k)
    return r // (q + 1) if r < m * (q + 1) else m + (r - m * (q + 1)) // q


@pytest.mark.parametrize("n,k,per_bucket", [(1003, 100, 97), (250, 7, 1000), (100, 100, 13), (5, 1, 2)])
def test_contiguous_folds(spark, n, k, per_bucket):
    keys = [(i * 37 + (i % 11) * 1_000_003,) for i in range(n)]
    df = spark.createDataFrame(keys, "key long").repartition(5)
    got = {r["key"]: r["fold"] for r in contiguous_folds(df, ["key"], k, rows_per_bucket=per_bucket).collect()}
    ordered = sorted(k_[0] for k_ in keys)
    assert got == {key: expected_fold(r, n, k) for r, key in enumerate(ordered)}


def test_folds_with_repeated_keys(spark):
    rows = [(i // 3, i % 3) for i in range(301)]
    df = spark.createDataFrame(rows, "a long, b long")
    folds = contiguous_folds(df, ["a", "b"], 10, rows_per_bucket=40).collect()
    sizes = {}
    for r in folds:
        sizes[r["fold"]] = sizes.get(r["fold"], 0) + 1
    assert sorted(sizes.values(), reverse=True) == [31] + [30] * 9
    by_fold = {}
    for r in folds:
        by_fold.setdefault(r["fold"], []).append((r["a"], r["b"]))
    bounds = [(min(v), max(v)) for _, v in sorted(by_fold.items())]
    assert all(bounds[i][1] < bounds[i + 1][0] for i in range(len(bounds) - 1))


def test_too_few_rows(spark):
    with pytest.raises(ValueError):
        contiguous_folds(spark.createDataFrame([(1,), (2,)], "key long"), ["key"], 3)


def test_fold_roles(spark):
    df = contiguous_folds(spark.createDataFrame([(i,) for i in range(23)], "key long"), ["key"], 4)
    roles = fold_roles(df, 4, key_cols=["key"]).collect()
    assert len(roles) == 23 * 4
    tests = {}
    for r in roles:
        if r["role"] == "test":
            tests[r["key"]] = tests.get(r["key"], 0) + 1
    assert tests == {i: 1 for i in range(23)}


def test_hash_split_is_stable(spark):
    df = spark.createDataFrame([(i * 7919,) for i in range(2000)], "pid long")
    a = {r["pid"]: (r["u"], r["side"]) for r in hash_split(df, "pid", unit_col="u").collect()}
    b = {r["pid"]: (r["u"], r["side"]) for r in hash_split(df.repartition(7).orderBy(F.rand(3)), "pid", unit_col="u").collect()}
    assert a == b
    for pid, (u, side) in list(a.items())[:50]:
        want = int(hashlib.md5(f"12345:{pid}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert u == pytest.approx(want, abs=1e-15)
        assert side == ("train" if want < 0.7 else "test")
    share = sum(1 for _, s in a.values() if s == "train") / len(a)
    assert 0.65 < share < 0.75


def test_folds_with_a_hot_key(spark):
    # A third of the rows share one leading key; ranks must still be exact.
    rows = [(7, i) for i in range(400)] + [(i, i) for i in range(800)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(4)
    got = sorted((r["a"], r["b"], r["fold"]) for r in contiguous_folds(df, ["a", "b"], 12, rows_per_bucket=50).collect())
    ordered = sorted(rows)
    assert got == [(a, b, expected_fold(r, len(rows), 12)) for r, (a, b) in enumerate(ordered)]
