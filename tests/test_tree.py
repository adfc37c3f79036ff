"""Exact Gini trees against a direct implementation of the definition, plus
known answers on the full 625-row balance-scale grid."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from arbor.operators import tree
from arbor.operators.gain import best_split, split_gains
from arbor.operators.tree import grow_exact_trees, leaf_distribution, route_to_leaves, tree_rules

FEATURES = ["a", "b", "c"]


def gini(counts: dict) -> float:
    n = sum(counts.values())
    return 1.0 - sum((k / n) ** 2 for k in counts.values())


def brute_tree(rows, features, max_depth=None, path="", depth=0, out=None):
    """Grow the tree by scanning every candidate of every feature."""
    out = {} if out is None else out
    counts = {}
    for r in rows:
        counts[r["y"]] = counts.get(r["y"], 0) + 1
    best = None
    if max_depth is None or depth < max_depth:
        parent = gini(counts)
        n = len(rows)
        for pos, f in enumerate(features):
            for t in sorted({r[f] for r in rows}):
                left = [r for r in rows if r[f] >= t]
                right = [r for r in rows if r[f] < t]
                if not left or not right:
                    continue
                cl, cr = {}, {}
                for r in left:
                    cl[r["y"]] = cl.get(r["y"], 0) + 1
                for r in right:
                    cr[r["y"]] = cr.get(r["y"], 0) + 1
                g = parent - len(left) / n * gini(cl) - len(right) / n * gini(cr)
                key = (round(g, 12), pos, t)
                if best is None or key > best[0]:
                    best = (key, f, t, g)
    top = max(counts.values())
    prediction = min(c for c, k in counts.items() if k == top)
    if best is not None and best[0][0] > 0:
        _, f, t, g = best
        out[path] = (depth, f, t, g, len(rows), counts, prediction)
        brute_tree([r for r in rows if r[f] >= t], features, max_depth, path + "T", depth + 1, out)
        brute_tree([r for r in rows if r[f] < t], features, max_depth, path + "F", depth + 1, out)
    else:
        out[path] = (depth, None, None, None, len(rows), counts, prediction)
    return out


def random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, c = rnd.randint(1, 4), rnd.randint(1, 3), rnd.choice([0.5, 1.5, 2.5])
        y = "x" if a * b > 5 else "y" if c > 1 else "z"
        if rnd.random() < 0.15:
            y = rnd.choice("xyz")
        rows.append({"id": i, "a": a, "b": b, "c": c, "y": y})
    rows += rows[:7]  # exact repeats count twice
    return rows


def compare(spark_nodes, expected, classes):
    got = {r["node"]: r for r in spark_nodes}
    assert set(got) == set(expected)
    for path, (depth, f, t, g, n, counts, pred) in expected.items():
        r = got[path]
        assert r["depth"] == depth
        assert r["feature"] == f
        assert (r["threshold"] is None) == (t is None)
        if t is not None:
            assert r["threshold"] == pytest.approx(t)
            assert r["gain"] == pytest.approx(g, abs=1e-12)
        assert r["n"] == n
        for c in classes:
            assert r[f"n_{c}"] == counts.get(c, 0)
        assert r["prediction"] == pred


@pytest.mark.parametrize("seed,max_depth", [(1, None), (2, None), (3, 2), (4, 0)])
def test_tree_matches_definition(spark, seed, max_depth):
    rows = random_rows(seed, 160)
    df = spark.createDataFrame(rows, "id long, a long, b long, c double, y string")
    nodes = grow_exact_trees(df, FEATURES, "y", max_depth=max_depth).collect()
    compare(nodes, brute_tree(rows, FEATURES, max_depth), ["x", "y", "z"])


@pytest.mark.parametrize("per_range", [2])
def test_values_cut_into_ranges_give_the_same_tree(spark, monkeypatch, per_range):
    monkeypatch.setattr(tree, "VALUES_PER_RANGE", per_range)
    rnd = random.Random(11)
    rows = random_rows(10, 130)
    for r in rows:
        r["a"] = rnd.randint(-30, 30)
    df = spark.createDataFrame(rows, "id long, a long, b long, c double, y string")
    ranged, names = tree.with_value_ranges(df, FEATURES)
    assert set(names) >= {"a"}
    values = {}
    for r in ranged.select("a", names["a"]).distinct().collect():
        values.setdefault(r[1], []).append(r[0])
    assert max(map(len, values.values())) <= per_range + 1 and len(values) > 15
    spans = sorted((min(v), max(v)) for v in values.values())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    compare(grow_exact_trees(df, FEATURES, "y").collect(), brute_tree(rows, FEATURES), ["x", "y", "z"])
    got = best_split(split_gains(df, FEATURES, "y")).collect()[0]
    assert (got["feature"], got["threshold"]) == brute_tree(rows, FEATURES, 1)[""][1:3]


def test_no_rows_give_no_tests(spark):
    df = spark.createDataFrame([(None, 1.0), ("x", None)], "y string, a double")
    gains = split_gains(df, ["a"], "y")
    assert gains.collect() == [] and best_split(gains).collect() == []


def test_many_trees_equal_one_at_a_time(spark):
    a, b = random_rows(5, 120), random_rows(6, 90)
    tagged = [dict(r, t=0) for r in a] + [dict(r, t=1) for r in b]
    df = spark.createDataFrame(tagged, "id long, a long, b long, c double, y string, t int")
    nodes = grow_exact_trees(df, FEATURES, "y", tree_col="t", classes=["x", "y", "z"]).collect()
    compare([r for r in nodes if r["t"] == 0], brute_tree(a, FEATURES), ["x", "y", "z"])
    compare([r for r in nodes if r["t"] == 1], brute_tree(b, FEATURES), ["x", "y", "z"])


def brute_route(tree, row):
    path = ""
    while tree[path][1] is not None:
        _, f, t, *_ = tree[path]
        v = row[f]
        path += "T" if v is not None and v >= t else "F"
    return path


def test_routing_and_probe_agree(spark):
    rows = random_rows(7, 150)
    df = spark.createDataFrame(rows, "id long, a long, b long, c double, y string")
    expected = brute_tree(rows, FEATURES)
    probe_rows = [{"id": 1000 + i, "a": a, "b": b, "c": c} for i, (a, b, c) in
                  enumerate(itertools.product([None, 1, 3, 9], [None, 2], [0.0, None, 2.5]))]
    probe = spark.createDataFrame(probe_rows, "id long, a long, b long, c double")
    nodes, scored = grow_exact_trees(df, FEATURES, "y", probe=probe.select(*FEATURES))
    want = {(r["a"], r["b"], r["c"]): brute_route(expected, r) for r in probe_rows}
    got = {(r["a"], r["b"], r["c"] if r["c"] is None else float(r["c"])): r["leaf"] for r in scored.collect()}
    assert {(k[0], k[1], None if k[2] is None else float(k[2])): v for k, v in want.items()} == got
    routed = route_to_leaves(nodes, probe, FEATURES).collect()
    assert {r["id"]: r["leaf"] for r in routed} == {r["id"]: want[(r["a"], r["b"], r["c"])] for r in probe_rows}


def test_leaf_percentages_and_rules(spark):
    rows = random_rows(8, 100)
    df = spark.createDataFrame(rows, "id long, a long, b long, c double, y string")
    nodes = grow_exact_trees(df, FEATURES, "y", classes=["x", "y", "z"], max_depth=2)
    dist = leaf_distribution(nodes, ["x", "y", "z"]).collect()
    by_leaf = {}
    for r in dist:
        by_leaf.setdefault(r["leaf"], []).append(r)
    for leaf, parts in by_leaf.items():
        total = sum(p["n"] for p in parts)
        for p in parts:
            assert p["pct"] == (p["n"] * 100) // total or p["pct"] == int(p["n"] / total * 100)
        assert sum(p["pct"] for p in parts) <= 100
    expected = brute_tree(rows, FEATURES, 2)
    rules = {r["leaf"]: r["rule"] for r in tree_rules(nodes, ["x", "y", "z"]).collect()}
    for leaf, rule in rules.items():
        tests = []
        for k in range(len(leaf)):
            _, f, t, *_ = expected[leaf[:k]]
            tests.append(f"{f} {'>=' if leaf[k] == 'T' else '<'} {float(t)}")
        assert rule == " AND ".join(tests)


def balance_grid(spark):
    rows = []
    for i, (lw, ld, rw, rd) in enumerate(itertools.product(range(1, 6), repeat=4)):
        label = "L" if lw * ld > rw * rd else "R" if lw * ld < rw * rd else "B"
        rows.append((i, label, lw, ld, rw, rd))
    return spark.createDataFrame(rows, "row_id long, label string, lw int, ld int, rw int, rd int")


def test_grid_known_answers(spark):
    grid = balance_grid(spark)
    counts = {r["label"]: r["count"] for r in grid.groupBy("label").count().collect()}
    assert counts == {"B": 49, "L": 288, "R": 288}
    gains = split_gains(grid, ["lw", "ld", "rw", "rd"], "label")
    by = {(r["feature"], r["threshold"]): r["gain"] for r in gains.collect()}
    for f in ["lw", "ld", "rw", "rd"]:
        assert by[(f, 2.0)] == pytest.approx(0.052489, abs=1e-6)
        assert by[(f, 3.0)] == pytest.approx(0.063397, abs=1e-6)
        assert by[(f, 4.0)] == pytest.approx(0.052278, abs=1e-6)
        assert by[(f, 5.0)] == pytest.approx(0.028815, abs=1e-6)
    best = best_split(gains).collect()
    assert [(r["feature"], r["threshold"]) for r in best] == [("rd", 3.0)]
    root = grow_exact_trees(grid, ["lw", "ld", "rw", "rd"], "label", max_depth=0).collect()[0]
    assert root["n"] == 625
    assert 1 - (49 ** 2 + 288 ** 2 + 288 ** 2) / 625 ** 2 == pytest.approx(0.569180, abs=1e-6)


def test_full_grid_tree_is_pure(spark):
    grid = balance_grid(spark)
    nodes = grow_exact_trees(grid, ["lw", "ld", "rw", "rd"], "label").where(F.col("_fpos").isNull())
    for r in nodes.collect():
        assert sorted([r["n_b"], r["n_l"], r["n_r"]])[:2] == [0, 0]
    assert nodes.agg(F.sum("n")).collect()[0][0] == 625


def test_fold_batches_agree(spark):
    from arbor.operators.crossval import exact_tree_fold_confusion

    rows = random_rows(9, 140)
    df = spark.createDataFrame(rows, "id long, a long, b long, c double, y string")
    one, sizes = exact_tree_fold_confusion(df, FEATURES, "y", ["id"], 5, ["x", "y", "z"])
    many, _ = exact_tree_fold_confusion(df, FEATURES, "y", ["id"], 5, ["x", "y", "z"], trees_per_batch=2)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    # Fold 0 by hand: a tree on the other folds, scoring fold 0.
    ordered = sorted(rows, key=lambda r: r["id"])
    q, m = divmod(len(ordered), 5)
    fold0 = ordered[: q + 1]
    tree = brute_tree(ordered[q + 1:], FEATURES)
    want = {}
    for r in fold0:
        pred = tree[brute_route(tree, r)][6]
        want[(r["y"], pred)] = want.get((r["y"], pred), 0) + 1
    got = {(r["label"], r["prediction"]): r["n"] for r in one.collect() if r["fold"] == 0}
    assert got == want
    assert {r["fold"]: r["n_test"] for r in sizes.collect()}[0] == q + 1


def test_only_promising_ranges_are_sorted(spark):
    # The label turns at 500 with some noise; the second feature says nothing.
    rows = [(float(i), float(i * 7919 % 1000), int((i >= 500) != (i % 10 == 0)), 1) for i in range(1000)]
    df = spark.createDataFrame(rows, "a double, b double, label int, w long")
    ranged, names = tree.with_value_ranges(df, ["a", "b"], 10)
    every, some = (
        tree.candidate_gains(ranged.withColumn("g", F.lit(1)), ["a", "b"], "label", [0, 1], ["g"], "w", names, best_only)
        for best_only in (False, True)
    )
    every, some = ({(r["_fpos"], r["threshold"]): r for r in x.where("_candidate").collect()} for x in (every, some))
    best = max(every, key=lambda x: every[x]["gain"])
    assert some[best] == every[best] and all(every[x] == r for x, r in some.items())
    assert len(every) == 1998 and len(some) < 100
