"""Pruning and first-seen predictions of exact trees against plain recursion."""

from __future__ import annotations

import math

from arbor.operators import pruning
from arbor.operators.tree import grow_exact_trees
from arbor.plans import trial_trees, trials
from arbor.sources.tables import TRIAL_FEATURES
from tests.test_tree import FEATURES, brute_route, brute_tree, random_rows


def brute_prune(tree, rows, path=""):
    """The nodes left below ``path`` as path -> (n_test, errors, is_leaf)."""
    _, feature, threshold, *_, prediction = tree[path]
    own = sum(r["y"] != prediction for r in rows)
    if feature is not None:
        sides = {"T": [], "F": []}
        for r in rows:
            sides["T" if r[feature] is not None and r[feature] >= threshold else "F"].append(r)
        below = {k: v for side, part in sides.items() for k, v in brute_prune(tree, part, path + side).items()}
        errors = below[path + "T"][1] + below[path + "F"][1]
        if own > errors:
            return {path: (len(rows), errors, False), **below}
    return {path: (len(rows), own, True)}


def test_pruned_tree_equals_recursion(spark, monkeypatch):
    monkeypatch.setattr(pruning, "LEVELS", 2)
    grown, held_out = random_rows(21, 200), random_rows(22, 120)
    held_out[0]["a"] = None
    schema = "id long, a long, b long, c double, y string"
    nodes, routed = grow_exact_trees(
        spark.createDataFrame(grown, schema), FEATURES, "y", probe=spark.createDataFrame(held_out, schema)
    )
    found = pruning.prune_tree(nodes, routed.select("leaf", "y", "n"), "y").collect()
    expected = brute_prune(brute_tree(grown, FEATURES), held_out)
    assert {r["node"]: (r["n_test"], r["errors"], r["is_leaf"]) for r in found} == expected
    assert 1 < len(expected) < len(brute_tree(grown, FEATURES))


def test_first_seen_predictions(spark, tiny):
    table = trials.split_trials(spark.read.parquet(f"{tiny}/scale_trials.parquet"))
    rows = [dict(r.asDict(), y=r["label"]) for r in table.orderBy("trial_id").collect()]
    tree = brute_tree([r for r in rows if r["train"]], TRIAL_FEATURES)
    leaves = {}
    for r in rows:
        if r["train"]:
            leaves.setdefault(brute_route(tree, r), []).append(r["label"])
    expected = {}
    for r in rows:
        if not r["train"]:
            seen = leaves[brute_route(tree, r)]
            pct = {label: math.floor(seen.count(label) / len(seen) * 100) for label in seen}
            # max keeps the first of equal labels, which stand in order of their first trial.
            expected[r["trial_id"]] = max(pct, key=pct.get)
    got = trial_trees.tree_predict_first_seen(spark, tiny).collect()
    assert {r["trial_id"]: r["prediction"] for r in got} == expected
