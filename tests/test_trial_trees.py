"""Exact-tree jobs over the trials table against a tree grown by its definition."""

from __future__ import annotations

import pytest

from arbor.plans import trial_trees, trials
from arbor.sources.tables import TRIAL_FEATURES
from tests.test_tree import brute_route, brute_tree


@pytest.fixture(scope="module")
def grown(spark, tiny):
    table = trials.split_trials(spark.read.parquet(f"{tiny}/scale_trials.parquet"))
    rows = [dict(r.asDict(), y=r["label"]) for r in table.collect()]
    return brute_tree([r for r in rows if r["train"]], TRIAL_FEATURES), [r for r in rows if not r["train"]]


def test_nodes(spark, tiny, grown):
    found = {r["node"]: tuple(r)[1:4] + tuple(r)[5:] for r in trial_trees.tree_exact_fit(spark, tiny).collect()}
    assert found == {
        path: (depth, feature, threshold, n, *(counts.get(c, 0) for c in "BLR"), prediction)
        for path, (depth, feature, threshold, _, n, counts, prediction) in grown[0].items()
    }


def test_leaves(spark, tiny, grown):
    leaves = {path: node[5] for path, node in grown[0].items() if node[1] is None}
    found = {(r["leaf"], r["label"]): (r["n"], r["pct"]) for r in trial_trees.leaf_class_distribution(spark, tiny).collect()}
    assert found == {
        (path, label): (n, int(n / sum(counts.values()) * 100)) for path, counts in leaves.items() for label, n in counts.items()
    }
    rules = {r["leaf"]: r["rule"] for r in trial_trees.leaf_rules(spark, tiny).collect()}
    assert rules == {
        path: " AND ".join(
            f"{grown[0][path[:k]][1]} {'>=' if side == 'T' else '<'} {grown[0][path[:k]][2]}" for k, side in enumerate(path)
        )
        for path in leaves
    }


def test_scores_and_predictions(spark, tiny, grown):
    tree, test = grown
    expected = {r["trial_id"]: brute_route(tree, r) for r in test}
    scored = trial_trees.tree_exact_score(spark, tiny).collect()
    assert {r["trial_id"]: r["leaf"] for r in scored} == expected
    assert all(r["n_l"] == tree[r["leaf"]][5].get("L", 0) for r in scored)
    predicted = trial_trees.tree_predict(spark, tiny).collect()
    assert {r["trial_id"]: r["prediction"] for r in predicted} == {i: tree[path][6] for i, path in expected.items()}
