"""Jobs on the real tables checked against direct Python computations."""

from __future__ import annotations

import hashlib
import re

import pytest

from arbor.plans import passengers, sparse, trial_trees
from arbor.plans.trials import known_labels
from arbor.sources.tables import TRIAL_FEATURES
from tests.test_tree import brute_tree

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def python_pairs(line: str):
    text = line.rstrip(" ")
    if text == "" or line.startswith("#"):
        return None
    tokens = re.split(" +", text)
    if tokens[0] not in ("0", "1", "0.0", "1.0"):
        return "bad"
    out = []
    for tok in tokens[1:]:
        m = re.fullmatch(r"([0-9]+):(" + _NUM + ")", tok)
        if not m:
            return "bad"
        out.append((int(m.group(1)), float(m.group(2))))
    idx = [i for i, _ in out]
    if any(i < 1 or i > 4096 for i in idx) or any(a >= b for a, b in zip(idx, idx[1:])):
        return "bad"
    return float(tokens[0]), out


def test_scan_libsvm_matches_python(spark, odd):
    lines = spark.read.parquet(f"{odd}/sparse_examples.parquet").collect()
    want = []
    for r in lines:
        parsed = python_pairs(r["line"])
        if isinstance(parsed, tuple):
            want += [(r["example_id"], parsed[0], i, v) for i, v in parsed[1]]
    got = [tuple(r) for r in sparse.scan_libsvm(spark, odd).collect()]
    assert sorted(got) == sorted(want)


def test_trial_tree_matches_definition(spark, tiny):
    trials = spark.read.parquet(f"{tiny}/scale_trials.parquet").collect()
    train = [
        {**{f: r[f] for f in TRIAL_FEATURES}, "y": r["label"]}
        for r in trials
        if all(r[f] is not None for f in TRIAL_FEATURES)
        and int(hashlib.md5(f"12345:{r['trial_id']}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.7
    ]
    expected = brute_tree(train, TRIAL_FEATURES)
    got = {r["node"]: r for r in trial_trees.tree_exact_fit(spark, tiny).collect()}
    assert set(got) == set(expected)
    for node, (depth, f, t, g, n, counts, pred) in expected.items():
        r = got[node]
        assert (r["depth"], r["feature"], r["threshold"], r["n"], r["prediction"]) == (depth, f, t, n, pred)
        assert (r["n_b"], r["n_l"], r["n_r"]) == (counts.get("B", 0), counts.get("L", 0), counts.get("R", 0))


def test_preview_first_record(spark, odd):
    table = spark.read.parquet(f"{odd}/passengers.parquet")
    first = sorted(table.collect(), key=lambda r: (r["passenger_id"], r["loaded_at"]))[0]
    got = {r["column_name"]: r for r in passengers.preview_rows(spark, odd).collect()}
    assert [got[c]["position"] for c in table.columns] == list(range(15))
    assert got["passenger_id"]["value"] == str(first["passenger_id"])
    assert got["name"]["value"] == first["name"]
    stamp = first["loaded_at"].strftime("%Y-%m-%d %H:%M:%S")
    if first["loaded_at"].microsecond:
        stamp += ("." + f"{first['loaded_at'].microsecond:06d}").rstrip("0")
    assert got["loaded_at"]["value"] == stamp


def test_unknown_trial_label_is_named(spark):
    rows = [(1, "L"), (2, None), (3, "X")]
    trials_table = spark.createDataFrame(rows, "trial_id long, label string")
    assert known_labels(trials_table.where("trial_id < 3")).count() == 2
    with pytest.raises(Exception, match="unknown trial label: X"):
        known_labels(trials_table).collect()
