"""Ball-tree search against comparing every pair."""

from __future__ import annotations

import math

import numpy as np

from arbor.llm import topk


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 9))
    rows = [(i, [float(x) for x in centres[i % 6] + 0.2 * rng.normal(size=9)], "x") for i in range(700)]
    rows += [(700 + i, rows[0][1], "x") for i in range(250)]  # many equal vectors: ties
    rows += [(950, None, ""), (951, [None] + [1.0] * 8, ""), (952, [math.inf] * 9, ""), (953, [math.nan] * 9, "")]
    rows += [(1000, [1.0, 2.0], ""), (1001, [0.5, 0.5], ""), (None, [1.0] * 9, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = topk.search(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()

    usable = {i: np.floor(256 * np.array(v)) for i, v, _ in rows if i is not None and not 950 <= i < 954}
    expected = []
    for query in (i for i in usable if i % 10 == 0):
        scores = [(-int(v @ usable[query]), i) for i, v in usable.items() if i != query and len(v) == len(usable[query])]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.search(none, none).collect() == []


def test_repeated_rows_are_candidates_each_and_ask_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(tuple(r)[:3] for r in topk.search(vectors, vectors.where("vec_id = 0"), 5).collect())
    assert found == [(0, 1, 1), (0, 2, 1), (0, 3, 2)]
