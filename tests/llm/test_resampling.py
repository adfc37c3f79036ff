"""Resampling against its definition on made-up texts."""

from __future__ import annotations

import random

from arbor.llm.resampling import kth_largest, resample


def test_selects_texts_like_the_target(spark):
    rng = random.Random(6)
    good, bad = ["river", "stone", "light", "field"], ["buy", "click", "now", "$$$"]
    rows = [(i, " ".join(rng.choices(bad if i % 5 == 0 else good, k=40)), "x") for i in range(500)]
    rows += [(500, None, ""), (501, "", ""), (None, "river stone", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    target = spark.createDataFrame([(i,) for i in range(1, 200) if i % 5] + [(None,)], "doc_id long")
    found = resample(docs, target, 0.8).collect()
    assert len(found) == len(rows)
    assert sum(r.selected for r in found) == round(0.8 * len(rows))
    assert sum(r.selected != (r.doc_id % 5 > 0) for r in found if r.doc_id is not None and r.doc_id < 500) <= 4


def test_no_target_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a b") for i in range(100)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long")
    found = resample(docs, none, 0.3).collect()
    assert sum(r.selected for r in found) == 30 and {r.log_weight for r in found} == {0.0}
    assert resample(docs.where("false"), none, 0.3).collect() == []


def test_kth_largest(spark):
    rng = random.Random(1)
    values = [rng.gauss(0, 1) ** 9 for _ in range(3000)] + [0.25] * 500
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 1600, 3500):
        assert kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]
