"""Rates reach the target token shares; memberships and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from arbor.llm.mixing import fit_rates, mix


def _rows(seed=1, count=400):
    """Made-up texts of two kinds with words of their own; a quarter are recipes."""
    rng = random.Random(seed)
    kinds = {"recipe": ["stir", "bake", "salt", "flour"], "news": ["vote", "court", "said", "mayor"]}
    rows = []
    for i in range(count):
        kind = "recipe" if i % 4 == 0 else "news"
        rows.append((i, " ".join(rng.choices(kinds[kind] + ["the", "a", "of"], k=rng.randrange(5, 80))), kind))
    return rows


def test_expected_tokens_match_targets(spark):
    rows = _rows()
    docs = spark.createDataFrame([*rows, (None, "salt", None), (900, None, None), (1, rows[1][1], "")], "doc_id long, text string, p string")
    labelled = spark.createDataFrame([(i, kind) for i, _, kind in rows[:200]] + [(3, None), (None, "news")], "doc_id long, domain string")
    found = mix(docs, labelled, {"recipe": 0.6, "news": 0.4}).collect()
    assert len(found) == len(rows) + 3 and all(r.rate >= 0 for r in found)
    total = sum(r.tokens for r in found)
    shares = sum(r.tokens * r.rate * np.array(r.p) for r in found) / total
    assert shares == pytest.approx([0.6, 0.4], abs=1e-4)
    right = [r for r in found if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert np.mean([(r.p[0] > 0.5) == (r.doc_id % 4 == 0) for r in right]) > 0.97
    assert all(abs(r.copies - r.rate) <= 1 for r in found)


def test_targets_that_need_the_projection(spark):
    rows = [(10, [0.9, 0.1])] * 50 + [(10, [0.5, 0.5])] * 30 + [(40, [0.1, 0.9])] * 5
    members = spark.createDataFrame(rows, "tokens long, p array<double>")
    found = fit_rates(members, [0.85, 0.15]).collect()
    total = sum(r.tokens for r in found)
    assert sum(r.tokens * r.rate * np.array(r.p) for r in found) / total == pytest.approx([0.85, 0.15], abs=1e-4)
    assert min(r.rate for r in found) == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mix(docs, spark.createDataFrame([], "doc_id long, domain string"), {"a": 1.0}).collect() == []
