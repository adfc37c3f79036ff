"""Counts and base scores against plain Python; the network must beat them on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbor.llm import gated_model, language_scoring


def _rows():
    """Made-up texts in two languages, so that the words read so far tell the next ones' language."""
    rng = random.Random(4)
    tongues = [[f"{mark}{k}" for k in range(150)] for mark in ("Ba", "xo")]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=rng.randrange(2, 120))), "x") for i in range(700)]
    return rows + [(700, None, ""), (701, "", ""), (None, "ba1 new", ""), (702, "é É\x1c", ""), (1, rows[1][1], "")]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(language_scoring, "HELD_WORDS", 250)
    monkeypatch.setattr(language_scoring, "ROUNDS", 12)
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    held_out = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    found = language_scoring.score_documents(docs, ~held_out).collect()

    tokens = [(i, [*(text or "").encode().lower().split(), b"\n"]) for i, text, _ in rows]
    counts = Counter(w for i, words in tokens if i is None or i % 7 != 2 for w in words)
    total = sum(counts.values())
    expected = [
        (i, len(words), sum(counts[w] > 0 for w in words), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        for i, words in tokens
    ]
    order = lambda r: (str(r[0]), r[4])
    for row, wanted in zip(sorted(map(tuple, found), key=order), sorted(expected, key=order), strict=True):
        assert row[:4] == wanted[:4] and row[4] == pytest.approx(wanted[4])
    assert all(r.score < 0 for r in found)
    unseen = [r for r in found if r.doc_id is not None and r.doc_id % 7 == 2 and r.doc_id < 700]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_learns_from_every_document(spark, monkeypatch):
    """Each task starts from the same parameters, so a document that is left out would not move them."""
    monkeypatch.setattr(language_scoring, "DOCUMENTS_PER_TASK", 1)
    monkeypatch.setattr(language_scoring, "AVERAGED_AT_ONCE", 2)
    read = []
    average = language_scoring._average
    monkeypatch.setattr(language_scoring, "_average", lambda batches: read.append(average(batches)) or read[-1])
    docs = spark.createDataFrame([(i, "one two three " * (i + 1)) for i in range(9)], "doc_id long, text string")
    vocabulary = language_scoring._vocabulary(language_scoring.count_tokens(docs))
    learned = language_scoring._train(docs, vocabulary)
    assert [r.column("read")[0].as_py() for r in read] == [vocabulary.tokens] * language_scoring.ROUNDS
    start = gated_model.initial(vocabulary.chances())
    assert all(np.isfinite(learned[name]).all() for name in start)
    assert not np.array_equal(learned["class"], start["class"])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_scoring.score_documents(docs, F.lit(True)).collect() == []


def test_gradients():
    """One step's gradients against differences of the loss."""
    rng = np.random.default_rng(0)
    chances = rng.random(gated_model.FREQUENT + 1)
    parameters = {k: v.astype(np.float64) for k, v in gated_model.initial(chances / chances.sum()).items()}
    texts = [rng.integers(0, gated_model.FREQUENT + 1, n).astype(np.int32) for n in (9, 5, 14, 3)]
    window = next(gated_model.lanes(texts, 2))

    def loss(p):
        return -gated_model.Reader(p).read(*window).sum() / (window[1] >= 0).sum()

    class Watched(gated_model.Reader):
        def _learn(self, *passed):
            super()._learn(*passed)
            self.grads = passed[-1]

    reader = Watched(parameters)
    reader.read(*window, learn=True)
    for name, gradient in reader.grads.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        moved = []
        for step in (1e-3, -1e-3):
            changed = {k: v.copy() for k, v in parameters.items()}
            changed[name][at] += step
            moved.append(loss(changed))
        assert (moved[0] - moved[1]) / 2e-3 == pytest.approx(gradient[at], rel=1e-3)


def test_lanes_hold_every_text_once():
    """Also one text far longer than all others together; a text keeps its score in any lane."""
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, gated_model.FREQUENT + 1, n).astype(np.int32) for n in (3000, 1, 40, 40, 7, 90, 33, 1)]
    parameters = gated_model.initial(np.full(gated_model.FREQUENT + 1, 1 / (gated_model.FREQUENT + 1)))

    def scores(texts, most):
        reader, read, found = gated_model.Reader(parameters), [[] for _ in texts], np.zeros(len(texts))
        cells = 0
        for tokens, owner, starts in gated_model.lanes(texts, most):
            logs, cells = reader.read(tokens, owner, starts), cells + tokens.size
            for i in np.unique(owner[owner >= 0]):
                read[i] += tokens.T[owner.T == i].tolist()
                found[i] += logs[owner == i].sum()
        assert [list(t) for t in texts] == read
        assert cells < sum(map(len, texts)) + most * gated_model.WINDOW
        return found

    alone = [scores([text], 1)[0] for text in texts]
    assert scores(texts, 3) == pytest.approx(alone, rel=1e-4)
    assert list(gated_model.lanes([])) == []


def test_probabilities_sum_to_one():
    """Over all next tokens, after some words of context."""
    rng = np.random.default_rng(3)
    parameters = gated_model.initial(np.full(gated_model.FREQUENT + 1, 1 / (gated_model.FREQUENT + 1)))
    parameters = {k: v + rng.normal(0, 0.2, v.shape).astype(np.float32) for k, v in parameters.items()}
    texts = [np.array([4, 900, 7, last], np.int32) for last in range(gated_model.FREQUENT + 1)]
    total, reader = 0.0, gated_model.Reader(parameters)
    for tokens, owner, starts in gated_model.lanes(texts, len(texts)):
        total += np.exp(reader.read(tokens, owner, starts)[3]).sum()
    assert total == pytest.approx(1, abs=1e-4)
