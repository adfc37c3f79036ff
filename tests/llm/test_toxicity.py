"""Held-out accuracy of the toxicity models on made-up texts, and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from arbor.llm.toxicity import DISCOUNT, TOXIC, _counted, _Words, fit, log_ratios, score_toxicity
from arbor.llm.words import ngrams, signed

INSULTS = ["blarg", "snorp", "grubface", "zonk"]


def _rows(count, seed):
    """Made-up texts; every fourth holds a few invented insults."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 7))) for _ in range(300)]
    rows = []
    for i in range(count):
        text = rng.choices(words, k=rng.randrange(30, 200))
        for _ in range(0 if i % 4 else rng.randrange(1, 5)):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((i, " ".join(text), "x"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = _rows(900, 1)
    docs = spark.createDataFrame([*rows, (None, "zonk zonk", None), (901, None, None)], "doc_id long, text string, score string")
    labels = [(i, int(i % 4 == 0), "y") for i, _, _ in rows if i < 600]
    labels += [(0, 1, "y"), (None, 1, "y"), (5, None, "y"), (6, 7, "y")]
    model = fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int, text string"))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) + 2 and all(0 <= r.score <= 1 for r in scores)
    wrong = [r for r in scores if r.doc_id is not None and 600 <= r.doc_id < 900 and (r.score >= TOXIC) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 6
    assert next(r.score for r in scores if r.doc_id == 901) < TOXIC


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit(docs, none)
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.5, 0.5]
    assert score_toxicity(docs.where("false"), model).collect() == []


def test_ratios_equal_a_plain_kneser_ney(spark):
    texts = [("a b a c blarg", 1), ("a b c c", 0), ("b a b blarg blarg", 1), ("d", 0), ("", 0), ("a b a b d c", 0)]
    words, pairs = log_ratios(_counted(spark.createDataFrame(texts, "text string, toxic int")))
    times = [Counter(), Counter(), Counter()]  # ordinary, toxic, both
    for text, toxic in texts:
        split = text.split()
        for gram in [*((w,) for w in split), *zip(split, split[1:])]:
            times[toxic][gram] += 1
            times[2][gram] += 1
    seen = [g for g in times[2] if len(g) == 2]
    follows = {g[0]: 1 + sum(p[1] == g[0] for p in seen) for g in times[2] if len(g) == 1}

    def known(model, gram):
        return max(times[model][gram] - DISCOUNT, 0)

    def word_chance(model, word):
        total = sum(times[model][w,] for w in follows)
        left = 1 - sum(known(model, (w,)) for w in follows) / total
        return known(model, (word,)) / total + left * follows[word] / sum(follows.values())

    def pair_chance(model, pair):
        context = max(times[model][pair[0],], 1)
        left = 1 - sum(known(model, p) for p in seen if p[0] == pair[0]) / context
        lower = word_chance(2, pair[1]) if model == 2 else pair_chance(2, pair) * word_chance(model, pair[1]) / word_chance(2, pair[1])
        return known(model, pair) / context + left * lower

    def hashed(gram):
        found = _Words().of(" ".join(gram).encode())
        return int(signed(found if len(gram) == 1 else ngrams(found, 2))[0])

    assert {r.gram: r.ratio for r in words.collect()} == pytest.approx(
        {hashed((w,)): math.log(word_chance(1, w) / word_chance(0, w)) for w in follows}
    )
    assert {r.gram: r.ratio for r in pairs.collect()} == pytest.approx(
        {hashed(p): math.log(pair_chance(1, p) / pair_chance(0, p)) for p in seen}
    )
