"""Collocations against counts made directly from the definition."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from arbor.llm.collocations import _blocks, collocations, phrase_counts


def expected(rows, least, absorbed, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        longer = [n for key, n in counts.items() if len(words) == 2 and len(key) == 4 and key[0] == lang
                  and n >= least and words in ([*key[1:3]], [*key[2:4]])]
        if not any(100 * n >= absorbed * a for n in longer):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, all_ in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(all_)[:most], 1)
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_equals_the_definition(spark, adaptive):
    # With adaptive planning off, one word's phrases span several partitions.
    rng = random.Random(4)
    words = ["The", "of", "a", "Éa", "é", "ÉA", "x\x00", "new", "york", "|", "\x1c", "😀", "the"]
    rows = []
    for i in range(160):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n", ";"]) for _ in range(60))
        rows.append((rng.choice(["en", "de", None]), text, i))
    rows += [rows[0], ("en", None, 1), ("en", "", 1), ("fr", "one two", 1), ("de", "new york city " * 4000, 1)]
    docs = spark.createDataFrame(rows, "lang string, text string, part int").repartition(7)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = collocations(docs, least=3, most=150, slice_bytes=10_000).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted(map(tuple, got)) == expected([r[:2] for r in rows], 3, 50, 150)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([(None, None)], "lang string, text string")).collect() == []


def test_phrases_stay_within_pieces():
    words = np.array([1, 2, 0, 1, 2, 3, 0])
    found = {size: dict(zip(first.tolist(), n.tolist())) for size, first, n in phrase_counts(words, 3)}
    assert found == {1: {0: 2, 1: 2, 5: 1}, 2: {0: 2, 4: 1}, 3: {3: 1}}


def test_text_of_phrases_never_exists_as_a_whole():
    rng = np.random.default_rng(1)
    known = {b"word%05d" % i: i + 1 for i in range(50_000)}
    words = np.append(rng.integers(1, len(known) + 1, 600_000), 0)
    # Nearly all neighbours differ: each place starts a phrase of two words and one of three.
    text_bytes = len(words) * (2 * 10 + 3 * 10)
    before, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        handed_on = sum(batch.num_rows for batch in _blocks("en", words, known, 40))
    finally:
        pa.set_memory_pool(before)
    assert handed_on == 40
    assert pool.max_memory() < text_bytes
