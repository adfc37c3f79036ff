"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from arbor.llm.components import connected_components
from arbor.llm.jaccard import near_duplicates

SCHEMA = "doc_id long, text string, node string"


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _brute(rows, width, percent):
    sets = [_shingles(text, width) for _, text, _ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[x] = y
    least = {}
    for i, (doc, _, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(
        ((doc, len(sets[i]), least[find(i)] if doc is not None else None) for i, (doc, _, _) in enumerate(rows)),
        key=str,
    )


def _documents():
    """Made-up texts: copies, chains of edits, a large group around one text, and odd rows."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []

    def add(text):
        rows.append((len(rows), text, "x"))

    base = rng.choices(words, k=120)
    for _ in range(60):
        edited = list(base)
        for _ in range(rng.randrange(6)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        add(" ".join(edited))
    chain = rng.choices(words, k=90)
    for _ in range(25):
        chain = list(chain)
        chain[rng.randrange(len(chain))] = rng.choice(words)
        add("\t".join(chain))
    shared = rng.choices(words, k=40)
    for _ in range(40):
        add(" ".join(rng.choices(words, k=rng.randrange(1, 60)) + shared))
    for text in ("", None, "One", "one", "ONE two", "one TWO\n", "  ", "é É", "É É", "w1 " * 30_000, "w1 " * 29_000):
        add(text)
    rows += [rows[3], rows[-1], (None, rows[0][1], None), (7, "another text under a used id", None)]
    rng.shuffle(rows)
    return rows


def test_groups_match_brute_force(spark):
    rows = _documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for width, percent in ((4, 85), (5, 80), (1, 60)):
        found = sorted(map(tuple, near_duplicates(docs, width, percent).collect()), key=str)
        assert found == _brute(rows, width, percent)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, None)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
