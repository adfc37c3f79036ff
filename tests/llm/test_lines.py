"""Line removal against comparing every pair of lines."""

from __future__ import annotations

import random

from arbor.llm.lines import EDITS, MIN_CHARS, dedupe_lines, letter_pairs, within


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars) + 1)
        chars[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", "q"])
    return "".join(chars)


def test_banded_distance():
    rng = random.Random(1)
    for _ in range(4000):
        a = "".join(rng.choices("abc", k=rng.randrange(12)))
        b = _edited(rng, a, rng.randrange(5)) if a else "ab"
        k = rng.randrange(1, 4)
        assert within(a, b, k) == (_distance(a, b) <= k), (a, b, k)


def test_few_letter_pairs_change_with_an_edit():
    rng = random.Random(3)
    for _ in range(4000):
        a = "".join(rng.choices("abcdefgh é", k=rng.randrange(5, 60)))
        b = _edited(rng, a, rng.randrange(4))
        changed = (letter_pairs(a) ^ letter_pairs(b)) & (1 << 64) - 1
        assert changed.bit_count() <= 4 * _distance(a, b), (a, b)


def test_same_as_all_pairs(spark):
    """Made-up lines: copies, chains of small edits, and a large group around one line."""
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randrange(20, 70))).strip() for _ in range(25)]
    rows = []
    for i in range(60):
        lines = [_edited(rng, rng.choice(base), rng.randrange(4)) for _ in range(rng.randrange(1, 6))]
        rows.append((i, "\n".join([*lines, "short", _edited(rng, base[0], 1)]), "x"))
    docs = spark.createDataFrame([*rows, (None, rows[0][1], ""), (99, None, ""), (100, "", "")], "doc_id long, text string, removed string")

    found = [(i, n, line.strip()) for i, text, _ in rows for n, line in enumerate(text.split("\n")) if len(line.strip()) >= MIN_CHARS or " " in line.strip()]
    root = list(range(len(found)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(found)):
        for j in range(i):
            a, b = found[i][2], found[j][2]
            if a == b or min(len(a), len(b)) >= MIN_CHARS and abs(len(a) - len(b)) <= EDITS and _distance(a, b) <= EDITS:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    gone = {found[i][:2] for i in range(len(found)) if find(i) != i}
    expected = {i: "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in gone) for i, text, _ in rows}
    expected |= {None: rows[0][1], 99: None, 100: ""}
    assert {r.doc_id: r.text for r in dedupe_lines(docs.repartition(4)).collect()} == expected


def test_short_lines(spark):
    """Equal short lines of several words go; near ones and single words stay."""
    rows = [(1, "All rights reserved.\nEnd\n}"), (2, "a\n  All rights reserved. \nEnd\n}"), (3, "All rights reserved\nx y\nx y\n\n\nEnd")]
    found = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {
        1: (rows[0][1], 0),
        2: ("a\nEnd\n}", 1),
        3: ("All rights reserved\nx y\n\n\nEnd", 1),
    }


def test_empty_table(spark):
    assert dedupe_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
