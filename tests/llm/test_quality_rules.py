"""Quality counts against plain Python, and verdicts on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from arbor.llm.quality_rules import judge

SCHEMA = "doc_id long, text string, n_words string"


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_and_base_verdict(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b c", "a b c a b c", "a b   c", "é 😀 # |x|\r\nq\x0bq\x1cq", "x\n" * 60]
    for _ in range(60):
        size = rng.randrange(300)
        texts.append("".join(rng.choice("abc€") + rng.choice([" ", "  ", "\n", "\t", "# "]) for _ in range(size)))
    texts.append("long tail " * 40_000)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, None, None), (None, "a b", "x")]
    found = judge(spark.createDataFrame(rows, SCHEMA)).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(((r.doc_id, *(r[f] for f in fields)) for r in found), key=str) == sorted(
        ((i, *_counts(t)) for i, t, _ in rows), key=str
    )
    assert not any(r.kept and r.base_failed for r in found)


def test_verdicts(spark):
    """Prose stays; symbol noise, shouting and tables of digits go."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(500)]
    prose = [" ".join(rng.choices(words, k=7)) + "." for _ in range(30)]
    good = "\n".join(prose)
    rows = [
        (1, good, ""),
        (2, good.replace(" ", "### "), ""),
        (3, good.upper(), ""),
        (4, " ".join(str(rng.random()) for _ in range(200)), ""),
        (5, good.replace(".", "..."), ""),
        (6, good.replace(" ", "!! "), ""),
    ]
    kept = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).collect() == []
