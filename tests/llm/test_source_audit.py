"""Divergences between sources against whole-number arithmetic on plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from arbor.llm import source_audit
from arbor.llm.source_audit import shares, source_divergences


def expected(rows, top):
    docs, counts = Counter(), {}
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        docs.update((lang or "", term) for term in set(found))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
    result = []
    for lang, sources in counts.items():
        kept = [term for (of, term), n in docs.items() if of == lang and n >= 3]

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = share(sum(sources.values(), Counter()))
        for source, count in sources.items():
            p = share(count)
            pairs = []
            for other in sources:
                if other != source:
                    q = share(sources[other])
                    pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
            found = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if count[t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(found)[:top])):
                result += [(lang, source, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(values, 1)]
    return sorted(result)


def test_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "CELLS", 20)
    rng = random.Random(6)
    words = ["The", "of", "É", "é", "don't", "a1b", "naïve_x", "😀", "\x00z", "Ab\x7fc", *(f"w{c}" for c in "abcdefgh")]
    rows = []
    for _ in range(200):
        source = rng.choice(["hot", "hot", "news", "web", None])
        mine = words if source == "hot" else words[3:]
        rows.append((rng.choice(["en", "de", None]), source, " ".join(rng.choices(mine, k=rng.randrange(40)))))
    rows += [rows[0], ("fr", "a", "rare words"), ("fr", "b", None), ("es", "only", ""), ("en", "empty", ""),
             ("en", "hot", "long " * 50_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = source_divergences(docs.repartition(6), top_terms=5)
    got = got.select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == expected(rows, 5)


def test_no_documents(spark):
    assert source_divergences(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_shares_are_exact_for_large_counts():
    rng = random.Random(1)
    for _ in range(300):
        total = rng.randrange(1, 9 * 10**15)
        count = rng.randrange(total)
        assert shares(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total
