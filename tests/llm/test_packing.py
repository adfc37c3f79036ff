"""Packed sequences hold every document's tokens exactly once, without gaps."""

from __future__ import annotations

import os
import random
from pathlib import Path
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from arbor.llm.packing import best_fit, pack

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    rng = random.Random(2)
    letters = "abcdeé😀Σ'sß ̈\x1c  \n\t0123#|İ"
    texts = ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(150)]
    texts += [None, "", "  ", "<|endoftext|> x<|startoftext|>y", "word " * 3000, "don't we'll", "x" * 5000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], None)]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(9), TOKENIZER, 256).collect()

    tokenizer, expected = Tokenizer.from_file(str(TOKENIZER)), []
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start : start + 256], "<u4")
            expected.append((i, piece, start, len(part), crc32(part.tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)

    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in found) / 256 + 1


def test_documents_without_an_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None)], "doc_id long, text string")
    assert len({r.sequence_id for r in pack(docs, TOKENIZER).collect()}) == 1
    assert pack(docs.where("false"), TOKENIZER).collect() == []


def test_best_fit_prefers_the_fullest_bin():
    assert [sorted(b) for b in best_fit([6, 5, 4, 5], 10)] == [[0, 2], [1, 3]]
    assert best_fit([], 10) == []
