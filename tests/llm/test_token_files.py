"""Token files give back exactly the ids that the tokenizer makes of each document."""

from __future__ import annotations

import os
import random
import tempfile
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from arbor.llm.token_files import BATCH, Sequences, read_documents, write_sequences

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(spark):
    rng = random.Random(2)
    letters = "abcdeé😀Σ'sß ̈\x1c    \n\t\r\xa00123#|İ"
    texts = ["".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(300)]
    texts += [None, "", " ", "  ", "a  b", "a \n b", "a\n  b ", "x<|endoftext|> y", "word " * 3000, "don't we'll", "x" * 5000,
              "été, it's. Straße Über.. naïve... A. ª º ſ ĳ ǅ",
              "one.\nTwo three\nfour,\n\nfive six\n seven \neight\x85\nnine ten\n.a x,\ny\nz."]
    rows = [(3 * i - 20, t, 1) for i, t in enumerate(texts)] + [(-20, texts[0], None)]
    folder = tempfile.mkdtemp(prefix="arbor-tokens-") + "/out"
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(9)
    write_sequences(docs, TOKENIZER, folder, length=16)
    found = sorted(map(tuple, read_documents(spark, folder).collect()))

    tokenizer, start, expected = Tokenizer.from_file(str(TOKENIZER)), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == expected

    stream = []
    for file in sorted(Path(folder, "sequences").iterdir()):
        sequences = Sequences(file)
        for i in range(len(sequences)):
            ids, mask = sequences[i]
            assert len(ids) == len(mask) == 16
            stream += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert stream == [int(x) for row in expected for x in np.frombuffer(row[3], "<u4")]
    assert len(stream) > 16 * BATCH


def test_documents_without_an_id_and_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="arbor-tokens-")
    docs = spark.createDataFrame([(None, "a"), (None, None), (1, "b")], "doc_id long, text string")
    write_sequences(docs, TOKENIZER, f"{folder}/some")
    found = read_documents(spark, f"{folder}/some").collect()
    assert sorted((r.start, r.n_tokens) for r in found if r.doc_id is None) in ([(0, 1), (1, 2)], [(0, 2), (2, 1)])
    assert [r.start for r in found if r.doc_id == 1] == [3]
    write_sequences(docs.where("false"), TOKENIZER, f"{folder}/none")
    assert read_documents(spark, f"{folder}/none").collect() == []
