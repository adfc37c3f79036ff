"""Counts of hashed word n-grams over whole corpora, for simple generative text models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.words import WordHashes, ngrams, texts

#: Hashed words and word pairs are counted in so many buckets, whatever the corpus size.
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
_SHIFT = np.uint64(64 - BUCKET_BITS)


def buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of a text's words and word pairs."""
    return np.concatenate([ngrams(words, 1), ngrams(words, 2)]).__rshift__(_SHIFT).astype(np.int64)


def count_by_group(docs: DataFrame, groups: int) -> np.ndarray:
    """N-gram counts per bucket and group, as a ``(groups, BUCKETS)`` array.

    ``docs(text, part)``: each text is counted in group ``part``; texts whose
    part is null count nowhere. Tasks send one row per used bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = WordHashes(), np.zeros((groups, BUCKETS), np.int64)
        for batch in batches:
            for text, part in zip(texts(batch), batch.column("part").to_pylist(), strict=True):
                if part is not None:
                    found, times = np.unique(buckets(hashes.of(text)), return_counts=True)
                    totals[part, found] += times
        part, bucket = np.nonzero(totals)
        yield pa.record_batch(
            {"part": pa.array(part, pa.int32()), "bucket": pa.array(bucket, pa.int32()), "n": totals[part, bucket]}
        )

    counted = docs.select("text", F.col("part").cast("int").alias("part")).mapInArrow(count, "part int, bucket int, n long")
    table = counted.groupBy("part", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((groups, BUCKETS), np.float64)
    totals[table["part"].to_numpy(np.int64), table["bucket"].to_numpy(np.int64)] = table["n"]
    return totals


def log_chances(totals: np.ndarray) -> np.ndarray:
    """Smoothed log probability of each bucket, per group."""
    return np.log(totals + 1.0) - np.log((totals + 1.0).sum(-1, keepdims=True))
