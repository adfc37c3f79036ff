"""Choosing documents that resemble a target corpus, by importance resampling.

Two generative models of hashed n-grams are counted: one of trusted target
texts, one of all raw texts. A document's importance is the ratio of its
likelihoods. Adding Gumbel noise to the log importance and taking the k
largest draws k documents without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.ngram_models import buckets, count_by_group, log_chances
from arbor.llm.words import WordHashes, texts
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Trusted documents from which the target model is counted, at most.
TARGET_ROWS = 15_000
#: Bins of each pass that closes in on the k-th largest key.
BINS = 4096


def _weighted(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and the log likelihood ratio of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = WordHashes(), shared.value
        for batch in batches:
            weights = [float(known[buckets(hashes.of(text))].sum()) for text in texts(batch)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "log_weight": pa.array(weights, pa.float64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, log_weight double")


def kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column without nulls, by counting in ever finer bins."""
    if k <= 0:
        return float("inf")
    low, high = table.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        rows = (
            table.where(F.col(column).between(low, high))
            .groupBy(place.alias("place"))
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.desc("place"))
            .collect()
        )
        for row in rows:
            if above + row["n"] >= k:
                break
            above += row["n"]
        low, high = row["low"], row["high"]
    return float("-inf") if low is None else low


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 17) -> DataFrame:
    """Draw ``share`` of all documents, likelier the more they resemble the target.

    ``docs(doc_id, text)``; ``target(doc_id)`` names trusted ones among them, of
    which at most ``TARGET_ROWS`` are used, chosen by a hash. Returns for every
    row ``doc_id, log_weight, key, selected``. Null and empty texts weigh 0 and
    are drawn like any other; equal rows share their noise, so they are drawn
    together. Without target rows, all texts weigh the same.
    """
    trusted = target.select("doc_id").where("doc_id is not null").distinct()
    trusted = trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS)
    wanted = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left_semi")
    counted = docs.select("text", F.lit(0).alias("part")).unionByName(wanted.select("text", F.lit(1).alias("part")))
    raw, good = log_chances(totals := count_by_group(counted, 2))
    ratio = good - raw if totals[1].any() else np.zeros_like(raw)

    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = _weighted(docs, ratio).withColumn("key", F.col("log_weight") - F.log(-F.log(chance)))
    keys = cut_lineage(keys, "weights")
    return keys.withColumn("selected", F.col("key") >= kth_largest(keys, "key", round(share * keys.count())))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn towards those labelled good, as many as their share among the labelled."""
    labels = read_table(spark, data_dir, "labels").where("quality in (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(read_table(spark, data_dir, "documents"), labels.where("quality = 1"), share)
