"""From raw documents to packed training sequences, one written table after another.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
leaves, with the columns of the ``documents`` table; the last one returns the
packed pieces. ``data_dir`` holds the ``labels`` that two stages learn from.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm import jaccard, lines, mixing, packing, toxicity
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones calls toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each repeated line once in the corpus; documents made of nothing else go."""
    left = lines.dedupe_lines(docs).where("removed_lines = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.one_of_each_group(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until almost all tokens are good prose."""
    labels = mixing.label_domains(read_table(spark, data_dir, "labels"))
    return mixing.with_copies(docs, mixing.mix(docs, labels, mixing.TARGETS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack(docs, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name)
    return docs
