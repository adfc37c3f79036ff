"""The whole pipeline on the smallest table, and its stages on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_order(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, left = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, odd), "stage")
        assert docs.dtypes == columns
        assert 0.5 * left < docs.count() <= 1.3 * left
    packed = corpus_pipeline.pack_sequences(spark, docs, odd)
    assert packed.where("piece = 0").count() == docs.count()


def test_no_documents(spark, tiny):
    none = spark.read.parquet(f"{tiny}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tiny).count() == 0
