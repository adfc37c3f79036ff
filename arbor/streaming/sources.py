"""Streaming sources over parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream of arriving files.

    The table is a single file or a folder of files. The schema is taken once
    from the current table, so the stream never infers it from arriving data.
    """
    root = data_dir.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{root}/{name}.parquet").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches the table alone.
    return reader.parquet(f"{root}/{{{name}.parquet}}")


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every parquet file arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
