"""Shared storage for intermediate tables.

Long iterative jobs (tree growth, fold assignment, streaming sinks) cut their
lineage by writing to the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be visible to every executor, so it is read from the session
and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the directory set on the SparkContext, else ``spark.checkpoint.dir``;
    raises when neither is set so that no machine-local folder is used by
    accident.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/arbor-{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as parquet under the shared checkpoint folder and return
    a DataFrame reading it back.

    The plan is computed once (``Dataset.checkpoint`` computes it twice unless
    cached), the lineage stops at the written files, and the files survive
    the loss of an executor, unlike cached or locally checkpointed blocks.
    """
    spark = df.sparkSession
    path = fresh_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
