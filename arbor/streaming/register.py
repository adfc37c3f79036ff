"""A register that holds the newest record of every key while records arrive.

Spark's state store keeps each key's newest record and its number of records.
After every micro-batch the keys that changed are written to the batch's own
folder of the register, so a batch that runs again after a stop replaces what
it wrote. Now and then a batch also writes all keys, and readers start from the
last of those, so reading does not slow down with the stream's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Batches between two that write all keys.
WHOLE_EVERY = 20


def start_register(
    stream: DataFrame, key: str, newest_by: str, path: str, checkpoint: str, available_now: bool = True,
    whole_every: int = WHOLE_EVERY,
) -> StreamingQuery:
    """Keep the register of ``stream`` at ``path``: for every ``key`` the record
    with the latest ``newest_by``, and ``n_records``, the records that arrived.

    Neither the order of arrival nor the batches matter. Records equal in both
    columns should be copies; of others, the greater in the remaining columns wins.
    """
    rest = [c for c in stream.columns if c not in (key, newest_by)]
    newest = stream.groupBy(key).agg(
        F.max(F.struct(newest_by, *rest)).alias("_newest"), F.count(F.lit(1)).alias("n_records")
    ).select(key, "_newest.*", "n_records").select(*stream.columns, "n_records")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/holds=changes/batch_id={batch_id}")
        if batch_id % whole_every == whole_every - 1:
            everything = read_register(batch.sparkSession, path, key)
            everything.write.mode("overwrite").parquet(f"{path}/holds=all/batch_id={batch_id}")

    # An empty first folder lets the register be read before any record has arrived.
    empty = stream.sparkSession.createDataFrame([], newest.schema)
    empty.write.mode("ignore").parquet(f"{path}/holds=changes/batch_id=-1")
    writer = newest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_register(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The register as it stands after the last finished batch."""
    stored = spark.read.option("basePath", path).parquet(path)
    # A folder with all keys is complete once a later batch has begun to write.
    batches = stored.select("holds", "batch_id").distinct().collect()
    latest = max((b["batch_id"] for b in batches if b["holds"] == "changes"), default=0)
    start = max((b["batch_id"] for b in batches if b["holds"] == "all" and b["batch_id"] < latest), default=-1)
    changes = (F.col("holds") == "changes") & (F.col("batch_id") > start)
    stored = stored.where(changes | ((F.col("holds") == "all") & (F.col("batch_id") == start)))
    columns = [c for c in stored.columns if c not in ("holds", "batch_id")]
    newest = stored.groupBy(key).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
    return newest.select("_row.*")
