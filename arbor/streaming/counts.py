"""Streaming counts with exactly-once, restartable output.

Running counts keep one state row per group in Spark's state store and, per
micro-batch, write the groups that changed to their own batch folder of the
output table (a re-run batch overwrites its folder, so replays after a
failure never double count). The current count of a group is the one from
its latest batch.

Daily counts drop records that arrive later than a fixed bound after their
day ends, by a rule on the record itself, so the result does not depend on
the order of arrival or on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

SECONDS_PER_DAY = 86_400


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_running_counts(
    stream: DataFrame, keys: list[Column], out_path: str, checkpoint: str, available_now: bool = True,
    more: tuple[Column, ...] = (),
) -> StreamingQuery:
    """Count rows per group as they arrive, with ``more`` aggregates; write changed groups per batch."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *more)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    # An empty first folder lets the result be read before any record has arrived.
    empty = stream.sparkSession.createDataFrame([], counts.schema)
    empty.write.mode("ignore").parquet(f"{out_path}/batch_id=-1")
    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def latest_counts(spark: SparkSession, out_path: str, key_names: list[str]) -> DataFrame:
    """The latest count of every group written by :func:`start_running_counts`."""
    changes = spark.read.parquet(out_path)
    return changes.groupBy(*key_names).agg(F.max_by("n", "batch_id").cast("long").alias("n"))


def utc_day(df: DataFrame, col: str) -> Column:
    """The UTC calendar day of a timestamp column: the wall-clock date of a
    ``timestamp_ntz``, the UTC date of an instant ``timestamp``."""
    if isinstance(df.schema[col].dataType, TimestampNTZType):
        return F.to_date(F.col(col))
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def day_end_plus(df: DataFrame, day: Column, days: int, like: str) -> Column:
    """Midnight UTC ``days`` days after ``day`` starts, typed like column ``like``."""
    target = F.date_add(day, days)
    if isinstance(df.schema[like].dataType, TimestampNTZType):
        return target.cast("timestamp_ntz")
    return F.timestamp_seconds(F.unix_date(target).cast("long") * F.lit(SECONDS_PER_DAY))


def start_daily_counts(
    stream: DataFrame,
    day_time: str,
    arrival_time: str,
    label: Column,
    out_path: str,
    checkpoint: str,
    lateness_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    """Count records per (UTC day of ``day_time``, label), dropping records
    whose ``arrival_time`` is more than ``lateness_days`` after their day ends.

    The rule looks at each record alone, so neither arrival order nor batches
    matter. Days and labels are few, so their counts stay in the state for
    good and a day is corrected whenever one of its records still arrives.
    Records that come too late are counted apart: they tell, as all others do,
    which days have passed their ``deadline``. :func:`daily_counts` reads the result.
    """
    day = utc_day(stream, day_time)
    rows = stream.withColumn("day", day).withColumn(
        "deadline", day_end_plus(stream, F.col("day"), 1 + lateness_days, arrival_time)
    )
    on_time = F.col(arrival_time) <= F.col("deadline")
    keys = [F.col("day"), label.alias("label"), F.col("deadline"), on_time.alias("on_time")]
    return start_running_counts(rows, keys, out_path, checkpoint, available_now, (F.max(arrival_time).alias("latest"),))


def daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest ``day, label, n`` of :func:`start_daily_counts`, and ``closed``:
    whether a record that arrived after the day's deadline has been seen."""
    changes = spark.read.parquet(out_path)
    newest = changes.groupBy("day", "label", "deadline", "on_time").agg(
        F.max_by(F.struct("n", "latest"), "batch_id").alias("_now")
    )
    seen = changes.agg(F.max("latest").alias("_seen"))
    # One row.
    return newest.where("on_time").join(F.broadcast(seen)).select(
        "day", "label", F.col("_now.n").alias("n"), (F.col("_seen") > F.col("deadline")).alias("closed")
    )
