"""Streaming jobs over the passenger and trial tables.

Each job reads its table as a stream, runs until the available input is
processed (``availableNow``), and returns the final result as a DataFrame.
Output and progress live in ``location``; a job called again with the same
one goes on from there and reads only files that are new. Without a
location, the job starts afresh in a new folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.predictors import sum_rule_prediction
from arbor.operators import models
from arbor.plans.passenger_models import _fit_logistic, _training_frame
from arbor.plans.passengers import clean_rows
from arbor.plans.trials import complete_trials
from arbor.sources.tables import PASSENGER_FEATURES, PASSENGER_KEY, passengers
from arbor.streaming.counts import daily_counts, latest_counts, start_daily_counts, start_running_counts
from arbor.streaming.register import read_register, start_register
from arbor.streaming.scoring import start_scoring, trained_once
from arbor.streaming.sources import table_stream
from arbor.workspace import fresh_path


def _locations(spark: SparkSession, name: str, location: str | None) -> tuple[str, str]:
    base = location.rstrip("/") if location else fresh_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def stream_class_counts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Running count of passenger records per voyage and label."""
    out, ckpt = _locations(spark, "stream-class-counts", location)
    stream = table_stream(spark, data_dir, "passengers")
    start_running_counts(stream, [F.col("voyage_id"), F.col("survived").alias("label")], out, ckpt).awaitTermination()
    return latest_counts(spark, out, ["voyage_id", "label"])


def stream_daily_class_counts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Labels counted per UTC booking day, ignoring records that arrive more
    than seven days after the day ends."""
    out, ckpt = _locations(spark, "stream-daily-counts", location)
    stream = table_stream(spark, data_dir, "passengers")
    start_daily_counts(stream, "booked_at", "loaded_at", F.col("survived"), out, ckpt).awaitTermination()
    return daily_counts(spark, out).drop("closed")


def stream_score_passengers(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Arriving passenger records scored by a logistic-regression pipeline
    trained beforehand on the clean labelled records and kept for later calls."""
    out, ckpt = _locations(spark, "stream-scores", location)
    model = trained_once(
        spark, f"{ckpt}-model", lambda: _fit_logistic(_training_frame(clean_rows(passengers(spark, data_dir))))
    )
    stream = table_stream(spark, data_dir, "passengers")
    usable = stream.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in PASSENGER_FEATURES]))
    usable = usable.where(~F.isnan("fare") & ~F.isnan("age"))
    p = models.positive_probability()
    cols = [*[F.col(c) for c in PASSENGER_KEY], p.alias("probability"), (p > 0.5).cast("int").alias("prediction")]
    schema = model.transform(usable).select(*cols).schema
    start_scoring(usable, model, cols, out, ckpt).awaitTermination()
    return spark.read.schema(schema).parquet(out)


def stream_trial_confusion(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Confusion counts of the fixed sum-rule predictor over arriving trials."""
    out, ckpt = _locations(spark, "stream-trial-confusion", location)
    stream = complete_trials(table_stream(spark, data_dir, "scale_trials"))
    keys = [F.col("label"), sum_rule_prediction().alias("prediction")]
    start_running_counts(stream, keys, out, ckpt).awaitTermination()
    return latest_counts(spark, out, ["label", "prediction"])


def stream_latest_passengers(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The newest record of every passenger and how many arrived for it."""
    out, ckpt = _locations(spark, "stream-latest-passengers", location)
    stream = table_stream(spark, data_dir, "passengers")
    start_register(stream, "passenger_id", "loaded_at", out, ckpt).awaitTermination()
    return read_register(spark, out, "passenger_id")
