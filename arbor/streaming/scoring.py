"""Scoring records as they arrive with a fitted pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arbor.workspace import fresh_path


def trained_once(spark: SparkSession, location: str, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The model saved for the stream at ``location``; the first call trains and saves it.

    A small table at ``location`` names the saved model. It is written last, so a
    stop while saving leads to a new model, never to half of one.
    """
    try:
        return PipelineModel.load(spark.read.parquet(location).collect()[0]["model"])
    except AnalysisException:  # nothing has been saved yet
        pass
    path = fresh_path(spark, "stream-model")
    train().write().save(path)
    spark.createDataFrame([(path,)], "model string").coalesce(1).write.mode("overwrite").parquet(location)
    return PipelineModel.load(path)


def start_scoring(
    stream: DataFrame, model, output_cols: list[Column], out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append ``model.transform(stream)`` projected to ``output_cols`` to a
    parquet table; the file sink and the checkpoint make the output
    exactly-once across restarts."""
    scored = model.transform(stream).select(*output_cols)
    writer = (scored.writeStream.outputMode("append").format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
