"""Lines of a folder of text files, numbered across all of them.

Spark reads large files in blocks and many at once. Each block's lines are
counted where they are read; a line's number is the count of all blocks before
its own, in file name order, plus its place in the block. So no task reads more
than its blocks, and no line is moved to be numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.workspace import cut_lineage


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of every line of the text files in ``path``.

    A line ends at LF, CR or CRLF. Numbers start at 1 and go on from file to
    file, in the order of the file names; blank lines count.
    """
    # Spark gives file paths percent-encoded.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = cut_lineage(spark.read.text(path).select(
        name.alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    ), "text-lines")
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["file", "block"]).select((F.col("place") + F.col("shift") + 1).alias("line_no"), "line")
