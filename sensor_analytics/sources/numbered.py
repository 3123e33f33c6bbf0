"""Lines of text files of any size with their line numbers.

Spark cuts a large file into blocks and reads them in parallel, so no task
knows how many lines stand before its own. The lines of each block are counted
first; the counts, one per block, add up to each block's first line number, and
the lines are then numbered where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small


def numbered_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One row per line of every file under ``path``: file_name, line_no (from
    1), received_at (the file's modification time) and line, without its line
    break. A line break at the end of a file adds no empty line, and an empty
    file has no lines."""
    reader = spark.read.option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block"),
        # rising by one from line to line of a block
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r$", "").alias("line"))
    blocks = lines.groupBy("file_name", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file_name", "block", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(broadcast_if_small(shifts), ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "received_at", "line")
