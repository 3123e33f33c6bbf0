"""Delete passages of whole lines that an earlier document already has.

From every line that has words, a window of consecutive lines runs until it
holds a minimum number of words, ahead and likewise back. Every shared passage
of that many words is made up of such windows. A window is known by its smallest
line hash and by hashes of the lines on either side of that line, which together
identify it completely, so a line that thousands of documents share joins only
the windows that are really equal. Each window is joined with its first
occurrence; repeated windows that overlap unite to the full repeated run, its
first and last lines included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sensor_analytics.llm.common import BETWEEN_SPACED_WORDS, let, row_key, split_words, unused_name, with_results
from sensor_analytics.sources.tables import table_path

MIN_WORDS = 50


def line_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per window: document ``key``, first and last line, the smallest
    line hash (``mark``), and hashes of the lines up to it and after it."""
    lines = docs.select(row_key().alias("key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("key", "line_no", F.xxhash64("line").alias("hash"),
                         F.size(split_words("line", BETWEEN_SPACED_WORDS)).cast("long").alias("words")).where("words > 0")
    # rows that repeat a document count once; one shuffle serves all steps
    lines = lines.repartition("key").dropDuplicates(["key", "line_no"])
    order = Window.partitionBy("key").orderBy("line_no")
    lines = lines.withColumn("after", F.sum("words").over(order)).withColumn("before", F.col("after") - F.col("words"))
    ahead = Window.partitionBy("key").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("key").orderBy("after").rangeBetween(1 - min_words, 0)

    def window(over: WindowSpec) -> Column:
        return F.struct(F.min("line_no").over(over).alias("line_no"), F.max("line_no").over(over).alias("last_line"),
                        F.sum("words").over(over).alias("total"), F.collect_list("hash").over(over).alias("hashes"))

    both = lines.select("key", "words", window(ahead).alias("ahead"), window(back).alias("back"))
    # a window back that needs its last line is some line's window ahead too
    more = F.when(F.col("back.total") - F.col("words") >= min_words, F.col("back"))
    windows = both.select("key", F.explode(F.array("ahead", more)).alias("w")).select("key", "w.*").where(
        F.col("total") >= min_words)
    mark = F.array_min("hashes")
    at = F.array_position("hashes", mark).cast("int")
    return windows.select("key", "line_no", "last_line", mark.alias("mark"),
                          F.xxhash64(F.slice("hashes", F.lit(1), at)).alias("left"),
                          F.xxhash64(F.slice("hashes", at, F.size("hashes"))).alias("right"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without the lines of later repeats, and with
    ``n_removed_lines``.

    A run of whole lines with at least ``min_words`` words stays where it
    occurs first, by doc_id and then by place in the text (null ids first),
    and goes everywhere else, inside the same document too. A run that overlaps
    its own repeat keeps its first lines whole. Lines without words neither make
    nor break a run. Every row stays, if need be with an
    empty text; a null text stays null; repeated rows get equal results.
    """
    windows = line_windows(docs, min_words)
    place = F.struct("key", "line_no", "last_line")
    first = windows.groupBy("mark", "left", "right").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    later = windows.join(first.where("n > 1"), ["mark", "left", "right"]).where(place > F.col("first"))
    start = F.when(F.col("key") == F.col("first.key"), F.greatest("line_no", F.col("first.last_line") + 1)).otherwise(
        F.col("line_no"))
    later = later.select("key", start.alias("line_no"), "last_line").where("line_no <= last_line")
    runs = later.groupBy("key").agg(F.collect_set(F.struct("line_no", "last_line")).alias("runs"))
    key, found = unused_name(docs, "_row_key"), unused_name(docs, "_runs")
    joined = docs.withColumn(key, row_key()).join(runs.select(F.col("key").alias(key), F.col("runs").alias(found)), key, "left")
    removed = F.array_distinct(F.flatten(F.transform(found, lambda r: F.sequence(r["line_no"], r["last_line"]))))
    kept = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda i: F.get(lines, i)), "\n"))
    return with_results(joined, {
        "text": F.when(F.col(found).isNull(), F.col("text")).otherwise(kept),
        "n_removed_lines": F.coalesce(F.size(removed), F.lit(0)).cast("long"),
    }).drop(key, found)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all stored documents of repeated passages."""
    docs = drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return docs.select("doc_id", "n_removed_lines", "text")
