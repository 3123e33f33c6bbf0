"""Ingesting wind files as they arrive, with Structured Streaming.

Delivered files land in a folder; the file source picks them up oldest
first, a few per micro-batch, and every micro-batch runs one
``foreachBatch`` step that writes idempotently, so a stop at any point and
a restart from the checkpoint change nothing in the final tables:

* **store** - valid lines, partitioned by ``day`` and micro-batch id. A
  batch first removes lines already stored by earlier batches (anti join on
  the line key plus ``day``, so only the batch's day partitions are read),
  then overwrites exactly its own partitions (dynamic partition overwrite).
  Replaying a batch rewrites the same partitions with the same rows.
* **quarantine** - invalid lines with their reason, by micro-batch id, each
  line once however often its file is delivered.
* **daily statistics** - count, sum and maximum of the speeds per day.
* **region summary** - per (region_id, day): count, sum, maximum and the
  first member by (file_name, line_no).

Both aggregates grow by small deltas (see ``deltas``): a batch writes only the
days of its own new rows, so a late file amends only its own day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import exact_sum, mean_of_sum, merged_sum
from ..operators import boxes
from ..session import broadcast_if_small, read_or_none
from ..sources import wind_lines as lines_src
from .deltas import FOLD_EVERY, add_delta, read_folded

RAW_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("satelite", T.StringType()),
    T.StructField("fecha", T.StringType()), T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()), T.StructField("vel_viento", T.StringType()),
    T.StructField("dir_viento", T.StringType()),
])

STORE_COLUMNS = ["file_name", "line_no", "received_at", "satellite", "day", "date", "lat", "lon",
                 "speed", "direction"]


@dataclass
class WindStreamTables:
    """Locations of the stream's durable tables (all in shared storage)."""
    store: str
    quarantine: str
    daily_stats: str
    region_summary: str | None = None
    fold_every: int = FOLD_EVERY


def _overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def process_batch(batch: DataFrame, batch_id: int, tables: WindStreamTables,
                  regions: DataFrame | None = None) -> None:
    """Apply one micro-batch of raw lines to the durable tables."""
    spark = batch.sparkSession
    # each line is parsed and validated once; valid rows and quarantine both
    # read it. Persisted blocks lost with an executor are recomputed from the
    # batch's files, so a plain persist is enough here.
    total = batch.count()
    checked = lines_src.with_reason(lines_src.distinct_lines(batch, total)).persist()
    try:
        valid = lines_src.valid_with_copies(checked)
        stored = read_or_none(spark, tables.store)
        if stored is not None:
            # only the partitions of the batch's own days are read, and few of
            # its files were delivered before
            days = [row[0] for row in valid.select("day").distinct().collect()]
            earlier = stored.where(F.col("day").isin(days) & (F.col("_batch") < batch_id)).select("file_name", "line_no", "day")
            again = earlier.join(broadcast_if_small(valid.select("file_name").distinct()), "file_name", "left_semi")
            valid = valid.join(broadcast_if_small(again), ["file_name", "line_no", "day"], "left_anti")
        # range partitioning on (day, key): each task writes a run of days,
        # and a hot day is split over several tasks
        new = (valid.withColumn("_batch", F.lit(batch_id))
               .repartitionByRange(lines_src.line_tasks(spark, total), "day", "file_name", "line_no").persist())
        try:
            _overwrite_partitions(new, tables.store, ["day", "_batch"])
            bad = lines_src.bad_from_reasons(checked)
            quarantined = read_or_none(spark, tables.quarantine)
            if quarantined is not None:
                # file statistics exclude most batches that held other files
                low, high = bad.agg(F.min("file_name"), F.max("file_name")).first()
                earlier_bad = quarantined.where((F.col("_batch") < batch_id) & F.col("file_name").between(
                    F.lit(low), F.lit(high))).select("file_name", "line_no")
                bad = bad.join(earlier_bad, ["file_name", "line_no"], "left_anti")
            _overwrite_partitions(bad.withColumn("_batch", F.lit(batch_id)), tables.quarantine, ["_batch"])
            daily = new.groupBy("day").agg(F.count(F.lit(1)).alias("n"), exact_sum("speed").alias("sum_speed"),
                                           F.max("speed").alias("max_speed"))
            add_delta(daily, batch_id, tables.daily_stats, _fold_days, tables.fold_every)
            if regions is not None and tables.region_summary:
                add_delta(_region_days(new, regions), batch_id, tables.region_summary, _fold_region_days,
                          tables.fold_every)
        finally:
            new.unpersist()
    finally:
        checked.unpersist()


def _fold_days(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day").agg(F.sum("n").alias("n"), merged_sum("sum_speed").alias("sum_speed"),
                                    F.max("max_speed").alias("max_speed"))


def _region_days(new: DataFrame, regions: DataFrame) -> DataFrame:
    """Partial region summary of a batch's new rows."""
    assigned = boxes.assign_regions(new.drop("_batch"), regions, bounds="closed")
    return (assigned.groupBy("region_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), exact_sum("speed").alias("sum_speed"),
                 F.max("speed").alias("max_speed"),
                 F.min_by(F.struct("file_name", "line_no", "satellite", "lat", "lon", "direction"),
                          F.struct("file_name", "line_no")).alias("first")))


def _fold_region_days(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("region_id", "day")
            .agg(F.sum("n").alias("n"), merged_sum("sum_speed").alias("sum_speed"),
                 F.max("max_speed").alias("max_speed"),
                 F.min_by("first", F.struct(F.col("first.file_name"), F.col("first.line_no"))).alias("first")))


def start_wind_stream(spark: SparkSession, landing: str, checkpoint: str, tables: WindStreamTables,
                      regions: DataFrame | None = None, files_per_batch: int = 50,
                      available_now: bool = True) -> StreamingQuery:
    """Start the file-arrival stream. With ``available_now`` it processes
    every file present and stops; otherwise it keeps running."""
    stream = (spark.readStream.schema(RAW_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False)
              .parquet(landing))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, tables, regions))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_store(spark: SparkSession, tables: WindStreamTables) -> DataFrame:
    """The typed observation store, without bookkeeping columns."""
    s = spark.read.parquet(tables.store)
    return s.select(*[F.col(c).cast("int") if c == "day" else F.col(c) for c in STORE_COLUMNS])


def read_daily_stats(spark: SparkSession, tables: WindStreamTables) -> DataFrame:
    """Current per-day statistics."""
    days = read_folded(spark, tables.daily_stats, _fold_days, tables.fold_every)
    return days.select(F.col("day").cast("int"), "n", mean_of_sum("sum_speed", "n").alias("avg_speed"), "max_speed")


def read_region_summary(spark: SparkSession, tables: WindStreamTables) -> DataFrame:
    """The per-region daily summary table."""
    s = read_folded(spark, tables.region_summary, _fold_region_days, tables.fold_every)
    return s.select(F.col("region_id").cast("int"), F.col("day").cast("int"),
                    F.col("first.satellite").alias("satellite"), F.col("first.lat").alias("lat"),
                    F.col("first.lon").alias("lon"), F.col("first.direction").alias("direction"),
                    "max_speed", mean_of_sum("sum_speed", "n").alias("avg_speed"),
                    F.col("n").cast("bigint"))
