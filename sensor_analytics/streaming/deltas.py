"""Aggregates that a stream keeps current by small deltas.

Each micro-batch adds the partial results of its own rows and rewrites nothing
else. Once per round of ``every`` batches the deltas of the round before are
folded with its base into a new base, so a reader folds one base and at most
``every`` deltas. Batches and bases take the places of outdated ones, which
keeps the number of files bounded however long the stream runs.

Which base and which deltas count follows from the batch numbers alone. A
batch that is replayed after a stop therefore folds and writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


FOLD_EVERY = 20


def _put(rows: DataFrame, path: str, number: int, places: int) -> None:
    rows = rows.select(F.struct("*").alias("row"))
    # the empty row lets a part without results replace its place too, and
    # tells readers that the part was written
    empty = rows.sparkSession.range(1).select(F.lit(None).cast(rows.schema["row"].dataType).alias("row"))
    (rows.union(empty).withColumn("number", F.lit(number)).withColumn("place", F.lit(number % places))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place").parquet(path))


def _round_parts(spark: SparkSession, path: str, number: int, every: int) -> DataFrame:
    """The base that a round of batches started from, and the round's deltas."""
    deltas = spark.read.parquet(f"{path}/deltas").where(
        F.col("number").between(number * every, (number + 1) * every - 1))
    if number:
        base = spark.read.parquet(f"{path}/base").where((F.col("place") == number % 2) & (F.col("number") == number))
        deltas = deltas.unionByName(base)
    return deltas.where("row is not null").select("row.*")


def add_delta(delta: DataFrame, batch_id: int, path: str, fold: Callable[[DataFrame], DataFrame],
              every: int = FOLD_EVERY) -> None:
    """Add a micro-batch's partial results to the aggregate at ``path``.

    ``fold`` merges partial results of equal keys and keeps their columns.
    Batches are numbered from 0 without gaps, as a stream numbers them.
    """
    if batch_id and batch_id % every == 0:
        number = batch_id // every
        _put(fold(_round_parts(delta.sparkSession, path, number - 1, every)), f"{path}/base", number, 2)
    _put(delta, f"{path}/deltas", batch_id, 2 * every)


def read_folded(spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame],
                every: int = FOLD_EVERY) -> DataFrame:
    """The aggregate over all batches so far."""
    latest = spark.read.parquet(f"{path}/deltas").agg(F.max("number")).first()[0]
    return fold(_round_parts(spark, path, latest // every, every))
