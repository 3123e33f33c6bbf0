"""Per-region daily summaries of assigned observations.

A region-day summary keeps the maximum, mean and count of speed and takes
position and direction from one chosen member: the first in a stated order,
or the fastest. Both choices are ``min_by`` aggregates over an ordering
struct, which Spark computes with partial aggregation, so a hot region-day
is reduced on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.days import ordinal_to_date
from ..functions.numbers import exact_mean


def region_daily_summary(assigned: DataFrame, order: list[str],
                         peak_direction: bool = False, with_date: bool = True) -> DataFrame:
    """One row per (region_id, day) with members.

    ``order`` names the columns that define "first" (for example
    ``["file_name", "line_no"]`` or ``["doc_id"]``). Satellite, lat and lon
    come from the first member. Direction comes from the first member, or
    with ``peak_direction`` from the fastest member, the first on ties.
    """
    first_key = F.struct(*[F.col(c) for c in order])
    aggs = [
        F.max("speed").alias("max_speed"),
        exact_mean("speed").alias("avg_speed"),
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("satellite", "lat", "lon", "direction"), first_key).alias("_first"),
    ]
    if peak_direction:
        fastest_key = F.struct((-F.col("speed")).alias("neg_speed"), *[F.col(c) for c in order])
        aggs.append(F.min_by(F.col("direction"), fastest_key).alias("_peak_direction"))
    g = assigned.groupBy("region_id", "day").agg(*aggs)
    direction = F.col("_peak_direction") if peak_direction else F.col("_first.direction")
    cols = ["region_id", "day"]
    if with_date:
        cols.append(ordinal_to_date("day").alias("date"))
    cols += [F.col("_first.satellite").alias("satellite"), F.col("_first.lat").alias("lat"),
             F.col("_first.lon").alias("lon"), direction.alias("direction"),
             "max_speed", "avg_speed", "n"]
    return g.select(*cols)


def tile_daily_stats(assigned: DataFrame) -> DataFrame:
    """Per (region_id, day): n, mean, maximum and minimum speed."""
    return (assigned.groupBy("region_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), exact_mean("speed").alias("avg_speed"),
                 F.max("speed").alias("max_speed"), F.min("speed").alias("min_speed")))


def order_region_days(summary: DataFrame) -> DataFrame:
    """Position of each day within its region (1-based, ascending) and the
    region's number of days. A region's series has one row per day, so each
    window partition is bounded by the calendar, not by the data volume."""
    w = Window.partitionBy("region_id").orderBy("day")
    return summary.select(
        "region_id", "day",
        F.row_number().over(w).cast("int").alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("region_id")).cast("int").alias("n_days"))
