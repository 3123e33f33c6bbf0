"""Daily wind statistics and their attachment to observation rows.

Statistics are hash aggregates with map-side partial aggregation, so a day
holding a large share of all rows (a storm day) never lands whole in one
task. The per-day table has one row per day; it is attached to the rows by
a broadcast join after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import exact_mean
from ..session import broadcast_if_small


def daily_stats(rows: DataFrame, day: str = "day", speed: str = "speed") -> DataFrame:
    """Per non-null day: n (rows with a speed), mean and numeric maximum of
    speed. Zero speeds count; a day without speeds has n 0 and null stats."""
    return (rows.where(F.col(day).isNotNull())
            .groupBy(day)
            .agg(F.count(speed).alias("n"),
                 exact_mean(speed).alias("avg_speed"),
                 F.max(speed).alias("max_speed")))


def daily_stats_text_max(raw: DataFrame, day_col, speed_text: str = "vel_viento",
                         speed_value=None) -> DataFrame:
    """Daily mean of the parsed speed with the maximum taken over the raw
    speed text (code-point order), as text-typed CSV jobs compute it."""
    df = raw.select(day_col.alias("day"), F.col(speed_text).alias("_text"),
                    speed_value.alias("_value"))
    return (df.where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(exact_mean("_value").alias("avg_speed"),
                 F.max("_text").alias("max_speed_text")))


def enrich_daily(rows: DataFrame, stats: DataFrame | None = None, day: str = "day",
                 speed: str = "speed") -> DataFrame:
    """Every row with a non-null day plus its day's avg_speed and max_speed;
    rows with null day drop out. Statistics default to those of ``rows``;
    further columns of theirs but ``n`` are attached too."""
    if stats is None:
        stats = daily_stats(rows, day, speed)
    side = broadcast_if_small(stats.drop("n"))
    return rows.where(F.col(day).isNotNull()).join(side, day, "inner")
