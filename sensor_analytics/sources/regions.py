"""Region configuration: lines ``lat1,lon1,lat2,lon2[,day1,day2]``.

A region's id is its 0-based line position in its configuration file. The
table is a small dimension; corners are kept exactly as written (an
inverted box stays inverted and matches nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_decimal, strip

REGION_COLUMNS = ("conf_name", "region_id", "lat1", "lon1", "lat2", "lon2", "day1", "day2", "status")


def parse_regions(conf: DataFrame) -> DataFrame:
    """One row per configuration line with typed corners, optional day
    bounds and a status: 'bad_fields', 'bad_number', 'zero_day' or 'ok'.
    Numeric columns are null unless the status is 'ok'."""
    fields = F.transform(F.split(F.col("line"), ",", -1), lambda x: strip(x))
    df = conf.select("conf_name", F.col("line_idx").alias("region_id"), fields.alias("f"))
    n = F.size("f")
    corner_ok = F.forall(F.slice("f", 1, 4), lambda x: x.rlike(DECIMAL_PATTERN))
    days = F.slice("f", 5, 2)
    day_vals = F.transform(days, lambda x: F.when(x.rlike(INTEGER_PATTERN), x.try_cast("int")))
    days_ok = F.forall(day_vals, lambda v: v.isNotNull())
    corners = F.transform(F.slice("f", 1, 4), lambda x: parse_decimal(x))
    corners_finite = F.forall(corners, lambda v: v.isNotNull())
    zero = F.exists(day_vals, lambda v: v == 0)
    status = (F.when(~n.isin(4, 6), F.lit("bad_fields"))
              .when(~(corner_ok & corners_finite & days_ok), F.lit("bad_number"))
              .when(zero, F.lit("zero_day"))
              .otherwise(F.lit("ok")))
    df = df.withColumn("status", status).withColumn("_c", corners).withColumn("_d", day_vals)
    ok = F.col("status") == "ok"
    return df.select(
        "conf_name", "region_id",
        *[F.when(ok, F.col("_c")[i]).alias(name) for i, name in enumerate(("lat1", "lon1", "lat2", "lon2"))],
        F.when(ok & (F.size("_d") == 2), F.col("_d")[0]).alias("day1"),
        F.when(ok & (F.size("_d") == 2), F.col("_d")[1]).alias("day2"),
        "status",
    )


def usable_regions(conf: DataFrame, conf_name: str) -> DataFrame:
    """Regions of one configuration with status 'ok'."""
    return parse_regions(conf.where(F.col("conf_name") == conf_name)).where(F.col("status") == "ok")


def collect_boxes(conf: DataFrame, conf_name: str) -> list:
    """The usable boxes of one configuration, in region order.

    A configuration is a short text file written by hand; its lines are
    fetched to build literal predicates that Catalyst can push into scans.
    """
    rows = usable_regions(conf, conf_name).orderBy("region_id").collect()
    return rows


def has_zero_day(conf: DataFrame, conf_name: str) -> bool:
    """True when a line of the configuration has a zero day bound."""
    return (parse_regions(conf.where(F.col("conf_name") == conf_name))
            .where(F.col("status") == "zero_day").limit(1).count() > 0)
