"""Data products built on the typed readings: repaired passes, satellite
offsets, gap-free wind maps and delivery reports.

Each public function takes ``(spark, data_dir, ...)`` and returns a DataFrame;
upper-case constants are reference SQL for the same result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import exact_mean, strip
from ..operators import boxes
from ..session import stored
from ..sources import regions as regions_src
from ..sources import vitals as vitals_src
from ..sources.tables import read_table
from . import exports as X
from . import wind as W
from .events import TIME_TEXT, matched_observations
from .vitals import VITALS_BAD_ROWS_SQL

# ---------------------------------------------------------- repaired passes ---


def missing_wind_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose missing readings, recorded as zero speed and
    direction, are interpolated between their neighbours in the same pass. The
    direction turns the shorter way. Without both neighbours it stays unknown."""
    rows = W.wind_lines_valid(spark, data_dir).select(
        "file_name", "line_no", "satellite", "day", "lat", "lon", "speed", "direction",
        ((F.col("speed") == 0) & (F.col("direction") == 0)).alias("missing"))
    known = F.when(~F.col("missing"), F.struct("line_no", "speed", "direction"))
    order = Window.partitionBy("file_name")
    rows = rows.withColumn("_before", F.last(known, True).over(order.orderBy("line_no"))).withColumn(
        "_after", F.last(known, True).over(order.orderBy(F.desc("line_no"))))
    share = (F.col("line_no") - F.col("_before.line_no")) / (F.col("_after.line_no") - F.col("_before.line_no"))
    turn = F.pmod(F.col("_after.direction") - F.col("_before.direction"), F.lit(360.0))
    turn = F.when(turn > 180, turn - 360).otherwise(turn)
    speed = F.round(F.col("_before.speed") + (F.col("_after.speed") - F.col("_before.speed")) * share, 6)
    direction = F.pmod(F.round(F.pmod(F.col("_before.direction") + turn * share, F.lit(360.0)), 6), F.lit(360.0))
    return rows.select("file_name", "line_no", "satellite", "day", "lat", "lon",
                       F.when(F.col("missing"), speed).otherwise(F.col("speed")).alias("speed"),
                       F.when(F.col("missing"), direction).otherwise(F.col("direction")).alias("direction"), "missing")


def _positive_rest(x: str) -> str:
    return f"((({x}) % 360 + 360) % 360)"


MISSING_WIND_REPAIR_SQL = f"""WITH o AS ({W.WIND_LINES_VALID_SQL}),
m AS (SELECT *, speed = 0 AND direction = 0 AS missing FROM o),
n AS (SELECT *,
        last_value(CASE WHEN NOT missing THEN line_no END IGNORE NULLS) OVER b AS l0,
        last_value(CASE WHEN NOT missing THEN speed END IGNORE NULLS) OVER b AS s0,
        last_value(CASE WHEN NOT missing THEN direction END IGNORE NULLS) OVER b AS d0,
        last_value(CASE WHEN NOT missing THEN line_no END IGNORE NULLS) OVER a AS l1,
        last_value(CASE WHEN NOT missing THEN speed END IGNORE NULLS) OVER a AS s1,
        last_value(CASE WHEN NOT missing THEN direction END IGNORE NULLS) OVER a AS d1
      FROM m WINDOW b AS (PARTITION BY file_name ORDER BY line_no), a AS (PARTITION BY file_name ORDER BY line_no DESC)),
t AS (SELECT *, (line_no - l0) / (l1 - l0) AS share, {_positive_rest('d1 - d0')} AS turn FROM n)
SELECT file_name, line_no, satellite, day, lat, lon,
       CASE WHEN missing THEN round(s0 + (s1 - s0) * share, 6) ELSE speed END AS speed,
       CASE WHEN missing THEN round({_positive_rest('d0 + CASE WHEN turn > 180 THEN turn - 360 ELSE turn END * share')}, 6) % 360
            ELSE direction END AS direction, missing
FROM t"""


# -------------------------------------------------------- satellite offsets ---

def solve_offsets(pairs: list[tuple[int, int, int, float]]) -> dict[int, tuple[int, float]]:
    """Group and offset of each satellite from (satellite, partner, matches,
    sum of speed differences): least squares, with mean 0 in every group of
    satellites that matches join."""
    names = sorted({s for a, b, *_ in pairs for s in (a, b)})
    place = {name: i for i, name in enumerate(names)}
    weights, sums = np.zeros((len(names), len(names))), np.zeros(len(names))
    for a, b, n, total in pairs:
        i, j = place[a], place[b]
        weights[[i, j, i, j], [i, j, j, i]] += n * np.array([1, 1, -1, -1])
        sums[i] += total
        sums[j] -= total
    # the solution of smallest norm has mean 0 in each group
    offsets = np.linalg.pinv(weights, hermitian=True) @ sums
    joined = weights != 0
    for _ in names:
        joined = joined @ joined
    return {name: (names[int(np.argmax(joined[i]))], float(offsets[i])) for i, name in enumerate(names)}


def satellite_calibration(spark: SparkSession, data_dir: str, max_km: float = 25.0) -> DataFrame:
    """How much higher each satellite measures wind speed than the others,
    from observations of the same place and day. Also stores the observations
    with their satellite's offset subtracted."""
    sums = matched_observations(spark, data_dir, max_km).groupBy("satellite", F.col("match.satellite").alias("partner")).agg(
        F.count("*").alias("n"), F.sum("speed_diff").alias("total")).collect()  # one row per pair of satellites
    found = solve_offsets([tuple(r) for r in sums])
    matches = {s: sum(r["n"] for r in sums if r["satellite"] == s) for s in found}
    offsets = spark.createDataFrame(
        [(s, group, matches[s], round(offset, 6) + 0.0) for s, (group, offset) in found.items() if matches[s]],
        "satellite int, group_id int, n_matches long, offset double")
    corrected = W.wind_lines_valid(spark, data_dir).join(F.broadcast(offsets.select("satellite", "offset")), "satellite", "left")
    corrected.withColumn("speed", F.col("speed") - F.coalesce("offset", F.lit(0.0))).drop("offset").write.mode(
        "overwrite").parquet(X.job_path(spark, data_dir, "calibrated_wind"))
    return offsets


# ---------------------------------------------------------------- wind maps ---

def daily_wind_map(spark: SparkSession, data_dir: str, conf: str = "tiles5") -> DataFrame:
    """Mean wind vector (east, north) of every tile on every date from its
    first to its last observation; dates without one are interpolated."""
    rows = W.wind_lines_valid(spark, data_dir).select("date", "lat", "lon", "speed", "direction")
    tiles = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    angle = F.radians("direction")
    means = boxes.assign_regions(rows, tiles, bounds="closed").select(
        "region_id", "date", (F.col("speed") * F.sin(angle)).alias("east"), (F.col("speed") * F.cos(angle)).alias("north"))
    means = stored(means.groupBy("region_id", "date").agg(
        F.count("*").alias("n"), exact_mean("east").alias("east"), exact_mean("north").alias("north")), "tile_means")
    dates = means.groupBy("region_id").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    # a tile's series has one row per calendar date
    tile = Window.partitionBy("region_id")
    known = F.when(F.col("n").isNotNull(), F.struct("date", "east", "north"))
    filled = dates.join(means, ["region_id", "date"], "left").withColumn(
        "_before", F.last(known, True).over(tile.orderBy("date"))).withColumn(
        "_after", F.last(known, True).over(tile.orderBy(F.desc("date"))))
    share = F.datediff("date", "_before.date") / F.datediff("_after.date", "_before.date")

    def part(name: str) -> Column:
        before, after = F.col(f"_before.{name}"), F.col(f"_after.{name}")
        return F.round(F.when(F.col("n").isNotNull(), F.col(name)).otherwise(before + (after - before) * share), 6).alias(name)

    return filled.select("region_id", "date", F.coalesce("n", F.lit(0)).cast("long").alias("n"), part("east"), part("north"))


DAILY_WIND_MAP_SQL = f"""WITH o AS ({W.WIND_LINES_VALID_SQL}), r AS ({W.REGION_CONF_LOAD_SQL}),
m AS (SELECT region_id, date, count(*) AS n, avg(speed * sin(radians(direction))) AS east,
             avg(speed * cos(radians(direction))) AS north
      FROM o JOIN r ON r.conf_name = 'tiles5' AND r.status = 'ok' AND lat BETWEEN lat1 AND lat2 AND lon BETWEEN lon1 AND lon2
      GROUP BY region_id, date),
d AS (SELECT region_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM m GROUP BY region_id),
f AS (SELECT d.region_id, d.date, n, east, north,
        last_value(CASE WHEN n > 0 THEN d.date END IGNORE NULLS) OVER b AS d0, last_value(east IGNORE NULLS) OVER b AS e0,
        last_value(north IGNORE NULLS) OVER b AS n0,
        last_value(CASE WHEN n > 0 THEN d.date END IGNORE NULLS) OVER a AS d1, last_value(east IGNORE NULLS) OVER a AS e1,
        last_value(north IGNORE NULLS) OVER a AS n1
      FROM d LEFT JOIN m ON m.region_id = d.region_id AND m.date = d.date
      WINDOW b AS (PARTITION BY d.region_id ORDER BY d.date), a AS (PARTITION BY d.region_id ORDER BY d.date DESC))
SELECT region_id, date, coalesce(n, 0) AS n,
       round(coalesce(east, e0 + (e1 - e0) * ((date - d0) / (d1 - d0))), 6) AS east,
       round(coalesce(north, n0 + (n1 - n0) * ((date - d0) / (d1 - d0))), 6) AS north
FROM f"""


# --------------------------------------------------------- delivery reports ---

def _time(column: str) -> Column:
    """A time of day and date without a zone, so that every day has 24 hours."""
    text = F.col(column)
    return F.when(text.rlike(TIME_TEXT) & (F.length(text) == 19), text.try_cast("timestamp_ntz"))


def institution_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per institution and month: how many arrived, from how many
    patients, how many are unusable, uploaded or deleted, and the median number
    of hours until upload."""
    typed = vitals_src.with_reason(vitals_src.typed_readings(read_table(spark, data_dir, "vital_rows")))
    uploaded = F.when(F.col("result_uploaded") == "Y", _time("uploaded_at"))
    rows = typed.select(
        F.upper(strip("institution")).alias("institution"), _time("registered_at").alias("registered"),
        F.nullif(strip("patient_id"), F.lit("")).alias("patient"), F.col("reason").isNotNull().alias("bad"),
        uploaded.alias("uploaded"), F.coalesce(F.col("result_deleted") == "Y", F.lit(False)).alias("deleted"))
    rows = rows.where((F.col("institution") != "") & F.col("registered").isNotNull())
    hours = F.timestamp_diff("SECOND", F.col("registered"), F.col("uploaded")) / 3600
    return rows.groupBy("institution", F.date_format("registered", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_readings"), F.count_distinct("patient").alias("n_patients"), F.count_if("bad").alias("n_bad"),
        F.count("uploaded").alias("n_uploaded"), F.count_if("deleted").alias("n_deleted"),
        F.median(hours).alias("median_delay_h"))


def _time_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN TRY_CAST({column} AS TIMESTAMP) END")


INSTITUTION_MONTHLY_REPORT_SQL = f"""WITH r AS (SELECT DISTINCT * FROM vital_rows), bad AS ({VITALS_BAD_ROWS_SQL}),
t AS (SELECT upper(trim(institution)) AS institution, {_time_sql('registered_at')} AS registered,
             nullif(trim(patient_id), '') AS patient, bad.reason,
             CASE WHEN result_uploaded = 'Y' THEN {_time_sql('uploaded_at')} END AS uploaded, result_deleted
      FROM r LEFT JOIN bad USING (file_name, line_no))
SELECT institution, strftime(registered, '%Y-%m') AS month, count(*) AS n_readings, count(DISTINCT patient) AS n_patients,
       count(reason) AS n_bad, count(uploaded) AS n_uploaded, count(*) FILTER (result_deleted = 'Y') AS n_deleted,
       median(date_diff('second', registered, uploaded) / 3600) AS median_delay_h
FROM t WHERE institution <> '' AND registered IS NOT NULL GROUP BY ALL"""
