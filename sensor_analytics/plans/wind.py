"""Wind observation jobs over the stored tables.

Each public function takes ``(spark, data_dir, ...)``, reads the tables it
needs from ``data_dir`` and returns a lazy DataFrame. Upper-case constants
beside a job are reference SQL for the same result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.days import ordinal_to_date
from ..functions.numbers import exact_mean
from ..operators import boxes, daily, summaries
from ..session import stored
from ..sources import regions as regions_src
from ..sources import wind_docs as docs_src
from ..sources import wind_lines as lines_src
from ..sources.tables import read_table
from . import sql as S


# ----------------------------------------------------------------- typing ---

def wind_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw wind CSV lines with their six fields typed, null where unparsable."""
    return lines_src.typed_lines(read_table(spark, data_dir, "wind_lines"))


WIND_LINES_TYPED_SQL = f"""WITH {S.TYPED_LINES}
SELECT file_name, line_no, received_at, satellite, day, lat, lon, speed, direction FROM typed"""


def wind_lines_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid wind line once, with the first reason it fails."""
    return lines_src.bad_lines(read_table(spark, data_dir, "wind_lines"))


WIND_LINES_BAD_ROWS_SQL = f"""WITH {S.TYPED_LINES},
raw AS (SELECT t.*, (w.satelite IS NULL OR trim(w.satelite) = '' OR w.fecha IS NULL OR trim(w.fecha) = ''
            OR w.lat IS NULL OR trim(w.lat) = '' OR w.lon IS NULL OR trim(w.lon) = ''
            OR w.vel_viento IS NULL OR trim(w.vel_viento) = '' OR w.dir_viento IS NULL OR trim(w.dir_viento) = '') AS miss
        FROM typed t JOIN (SELECT DISTINCT * FROM wind_lines) w USING (file_name, line_no))
SELECT DISTINCT file_name, line_no,
  CASE WHEN miss THEN 'missing'
       WHEN satellite IS NULL OR day IS NULL OR lat IS NULL OR lon IS NULL OR speed IS NULL OR direction IS NULL
         THEN 'not_number'
       ELSE 'out_of_range' END AS reason
FROM raw
WHERE miss OR satellite IS NULL OR day IS NULL OR lat IS NULL OR lon IS NULL OR speed IS NULL OR direction IS NULL
   OR NOT (day % 1000 BETWEEN 1 AND 366) OR NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN 0 AND 360)
   OR speed < 0 OR NOT (direction BETWEEN 0 AND 360)"""


def wind_lines_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid wind lines, once per file line, with calendar dates."""
    return lines_src.valid_lines(read_table(spark, data_dir, "wind_lines"))


WIND_LINES_VALID_SQL = f"""WITH {S.TYPED_LINES}, {S.valid_lines_cte()}
SELECT file_name, line_no, received_at, satellite, day, {S.ordinal_date('day')} AS date,
       lat, lon, speed, direction FROM vtyped"""


def loaded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct lines, valid and invalid lines."""
    return lines_src.file_counts(read_table(spark, data_dir, "wind_lines"))


LOADED_ROW_COUNTS_SQL = f"""WITH {S.TYPED_LINES}, {S.valid_lines_cte()},
f AS (SELECT file_name, max(received_at) AS received_at, count(*) AS n_rows,
             count(DISTINCT line_no) AS n_lines FROM wind_lines GROUP BY file_name),
v AS (SELECT file_name, count(*) AS n_valid FROM vtyped GROUP BY file_name)
SELECT f.file_name, f.received_at, f.n_rows, f.n_lines, CAST(coalesce(v.n_valid, 0) AS BIGINT) AS n_valid,
       f.n_lines - coalesce(v.n_valid, 0) AS n_invalid, f.n_rows > f.n_lines AS delivered_twice
FROM f LEFT JOIN v USING (file_name)"""


def ordinal_day_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct typed day with its lenient calendar date."""
    t = wind_lines_typed(spark, data_dir)
    return (t.where(F.col("day").isNotNull()).select("day").distinct()
            .select("day", ordinal_to_date("day").alias("date")))


ORDINAL_DAY_DATES_SQL = f"""WITH {S.TYPED_LINES}
SELECT DISTINCT day, {S.ordinal_date('day')} AS date FROM typed WHERE day IS NOT NULL"""


def wind_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` typed rows in file and line order, numbered from 1.

    A top-n per partition followed by one merge: no global sort of the table.
    The typed schema is printed, as a preview shows it.
    """
    t = wind_lines_typed(spark, data_dir)
    print(t.schema.treeString())
    top = t.orderBy("file_name", "line_no").limit(n)
    w = Window.orderBy("file_name", "line_no")
    return top.select(F.row_number().over(w).cast("int").alias("pos"), *t.columns)


WIND_PREVIEW_SQL = f"""WITH {S.TYPED_LINES}
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS pos,
       file_name, line_no, received_at, satellite, day, lat, lon, speed, direction
FROM typed ORDER BY file_name, line_no LIMIT 20"""


# ------------------------------------------------------------- statistics ---

def daily_wind_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows with a speed, mean and maximum speed (repeats count)."""
    return daily.daily_stats(wind_lines_typed(spark, data_dir))


DAILY_WIND_STATS_SQL = f"""WITH {S.TYPED_LINES}
SELECT day, count(speed) AS n, {S.exact_avg('speed')} AS avg_speed, max(speed) AS max_speed
FROM typed WHERE day IS NOT NULL GROUP BY day"""


def daily_wind_stats_text_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean speed with the maximum over the raw speed text."""
    from ..functions.numbers import parse_decimal, parse_whole
    raw = read_table(spark, data_dir, "wind_lines")
    return daily.daily_stats_text_max(raw, parse_whole("fecha"), "vel_viento",
                                      parse_decimal("vel_viento"))


DAILY_WIND_STATS_TEXT_MAX_SQL = f"""WITH {S.TYPED_LINES}
SELECT day, {S.exact_avg('speed')} AS avg_speed, max(vel_viento COLLATE "binary") AS max_speed_text
FROM typed WHERE day IS NOT NULL GROUP BY day"""


def daily_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed row with a day, plus that day's mean and maximum speed."""
    return _with_day_statistics(wind_lines_typed(spark, data_dir))


def _with_day_statistics(typed: DataFrame) -> DataFrame:
    e = daily.enrich_daily(typed.drop("received_at"))
    return e.select("day", "file_name", "line_no", "satellite", "lat", "lon", "speed",
                    "direction", "avg_speed", "max_speed")


DAILY_ENRICH_SQL = f"""WITH {S.TYPED_LINES},
st AS (SELECT day, {S.exact_avg('speed')} AS avg_speed, max(speed) AS max_speed FROM typed
       WHERE day IS NOT NULL GROUP BY day)
SELECT day, file_name, line_no, satellite, lat, lon, speed, direction, avg_speed, max_speed
FROM typed JOIN st USING (day)"""


def enriched_day_slice(spark: SparkSession, data_dir: str, day: int = 2024015) -> DataFrame:
    """The enriched rows of one day, with whole-day statistics."""
    return _with_day_statistics(wind_lines_typed(spark, data_dir).where(F.col("day") == day))


ENRICHED_DAY_SLICE_SQL = f"""SELECT * FROM ({DAILY_ENRICH_SQL}) WHERE day = 2024015"""


def wind_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six model columns of each complete enriched row as one array."""
    e = daily_enrich(spark, data_dir)
    cond = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("speed").isNotNull() \
        & F.col("direction").isNotNull()
    return e.where(cond).select(
        "file_name", "line_no",
        F.array("lat", "lon", "speed", "direction", "avg_speed", "max_speed").alias("features"))


WIND_FEATURE_VECTORS_SQL = f"""SELECT file_name, line_no, [lat, lon, speed, direction, avg_speed, max_speed] AS features
FROM ({DAILY_ENRICH_SQL})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND speed IS NOT NULL AND direction IS NOT NULL"""


# ------------------------------------------------------------ box filters ---

def region_conf_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region configuration lines as a typed region table with a status."""
    return regions_src.parse_regions(read_table(spark, data_dir, "region_conf"))


REGION_CONF_LOAD_SQL = f"""WITH {S.REGIONS} SELECT * FROM regions"""


def _one_box(spark, data_dir, conf: str, region_id: int):
    rows = (region_conf_load(spark, data_dir)
            .where((F.col("conf_name") == conf) & (F.col("region_id") == region_id)
                   & (F.col("status") == "ok")).collect())
    if not rows:
        raise ValueError(f"no usable region {region_id} in configuration {conf!r}")
    return rows[0]


def _first_box(spark, data_dir, conf: str):
    rows = (region_conf_load(spark, data_dir)
            .where((F.col("conf_name") == conf) & (F.col("status") == "ok"))
            .orderBy("region_id").limit(1).collect())
    return rows[0] if rows else None


def _docs(spark, data_dir) -> DataFrame:
    return docs_src.typed_docs(read_table(spark, data_dir, "wind_docs"))


def box_filter_open(spark: SparkSession, data_dir: str, conf: str = "pair",
                    region_id: int = 0) -> DataFrame:
    """Documents strictly inside one box."""
    return boxes.filter_box(_docs(spark, data_dir), _one_box(spark, data_dir, conf, region_id), "open")


def box_filter_closed(spark: SparkSession, data_dir: str, conf: str = "pair",
                      region_id: int = 0) -> DataFrame:
    """Documents inside one box, edges included."""
    return boxes.filter_box(_docs(spark, data_dir), _one_box(spark, data_dir, conf, region_id), "closed")


def box_filter_max_first(spark: SparkSession, data_dir: str, conf: str = "max_first",
                         region_id: int = 0) -> DataFrame:
    """Documents inside one box written with its maximum corner first."""
    return boxes.filter_box(_docs(spark, data_dir), _one_box(spark, data_dir, conf, region_id),
                            "closed", corners="max_first")


def _box_sql(conf: str, region_id: int, cond: str) -> str:
    return f"""WITH {S.REGIONS}, {S.TYPED_DOCS},
b AS (SELECT * FROM regions WHERE conf_name = '{conf}' AND region_id = {region_id} AND status = 'ok')
SELECT docs.* FROM docs, b WHERE {cond}"""


BOX_FILTER_OPEN_SQL = _box_sql("pair", 0, "lat > lat1 AND lat < lat2 AND lon > lon1 AND lon < lon2")
BOX_FILTER_CLOSED_SQL = _box_sql("pair", 0, "lat >= lat1 AND lat <= lat2 AND lon >= lon1 AND lon <= lon2")
BOX_FILTER_MAX_FIRST_SQL = _box_sql("max_first", 0,
                                    "lat >= lat2 AND lat <= lat1 AND lon >= lon2 AND lon <= lon1")


def satellite_filter(spark: SparkSession, data_dir: str, ids=(0, 1)) -> DataFrame:
    """Documents from a list of satellites."""
    return boxes.filter_satellites(_docs(spark, data_dir), ids)


SATELLITE_FILTER_SQL = f"""WITH {S.TYPED_DOCS} SELECT * FROM docs WHERE satellite IN (0, 1)"""


def box_days_half_open(spark: SparkSession, data_dir: str, conf: str = "basins") -> DataFrame:
    """Per region with a day range: documents strictly inside its box whose
    day lies in [day1, day2). A configuration with a zero day bound fails."""
    conf_df = read_table(spark, data_dir, "region_conf")
    if regions_src.has_zero_day(conf_df, conf):
        raise ValueError(f"configuration {conf!r} has a zero day bound")
    regs = regions_src.usable_regions(conf_df, conf).where(
        F.col("day1").isNotNull() & F.col("day2").isNotNull())
    return boxes.assign_regions(_docs(spark, data_dir), regs, bounds="open", days="half_open")


BOX_DAYS_HALF_OPEN_SQL = f"""WITH {S.REGIONS}, {S.TYPED_DOCS}
SELECT region_id, docs.* FROM docs JOIN regions r
  ON r.conf_name = 'basins' AND r.status = 'ok' AND r.day1 IS NOT NULL AND r.day2 IS NOT NULL
 AND lat > lat1 AND lat < lat2 AND lon > lon1 AND lon < lon2 AND day >= day1 AND day < day2"""


def box_days_open(spark: SparkSession, data_dir: str, conf: str = "basins") -> DataFrame:
    """Per region: documents strictly inside its box and, when it has days,
    strictly inside its day range."""
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    return boxes.assign_regions(_docs(spark, data_dir), regs, bounds="open", days="open")


BOX_DAYS_OPEN_SQL = f"""WITH {S.REGIONS}, {S.TYPED_DOCS}
SELECT region_id, docs.* FROM docs JOIN regions r
  ON r.conf_name = 'basins' AND r.status = 'ok'
 AND lat > lat1 AND lat < lat2 AND lon > lon1 AND lon < lon2
 AND ((day1 IS NULL AND day2 IS NULL) OR (day > day1 AND day < day2))"""


def region_assign(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Documents assigned to every closed box that contains them."""
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    return boxes.assign_regions(_docs(spark, data_dir), regs, bounds="closed")


def _assign_sql(conf: str) -> str:
    return f"""WITH {S.REGIONS}, {S.TYPED_DOCS}
SELECT region_id, docs.* FROM docs JOIN regions r
  ON r.conf_name = '{conf}' AND r.status = 'ok'
 AND lat >= lat1 AND lat <= lat2 AND lon >= lon1 AND lon <= lon2"""


REGION_ASSIGN_SQL = _assign_sql("random40")


# ------------------------------------------------------ multi-box selects ---

def _typed_rows(spark, data_dir) -> DataFrame:
    return lines_src.observations(read_table(spark, data_dir, "wind_lines"))


def first_box_distinct(spark: SparkSession, data_dir: str, conf: str = "pair") -> DataFrame:
    """Distinct typed rows strictly inside the first box of a configuration."""
    box = _one_box(spark, data_dir, conf, 0)
    return boxes.filter_box(_typed_rows(spark, data_dir), box, "open").distinct()


FIRST_BOX_DISTINCT_SQL = f"""WITH {S.TYPED_LINES}, {S.REGIONS},
b AS (SELECT * FROM regions WHERE conf_name = 'pair' AND region_id = 0 AND status = 'ok')
SELECT DISTINCT satellite, day, lat, lon, speed, direction FROM typed, b
WHERE lat > lat1 AND lat < lat2 AND lon > lon1 AND lon < lon2"""


def box_union_all(spark: SparkSession, data_dir: str, conf: str = "pair", a: int = 0,
                  b: int = 1) -> DataFrame:
    """Rows strictly inside box a followed by rows strictly inside box b."""
    rows = _typed_rows(spark, data_dir)
    first = boxes.filter_box(rows, _one_box(spark, data_dir, conf, a), "open")
    second = boxes.filter_box(rows, _one_box(spark, data_dir, conf, b), "open")
    return first.unionByName(second)


BOX_UNION_ALL_SQL = f"""WITH {S.TYPED_LINES}, {S.REGIONS},
b AS (SELECT * FROM regions WHERE conf_name = 'pair' AND region_id IN (0, 1) AND status = 'ok')
SELECT satellite, day, lat, lon, speed, direction FROM typed, b
WHERE lat > lat1 AND lat < lat2 AND lon > lon1 AND lon < lon2"""


def multi_region_select(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """First box deduplicated, every later box appended with repeats."""
    conf_df = read_table(spark, data_dir, "region_conf")
    regs = regions_src.usable_regions(conf_df, conf)
    first = _first_box(spark, data_dir, conf)
    return boxes.multi_region_select(_typed_rows(spark, data_dir), regs, first, "open")


def _multi_sql(conf: str, rows: str, cols: str) -> str:
    return f"""WITH {S.TYPED_LINES}, {S.REGIONS},
r AS (SELECT * FROM regions WHERE conf_name = '{conf}' AND status = 'ok'),
r0 AS (SELECT * FROM r ORDER BY region_id LIMIT 1),
src AS ({rows})
SELECT * FROM (SELECT DISTINCT {cols} FROM src, r0
               WHERE lat > lat1 AND lat < lat2 AND lon > lon1 AND lon < lon2)
UNION ALL
SELECT {cols} FROM src JOIN r ON r.region_id > (SELECT region_id FROM r0)
  AND lat > lat1 AND lat < lat2 AND lon > lon1 AND lon < lon2
UNION ALL
SELECT {cols} FROM src WHERE NOT EXISTS (SELECT 1 FROM r)"""


MULTI_REGION_SELECT_SQL = _multi_sql(
    "random40", "SELECT satellite, day, lat, lon, speed, direction FROM typed",
    "satellite, day, lat, lon, speed, direction")


def multi_region_select_once(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Every typed row inside at least one box, each input row once."""
    conf_df = read_table(spark, data_dir, "region_conf")
    regs = regions_src.usable_regions(conf_df, conf)
    rows = lines_src.typed_lines(read_table(spark, data_dir, "wind_lines")).drop("received_at")
    if regs.limit(1).count() == 0:
        return rows
    return boxes.inside_any_region(rows, regs, "open")


MULTI_REGION_SELECT_ONCE_SQL = f"""WITH {S.TYPED_LINES}, {S.REGIONS},
r AS (SELECT * FROM regions WHERE conf_name = 'random40' AND status = 'ok')
SELECT file_name, line_no, satellite, day, lat, lon, speed, direction FROM typed t
WHERE EXISTS (SELECT 1 FROM r WHERE t.lat > lat1 AND t.lat < lat2 AND t.lon > lon1 AND t.lon < lon2)
   OR NOT EXISTS (SELECT 1 FROM r)"""


# ------------------------------------------------------- region summaries ---

def region_daily_summary(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Per region and day of assigned documents: speed maximum, mean and
    count, with the first document's (least doc_id) position and direction."""
    assigned = region_assign(spark, data_dir, conf).where(
        F.col("day").isNotNull() & F.col("speed").isNotNull())
    return summaries.region_daily_summary(assigned, ["doc_id"])


def _summary_sql(conf: str) -> str:
    return f"""WITH a AS ({_assign_sql(conf)}),
m AS (SELECT * FROM a WHERE day IS NOT NULL AND speed IS NOT NULL)
SELECT region_id, day, {S.ordinal_date('day')} AS date,
       arg_min(satellite, doc_id) AS satellite, arg_min(lat, doc_id) AS lat, arg_min(lon, doc_id) AS lon,
       arg_min(direction, doc_id) AS direction, max(speed) AS max_speed, {S.exact_avg('speed')} AS avg_speed,
       count(*) AS n
FROM m GROUP BY region_id, day"""


REGION_DAILY_SUMMARY_SQL = _summary_sql("random40")


def region_days_ordered(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Each region's days in ascending order with their position."""
    return summaries.order_region_days(region_daily_summary(spark, data_dir, conf))


REGION_DAYS_ORDERED_SQL = f"""WITH s AS ({_summary_sql('random40')})
SELECT region_id, day, CAST(row_number() OVER (PARTITION BY region_id ORDER BY day) AS INTEGER) AS pos,
       CAST(count(*) OVER (PARTITION BY region_id) AS INTEGER) AS n_days FROM s"""


def region_daily_peak(spark: SparkSession, data_dir: str, conf: str = "basins") -> DataFrame:
    """Per closed region box and day of complete wind lines: speed summary,
    first member's position, fastest member's direction."""
    rows = lines_src.complete_lines(read_table(spark, data_dir, "wind_lines")).drop("received_at")
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    assigned = boxes.assign_regions(rows, regs, bounds="closed")
    return summaries.region_daily_summary(assigned, ["file_name", "line_no"],
                                          peak_direction=True, with_date=False)


REGION_DAILY_PEAK_SQL = f"""WITH {S.TYPED_LINES}, {S.REGIONS},
c AS (SELECT * FROM typed WHERE satellite IS NOT NULL AND day IS NOT NULL AND lat IS NOT NULL
      AND lon IS NOT NULL AND speed IS NOT NULL AND direction IS NOT NULL),
a AS (SELECT region_id, c.* FROM c JOIN regions r ON r.conf_name = 'basins' AND r.status = 'ok'
      AND lat >= lat1 AND lat <= lat2 AND lon >= lon1 AND lon <= lon2)
SELECT region_id, day,
       arg_min(satellite, (file_name COLLATE "binary", line_no)) AS satellite,
       arg_min(lat, (file_name COLLATE "binary", line_no)) AS lat,
       arg_min(lon, (file_name COLLATE "binary", line_no)) AS lon,
       arg_min(direction, (-speed, file_name COLLATE "binary", line_no)) AS direction,
       max(speed) AS max_speed, {S.exact_avg('speed')} AS avg_speed, count(*) AS n
FROM a GROUP BY region_id, day"""


def tile_daily_summary(spark: SparkSession, data_dir: str, conf: str = "tiles5") -> DataFrame:
    """Daily statistics per touching 5-degree tile over the valid store."""
    obs = wind_lines_valid(spark, data_dir).select("day", "lat", "lon", "speed")
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    return summaries.tile_daily_stats(boxes.assign_regions(obs, regs, bounds="closed"))


TILE_DAILY_SUMMARY_SQL = f"""WITH {S.TYPED_LINES}, {S.valid_lines_cte()}, {S.REGIONS}
SELECT region_id, day, count(*) AS n, {S.exact_avg('speed')} AS avg_speed, max(speed) AS max_speed,
       min(speed) AS min_speed
FROM vtyped JOIN regions r ON r.conf_name = 'tiles5' AND r.status = 'ok'
  AND lat >= lat1 AND lat <= lat2 AND lon >= lon1 AND lon <= lon2
GROUP BY region_id, day"""


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation days of the documents with document and satellite counts."""
    return docs_src.day_counts(read_table(spark, data_dir, "wind_docs"))


DISTINCT_DAYS_SQL = f"""WITH {S.TYPED_DOCS}
SELECT day, count(*) AS n_docs, count(DISTINCT satellite) AS n_satellites
FROM docs WHERE day IS NOT NULL GROUP BY day"""


# ------------------------------------------------------ repeated imports ---

DOC_CONTENT = ("num", "tiempo", "latitud", "longitud", "wind_speed", "wind_dir")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents imported again under a new id: every document whose whole
    content (nulls equal to nulls) also appears under a smaller doc_id, with
    that original id and the number of copies of the content.

    Content groups are reduced by a partial aggregate and joined back on a
    null-safe key, so even a very large group of identical documents is
    never gathered into one task.
    """
    docs = read_table(spark, data_dir, "wind_docs").select("doc_id", *DOC_CONTENT)
    groups = (docs.groupBy(*DOC_CONTENT)
              .agg(F.min("doc_id").alias("original_doc_id"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    cond = None
    for c in DOC_CONTENT:
        x = docs[c].eqNullSafe(groups[c])
        cond = x if cond is None else cond & x
    joined = docs.join(groups, cond, "inner")
    return joined.where(docs["doc_id"] != groups["original_doc_id"]).select(
        docs["doc_id"], groups["original_doc_id"], groups["copies"])


DUPLICATE_DOCUMENTS_SQL = """WITH g AS (
  SELECT num, tiempo, latitud, longitud, wind_speed, wind_dir,
         min(doc_id COLLATE "binary") AS original_doc_id, count(*) AS copies
  FROM wind_docs GROUP BY ALL HAVING count(*) > 1)
SELECT d.doc_id, g.original_doc_id, g.copies
FROM wind_docs d JOIN g
  ON d.num IS NOT DISTINCT FROM g.num AND d.tiempo IS NOT DISTINCT FROM g.tiempo
 AND d.latitud IS NOT DISTINCT FROM g.latitud AND d.longitud IS NOT DISTINCT FROM g.longitud
 AND d.wind_speed IS NOT DISTINCT FROM g.wind_speed AND d.wind_dir IS NOT DISTINCT FROM g.wind_dir
WHERE d.doc_id <> g.original_doc_id"""


# ------------------------------------------------------------- coverage ---

def satellite_day_coverage(spark: SparkSession, data_dir: str, conf: str = "tiles5") -> DataFrame:
    """Per satellite and day: valid observations and the number of tiles of
    a tiling configuration they touch, to spot passes that delivered too
    little data. Observations on a shared tile edge touch every tile there."""
    # read twice below
    obs = stored(wind_lines_valid(spark, data_dir).select("satellite", "day", "lat", "lon"), "observed_places")
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    counts = obs.groupBy("satellite", "day").agg(F.count(F.lit(1)).alias("n_obs"))
    tiles = (boxes.assign_regions(obs, regs, bounds="closed")
             .select("satellite", "day", "region_id").distinct()
             .groupBy("satellite", "day").agg(F.count(F.lit(1)).alias("n_tiles")))
    return (counts.join(tiles, ["satellite", "day"], "left")
            .select("satellite", "day", "n_obs", F.coalesce("n_tiles", F.lit(0)).cast("bigint").alias("n_tiles")))


SATELLITE_DAY_COVERAGE_SQL = f"""WITH {S.TYPED_LINES}, {S.valid_lines_cte()}, {S.REGIONS},
c AS (SELECT satellite, day, count(*) AS n_obs FROM vtyped GROUP BY satellite, day),
t AS (SELECT satellite, day, count(DISTINCT region_id) AS n_tiles
      FROM vtyped JOIN regions r ON r.conf_name = 'tiles5' AND r.status = 'ok'
       AND lat >= lat1 AND lat <= lat2 AND lon >= lon1 AND lon <= lon2
      GROUP BY satellite, day)
SELECT satellite, day, n_obs, CAST(coalesce(n_tiles, 0) AS BIGINT) AS n_tiles
FROM c LEFT JOIN t USING (satellite, day)"""


# ------------------------------------------------------------ wind roses ---

# Compass sectors clockwise, each 22.5 degrees wide and centred on its name.
SECTORS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")


def region_wind_rose(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """How often and how strongly the wind blows from each compass sector of
    a region. Readings without wind are 'calm', whatever their direction;
    readings without speed or direction do not count."""
    assigned = region_assign(spark, data_dir, conf).where("speed IS NOT NULL AND direction IS NOT NULL")
    width = 360 / len(SECTORS)
    place = F.floor((F.pmod("direction", F.lit(360.0)) + width / 2) / width) % len(SECTORS)
    sector = F.when(F.col("speed") == 0, "calm").otherwise(F.get(F.lit(list(SECTORS)), place.cast("int")))
    rose = assigned.groupBy("region_id", sector.alias("sector")).agg(
        F.count(F.lit(1)).alias("n"), exact_mean("speed").alias("avg_speed"), F.max("speed").alias("max_speed"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("region_id"))
    return rose.select("region_id", "sector", "n", share.alias("share"), "avg_speed", "max_speed")


REGION_WIND_ROSE_SQL = f"""WITH a AS ({_assign_sql('random40')}),
s AS (SELECT region_id, speed, CASE WHEN speed = 0 THEN 'calm' ELSE
        ({list(SECTORS)})[1 + CAST(floor((((direction % 360) + 360) % 360 + 11.25) / 22.5) AS INTEGER) % 16] END AS sector
      FROM a WHERE speed IS NOT NULL AND direction IS NOT NULL)
SELECT region_id, sector, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY region_id) AS share,
       {S.exact_avg('speed')} AS avg_speed, max(speed) AS max_speed
FROM s GROUP BY region_id, sector"""
