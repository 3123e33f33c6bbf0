"""Jobs that write results: text, CSV and ARFF exports, typed stores with a
quarantine, and per-region extracts.

Every job writes below the session's output root (see
:func:`sensor_analytics.session.output_root`), in a folder keyed by the job
and by a digest of the input folder, so reruns over the same input replace
or extend the same tables and different inputs never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import parse_decimal, round_half_up_text, with_shortest_texts
from ..operators import daily
from ..operators.box_store import read_boxes, touched_files, write_box_store
from ..sinks import files
from ..sources import arff as arff_src
from ..sources import regions as regions_src
from ..sources import vitals as vitals_src
from ..sources import wind_docs as docs_src
from ..sources import wind_lines as lines_src
from ..sources.tables import read_table
from ..session import materialize, output_path, read_or_none, spread, stored
from . import sql as S
from . import wind as W


def _digest(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def job_path(spark: SparkSession, data_dir: str, job: str, *parts: str) -> str:
    """Output folder of one job over one input folder."""
    return output_path(spark, job, _digest(data_dir), *parts)


def append_new(df: DataFrame, path: str, key: list[str], partition_by: str | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet stored at ``path``, so
    a rerun adds nothing. Rows are range-partitioned on the partition column
    and key before writing: a hot partition value (one day holding a third
    of the rows) is split over several tasks, and each task writes few
    folders."""
    spark = df.sparkSession
    earlier = read_or_none(spark, path)
    if earlier is not None and partition_by:
        # a key never changes its partition, so only the input's are read
        values = [row[0] for row in df.select(partition_by).distinct().collect()]
        earlier = earlier.where(F.col(partition_by).isin(values))
    new = df if earlier is None else df.join(earlier.select(*key), key, "left_anti")
    if partition_by:
        new = new.repartitionByRange(partition_by, *key)
        new.write.mode("append").partitionBy(partition_by).parquet(path)
    else:
        new.write.mode("append").parquet(path)


# ------------------------------------------------------------ text lines ---

ENRICHED_COLUMNS = ["day", "satellite", "lat", "lon", "speed", "direction", "avg_speed", "max_speed"]


def _enriched_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched rows for an export. The lines are parsed once, for the
    daily statistics and the rows together, and the texts of a day's statistics
    are made once per day."""
    typed = lines_src.typed_lines(spread(read_table(spark, data_dir, "wind_lines")))
    typed = stored(typed.drop("received_at"), "typed_lines")
    return daily.enrich_daily(typed, files.with_texts(daily.daily_stats(typed), ["avg_speed", "max_speed"]))


def enriched_text_export(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Write the enriched rows as comma-joined lines, replacing the target
    folder, and return the lines read back from it."""
    lines = files.lines_of(_enriched_once(spark, data_dir), ENRICHED_COLUMNS)
    path = job_path(spark, data_dir, "enriched_text")
    files.write_lines(lines, path, single_file)
    return files.read_lines(spark, path)


def _text(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'null')"


ENRICHED_TEXT_EXPORT_SQL = (
    "SELECT concat_ws(',', " + ", ".join(_text(c) for c in ENRICHED_COLUMNS) + ") AS line "
    f"FROM ({W.DAILY_ENRICH_SQL})")


def summary_text_lines(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Each region-day summary as one text line with an unpadded date and a
    two-decimal mean."""
    s = W.region_daily_summary(spark, data_dir, conf)
    s = with_shortest_texts(s, {f"_{c}": F.col(c) for c in ("lat", "lon", "direction", "max_speed")})

    def t(c):
        return F.coalesce(F.col(f"_{c}"), F.lit("null"))

    line = F.concat_ws(",",
                       F.coalesce(F.col("satellite").cast("string"), F.lit("null")),
                       F.coalesce(F.date_format("date", "y-M-d"), F.lit("null")),
                       F.col("day").cast("string"),
                       t("lat"), t("lon"), t("direction"), t("max_speed"),
                       F.coalesce(round_half_up_text("avg_speed", 2), F.lit("null")))
    return s.select("region_id", "day", line.alias("line"))


def _half_up_2(x: str) -> str:
    # the double's exact binary value, rounded half away from zero at 2 decimals
    return f"CAST(round(CAST({x} AS DECIMAL(38,18)), 2) AS VARCHAR)"


SUMMARY_TEXT_LINES_SQL = f"""SELECT region_id, day, concat_ws(',',
  coalesce(CAST(satellite AS VARCHAR), 'null'), coalesce(strftime(date, '%Y-%-m-%-d'), 'null'),
  CAST(day AS VARCHAR), {_text('lat')}, {_text('lon')}, {_text('direction')}, {_text('max_speed')},
  coalesce({_half_up_2('avg_speed')}, 'null')) AS line
FROM ({W.REGION_DAILY_SUMMARY_SQL})"""


# ------------------------------------------------------------------- CSV ---

SUMMARY_SCHEMA = T.StructType([
    T.StructField("region_id", T.IntegerType()), T.StructField("day", T.IntegerType()),
    T.StructField("date", T.DateType()), T.StructField("satellite", T.IntegerType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("direction", T.DoubleType()), T.StructField("max_speed", T.DoubleType()),
    T.StructField("avg_speed", T.DoubleType()), T.StructField("n", T.LongType()),
])


def summary_csv_export(spark: SparkSession, data_dir: str, conf: str = "random40",
                       mode: str = "overwrite") -> DataFrame:
    """Write region-day summaries as CSV with a header and return the rows
    read back with the summary's types. ``mode='append'`` adds the rows
    again; ``'overwrite'`` replaces only the target folder."""
    s = W.region_daily_summary(spark, data_dir, conf)
    path = job_path(spark, data_dir, "summary_csv", f"conf={conf}")
    files.write_csv(s, path, mode)
    return files.read_csv(spark, path, SUMMARY_SCHEMA)


SUMMARY_CSV_EXPORT_SQL = W.REGION_DAILY_SUMMARY_SQL

REGION_EXTRACT_SQL = f"SELECT region_id, day, lat, lon, speed, direction FROM ({W.BOX_DAYS_OPEN_SQL})"


def region_extract(spark: SparkSession, data_dir: str, conf: str = "basins") -> DataFrame:
    """Write one CSV folder per region with the documents strictly inside
    its box and open day range; return the written rows read back."""
    return write_region_extract(W.box_days_open(spark, data_dir, conf), data_dir, conf)


def write_region_extract(rows: DataFrame, data_dir: str, conf: str) -> DataFrame:
    """Write selected documents as one CSV folder per region, read back."""
    spark = rows.sparkSession
    path = job_path(spark, data_dir, "region_extract", f"conf={conf}")
    out = with_shortest_texts(rows, {c: F.col(c) for c in ("lat", "lon", "speed", "direction")})
    (out.select("region_id", "day", "lat", "lon", "speed", "direction").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").option("header", True).partitionBy("region_id").csv(path))
    back = spark.read.option("header", True).schema(
        "day string, lat string, lon string, speed string, direction string, region_id int").csv(path)
    return back.select(F.col("region_id").cast("int"), F.col("day").cast("int"),
                       *[F.col(c).cast("double").alias(c) for c in ("lat", "lon", "speed", "direction")])


# ------------------------------------------------------------------ ARFF ---

def enriched_arff_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched rows as one ARFF relation with a header built from
    the schema; returns the written lines (section, seq, line)."""
    lines = stored(files.arff_lines(_enriched_once(spark, data_dir), "wind", ENRICHED_COLUMNS), "arff_lines")
    files.write_arff(lines, job_path(spark, data_dir, "enriched_arff"))
    return lines


def _arff_value(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '?')"


ENRICHED_ARFF_EXPORT_SQL = (
    "SELECT 'header' AS section, CAST(seq AS INTEGER) AS seq, line FROM (VALUES "
    + ", ".join(f"({i + 1}, '{line}')" for i, line in enumerate(
        ["@RELATION wind"] + [f"@ATTRIBUTE {c} NUMERIC" for c in ENRICHED_COLUMNS] + ["@DATA"]))
    + ") AS h(seq, line) UNION ALL "
    "SELECT 'data', CAST(NULL AS INTEGER), concat_ws(',', " + ", ".join(_arff_value(c) for c in ENRICHED_COLUMNS)
    + f") FROM ({W.DAILY_ENRICH_SQL})")


REGION_ATTRIBUTES = [("satellite", "NUMERIC"), ("date", 'DATE "yyyy-MM-dd"'), ("day", "NUMERIC"),
                     ("lat", "NUMERIC"), ("lon", "NUMERIC"), ("direction", "NUMERIC"),
                     ("max_speed", "NUMERIC"), ("avg_speed", "NUMERIC")]


def region_arff_lines(summary: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines of one ARFF file per region (region_id, line_no, line): the
    header for every usable region, then its summaries in day order."""
    head_template = [f"@ATTRIBUTE {n} {t}" for n, t in REGION_ATTRIBUTES] + ["@DATA"]
    head = regions.select("region_id", F.posexplode(F.array(
        F.concat(F.lit("@RELATION region_"), F.col("region_id").cast("string")),
        *[F.lit(x) for x in head_template])).alias("pos", "line"))
    head = head.select("region_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    n_head = 1 + len(head_template)

    summary = with_shortest_texts(summary, {f"_{c}": F.col(c) for c in ("lat", "lon", "direction",
                                                                         "max_speed")})

    def t(c):
        return F.coalesce(F.col(f"_{c}"), F.lit("?"))

    data_line = F.concat_ws(",",
                            F.coalesce(F.col("satellite").cast("string"), F.lit("?")),
                            F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("?")),
                            F.col("day").cast("string"), t("lat"), t("lon"), t("direction"),
                            t("max_speed"), F.coalesce(round_half_up_text("avg_speed", 2), F.lit("?")))
    from pyspark.sql import Window
    # one row per region and day: a region's series is bounded by the calendar
    w = Window.partitionBy("region_id").orderBy("day")
    data = summary.select("region_id", (F.row_number().over(w) + n_head).cast("int").alias("line_no"),
                          data_line.alias("line"))
    return head.unionByName(data)


def _region_arff_sql(conf: str) -> str:
    head = ["@ATTRIBUTE " + n + " " + t.replace("'", "''") for n, t in REGION_ATTRIBUTES] + ["@DATA"]
    head_rows = ", ".join(f"({i + 2}, '{h}')" for i, h in enumerate(head))

    def v(c):
        return f"coalesce(CAST({c} AS VARCHAR), '?')"

    return f"""WITH {S.REGIONS},
r AS (SELECT region_id FROM regions WHERE conf_name = '{conf}' AND status = 'ok'),
s AS ({W._summary_sql(conf)})
SELECT region_id, 1 AS line_no, concat('@RELATION region_', CAST(region_id AS VARCHAR)) AS line FROM r
UNION ALL
SELECT region_id, CAST(h.line_no AS INTEGER), h.line FROM r, (VALUES {head_rows}) AS h(line_no, line)
UNION ALL
SELECT region_id, CAST({len(head) + 1} + row_number() OVER (PARTITION BY region_id ORDER BY day) AS INTEGER),
       concat_ws(',', {v('satellite')}, coalesce(strftime(date, '%Y-%m-%d'), '?'), CAST(day AS VARCHAR),
                 {v('lat')}, {v('lon')}, {v('direction')}, {v('max_speed')},
                 coalesce({_half_up_2('avg_speed')}, '?'))
FROM s"""


REGION_ARFF_EXPORT_SQL = _region_arff_sql("random40")


def region_arff_export(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Write one ARFF file per region of its daily summaries in day order;
    an empty region gets a header-only file."""
    conf_df = read_table(spark, data_dir, "region_conf")
    regs = regions_src.usable_regions(conf_df, conf)
    summary = W.region_daily_summary(spark, data_dir, conf)
    lines = stored(region_arff_lines(summary, regs), "arff_lines")
    files.write_arff_per_shard(lines, job_path(spark, data_dir, "region_arff", f"conf={conf}"),
                               "region_id", ["line_no"])
    return lines


# --------------------------------------------------------- typed stores ---

def wind_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid wind lines partitioned by day and invalid lines with a
    reason in a quarantine table; a rerun adds nothing. Returns the store."""
    raw = read_table(spark, data_dir, "wind_lines")
    store = job_path(spark, data_dir, "wind_store")
    checked = stored(lines_src.with_reason(spread(raw)), "checked_lines")
    append_new(lines_src.valid_from_reasons(checked), store, ["file_name", "line_no"], "day")
    append_new(lines_src.bad_from_reasons(checked), job_path(spark, data_dir, "wind_quarantine"),
               ["file_name", "line_no"])
    return spark.read.parquet(store).select(
        "file_name", "line_no", "received_at", "satellite", F.col("day").cast("int"), "date",
        "lat", "lon", "speed", "direction")


def wind_box_store(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Store all valid wind lines so that small boxes can be fetched without
    reading the rest, fetch every box of a configuration, and report how many
    observations were found, how many the opened files hold, and how many the
    whole store does."""
    store = job_path(spark, data_dir, "wind_box_store")
    write_box_store(materialize(lines_src.valid_lines(read_table(spark, data_dir, "wind_lines"))), store)
    regions = regions_src.collect_boxes(read_table(spark, data_dir, "region_conf"), conf)
    inside = read_boxes(spark, store, regions).groupBy("region_id").agg(
        F.count("*").alias("n_inside"), F.max("speed").alias("max_speed"))
    touched = touched_files(spark, store, regions).groupBy("region_id").agg(F.sum("n").alias("n_touched"))
    total = spark.read.parquet(f"{store}/extents").agg(F.sum("n")).first()[0] or 0
    every = spark.createDataFrame([(r["region_id"],) for r in regions], "region_id int")
    return every.join(inside, "region_id", "left").join(touched, "region_id", "left").select(
        "region_id", F.coalesce("n_inside", F.lit(0)).cast("long").alias("n_inside"), "max_speed",
        F.coalesce("n_touched", F.lit(0)).cast("long").alias("n_touched"), F.lit(total).cast("long").alias("n_stored"))


def wind_docs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid documents with their date partitioned by day, invalid
    ones in a quarantine table; a rerun adds nothing. Returns the store."""
    raw = docs_src.conform(read_table(spark, data_dir, "wind_docs"))
    store = job_path(spark, data_dir, "docs_store")
    append_new(docs_src.valid_docs(raw), store, ["doc_id"], "day")
    append_new(docs_src.invalid_docs(raw), job_path(spark, data_dir, "docs_quarantine"), ["doc_id"])
    return spark.read.parquet(store).select(
        "doc_id", "satellite", F.col("day").cast("int"), "date", "lat", "lon", "speed", "direction")


WIND_DOCS_INGEST_SQL = f"""WITH {S.TYPED_DOCS}
SELECT doc_id, satellite, day, {S.ordinal_date('day')} AS date, lat, lon, speed, direction FROM docs
WHERE day IS NOT NULL AND day % 1000 BETWEEN 1 AND 366 AND satellite IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN 0 AND 360 AND speed >= 0 AND direction BETWEEN 0 AND 360"""


def vitals_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid readings and quarantine invalid ones with a reason; a
    rerun adds nothing. Returns the stored readings."""
    raw = read_table(spark, data_dir, "vital_rows")
    store = job_path(spark, data_dir, "vitals_store")
    append_new(vitals_src.valid_readings(raw), store, ["file_name", "line_no"])
    append_new(vitals_src.bad_readings(raw), job_path(spark, data_dir, "vitals_quarantine"),
               ["file_name", "line_no"])
    return spark.read.parquet(store).select(*vitals_src.TYPED_COLUMNS)


# ------------------------------------------------------------ ARFF input ---

def arff_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARFF files as typed values, one row per data value."""
    return arff_src.parse_values(read_table(spark, data_dir, "arff_lines"))


def _attributes_sql(columns: list[str], max_nominal: int = 1000) -> str:
    unpivot = " UNION ALL ".join(
        f"SELECT {i + 1} AS attr_no, '{c}' AS name, CAST({c} AS VARCHAR) AS value FROM r"
        for i, c in enumerate(columns))
    return f"""WITH r AS (SELECT DISTINCT * FROM vital_rows),
p AS ({unpivot}),
v AS (SELECT DISTINCT attr_no, name, value FROM p WHERE value IS NOT NULL AND value <> ''),
st AS (SELECT attr_no, name, count(*) AS n_values,
              bool_and(regexp_matches(trim(value), '{S.DECIMAL_RE}')) AS all_numeric,
              list(value ORDER BY value COLLATE "binary") AS vals
       FROM v GROUP BY attr_no, name),
names AS (SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(columns))}) AS t(attr_no, name))
SELECT CAST(names.attr_no AS INTEGER) AS attr_no, names.name,
       CASE WHEN coalesce(all_numeric, true) THEN 'numeric'
            WHEN n_values <= {max_nominal} THEN 'nominal' ELSE 'string' END AS arff_type,
       CAST(coalesce(n_values, 0) AS BIGINT) AS n_values,
       CASE WHEN NOT coalesce(all_numeric, true) AND n_values <= {max_nominal} THEN vals END AS domain
FROM names LEFT JOIN st USING (attr_no)"""


VITALS_ARFF_ATTRIBUTES_SQL = _attributes_sql(list(vitals_src.LINE_FIELDS))


def vitals_arff_attributes(spark: SparkSession, data_dir: str, max_nominal: int = 1000) -> DataFrame:
    """Attribute list inferred from the raw vitals columns; also writes the
    readings as an ARFF file with this header. Nominal and text values are
    written as delivered, so that each is in its attribute's domain."""
    readings = vitals_src.distinct_readings(read_table(spark, data_dir, "vital_rows"))
    attrs = materialize(arff_src.infer_attributes(readings, list(vitals_src.LINE_FIELDS), max_nominal))
    header, cols = [], []
    # one row per column: 19 rows, domains of at most max_nominal values
    for r in sorted(attrs.collect(), key=lambda r: r.attr_no):
        kind = {"numeric": "NUMERIC", "string": "STRING"}.get(r.arff_type)
        header.append((r.name, kind or "{" + ",".join(_arff_quote(v) for v in r.domain) + "}"))
        cols.append((parse_decimal(r.name) if r.arff_type == "numeric" else F.nullif(F.col(r.name), F.lit("")))
                    .alias(r.name))
    lines = files.arff_lines(readings.select(*cols), "'vitals export'", list(vitals_src.LINE_FIELDS), header)
    files.write_arff(lines, job_path(spark, data_dir, "vitals_arff"))
    return attrs


def _arff_quote(v: str) -> str:
    if v in ("", "?") or any(ch in v for ch in " ,'{}%\"\t\\"):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return v
