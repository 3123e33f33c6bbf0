"""Reading delivered raw files into the stored-table layouts.

Sensor files arrive as CSV text (wind passes, vitals exports), region
configuration files and ARFF files. Each reader turns a folder of such files
into the row layout the jobs read: one row per physical line with its file
name and 1-based line number (0-based line index for configurations), and,
for wind passes, the file's arrival time.

Files may have any size: large ones are read in blocks by many tasks, and line
numbers are exact all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .numbered import numbered_lines
from .vitals import LINE_FIELDS as VITALS_FIELDS

WIND_FIELDS = ("satelite", "fecha", "lat", "lon", "vel_viento", "dir_viento")


def file_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """The numbered lines of every file under ``path``, in the stored tables'
    types."""
    return numbered_lines(spark, path, pattern).withColumn("line_no", F.col("line_no").cast("int"))


def read_wind_csv(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Wind pass files as ``wind_lines`` rows. Fields are bound by position;
    a header line stays a row (it fails typing later), a short line gets null
    trailing fields, and a line glued to the next keeps the rest in the last
    field."""
    lines = file_lines(spark, path, pattern)
    parts = F.split("line", ",", len(WIND_FIELDS))
    return lines.select("file_name", "line_no", "received_at",
                        *[F.try_element_at(parts, F.lit(i + 1)).alias(name)
                          for i, name in enumerate(WIND_FIELDS)])


def read_vitals_csv(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Vitals export files as ``vital_rows`` rows: the header line (line 1)
    is consumed and the 19 fields are bound by position, honouring double
    quotes (the ECG field holds comma-separated samples)."""
    lines = file_lines(spark, path, pattern).where((F.col("line_no") > 1) & (F.col("line") != ""))
    schema = ", ".join(f"f{i} STRING" for i in range(len(VITALS_FIELDS)))
    rec = F.from_csv(F.col("line"), schema, {"quote": '"', "mode": "PERMISSIVE"})
    return lines.select("file_name", "line_no",
                        *[rec.getField(f"f{i}").alias(name) for i, name in enumerate(VITALS_FIELDS)])


def read_region_conf(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Region configuration files as ``region_conf`` rows: conf_name (the
    file name without folder and extension), line_idx (0-based) and line."""
    lines = file_lines(spark, path, pattern)
    name = F.regexp_extract("file_name", r"([^/]+?)(\.[^./]*)?$", 1)
    return lines.select(name.alias("conf_name"), (F.col("line_no") - 1).cast("int").alias("line_idx"), "line")


def read_arff_files(spark: SparkSession, path: str, pattern: str = "*.arff") -> DataFrame:
    """ARFF files as ``arff_lines`` rows (file_name, line_no, line)."""
    return file_lines(spark, path, pattern).select("file_name", "line_no", "line")
