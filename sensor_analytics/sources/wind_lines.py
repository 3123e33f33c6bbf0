"""Satellite wind CSV lines: typing, validation and the typed observation store.

Raw lines arrive as text fields in file position order
(satellite, day, lat, lon, speed, direction). Typing is a projection of
built-in expressions; validation adds one reason column, so the valid store
and the quarantine are two filters over the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.days import ordinal_to_date, valid_day_of_year
from ..functions.numbers import DECIMAL_PATTERN, compute_once, strip_where_needed
from .numbered import numbered_lines

# Raw text columns of a wind line, in file order, with their typed names.
RAW_FIELDS = (("satelite", "satellite"), ("fecha", "day"), ("lat", "lat"),
              ("lon", "lon"), ("vel_viento", "speed"), ("dir_viento", "direction"))
WHOLE_FIELDS = ("satellite", "day")
OBSERVATION_FIELDS = ("satellite", "day", "lat", "lon", "speed", "direction")
KEY = ("file_name", "line_no")
# Lines that stay together when a file is spread over tasks.
RUN_LINES = 10_000
# Lines that one task groups.
TASK_LINES = 1_000_000
HEADER_LINE = "Satelite,Fecha,lat,long,velViento,dirViento"


def _parse_fields(raw: DataFrame, keep: list[str], *more: Column) -> DataFrame:
    """``keep``, the six typed fields and ``more``, which sees the raw fields
    without white space around them. Trimming, reading and checking are steps of
    their own: each is done once per row, in code that stays small."""
    names = [name for name, _ in RAW_FIELDS]
    trimmed = compute_once(raw, keep, [strip_where_needed(name).alias(f"_{name}") for name in names])
    texts = [f"_{name}" for name in names]
    read = compute_once(trimmed, [*keep, *texts], [F.col(t).try_cast("double").alias(f"{t}_value") for t in texts])
    fields = []
    for text, (_, name) in zip(texts, RAW_FIELDS):
        value = F.col(f"{text}_value")
        known = F.col(text).rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf")))
        if name in WHOLE_FIELDS:
            known, value = known & (value.try_cast("int").cast("double") == value), value.try_cast("int")
        fields.append(F.when(known, value).alias(name))
    return compute_once(read, keep, [*fields, *more])


def typed_lines(raw: DataFrame) -> DataFrame:
    """One row per input row (repeats and header lines kept) with the six
    fields typed; text that does not parse becomes null."""
    return _parse_fields(raw, ["file_name", "line_no", "received_at"])


def _split_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines of text (``value``) with their six typed fields; all are null in a
    line without exactly six. Header lines are left out."""
    fields = F.split("value", ",", -1)
    fields = F.when(F.size(fields) == len(RAW_FIELDS), fields)
    raw = compute_once(lines.where(F.col("value") != HEADER_LINE), keep, [fields.alias("fields")]).select(
        *keep, *[F.get("fields", F.lit(i)).alias(name) for i, (name, _) in enumerate(RAW_FIELDS)])
    return _parse_fields(raw, keep)


def _all_known() -> Column:
    return F.forall(F.array(*[F.col(c).isNotNull() for c in OBSERVATION_FIELDS]), lambda known: known)


def load_numbered_wind_file(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Observations of a wind CSV file of any size with their line numbers, so
    that every value can be traced to its place in the file.

    Lines are typed once and written to the table ``store``, which replaces what
    is there. Fields that do not parse are null; lines with such a field are
    the table's partition ``bad=true``, a quarantine that also holds their text.
    Header lines count in the numbering but give no row.
    """
    typed = _split_lines(numbered_lines(spark, path).withColumnRenamed("line", "value"), ["line_no", "value"])
    bad = ~_all_known()
    (typed.select("line_no", *OBSERVATION_FIELDS, F.when(bad, F.col("value")).alias("text"), bad.alias("bad"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bad").parquet(store))
    return spark.read.schema(
        "line_no long, satellite int, day int, lat double, lon double, speed double, direction double, text string, "
        "bad boolean").parquet(store).select("line_no", *OBSERVATION_FIELDS)


def load_wind_folder(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Observations from a folder of wind CSV files of any size; Spark splits
    large files over tasks. Header lines are skipped.

    A field that is empty or does not parse is bad; so are all fields of a line
    without exactly six. ``on_error`` says what becomes of them: 'drop' leaves
    the line out, 'null' keeps it with nulls, and 'fail' stops the job with the
    line in the error message, before any write is committed.
    """
    if on_error not in ("drop", "null", "fail"):
        raise ValueError(f"on_error must be 'drop', 'null' or 'fail', not {on_error!r}")
    typed, whole = _split_lines(spark.read.text(path), ["value"]), _all_known()
    if on_error == "drop":
        typed = typed.where(whole)
    elif on_error == "fail":
        message = F.concat(F.lit("bad wind line: "), F.col("value"))
        typed = typed.where(F.when(whole, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return typed.select(*OBSERVATION_FIELDS)


def observations(raw: DataFrame) -> DataFrame:
    """Only the six typed observation fields, repeats included."""
    return typed_lines(raw).select(*OBSERVATION_FIELDS)


def with_reason(raw: DataFrame) -> DataFrame:
    """Typed lines plus ``reason``: null for a valid line, else the first
    failing check: 'missing', 'not_number' or 'out_of_range'."""
    missing = None
    for raw_name, _ in RAW_FIELDS:
        c = F.col(f"_{raw_name}").isNull() | (F.col(f"_{raw_name}") == "")
        missing = c if missing is None else (missing | c)
    df = _parse_fields(raw, ["file_name", "line_no", "received_at"], missing.alias("_missing"))
    not_number = None
    for name in OBSERVATION_FIELDS:
        c = F.col(name).isNull()
        not_number = c if not_number is None else (not_number | c)
    out_of_range = (~valid_day_of_year(F.col("day"))
                    | ~F.col("lat").between(-90, 90)
                    | ~F.col("lon").between(0, 360)
                    | (F.col("speed") < 0)
                    | ~F.col("direction").between(0, 360))
    reason = (F.when(F.col("_missing"), F.lit("missing"))
              .when(not_number, F.lit("not_number"))
              .when(out_of_range, F.lit("out_of_range")))
    return df.withColumn("reason", reason).drop("_missing")


def line_tasks(spark: SparkSession, total: int) -> int:
    """Tasks for ``total`` lines, so that none holds many more than
    ``TASK_LINES``, however well the lines compress."""
    return max(spark.sparkContext.defaultParallelism, -(-total // TASK_LINES))


def _with_runs(lines: DataFrame, total: int) -> DataFrame:
    """Lines with the ``_run`` of their file that they belong to, all copies of a
    run in one partition. To group lines after this needs no other shuffle."""
    return lines.withColumn("_run", F.floor(F.col("line_no") / RUN_LINES)).repartition(
        line_tasks(lines.sparkSession, total), "file_name", "_run")


def distinct_lines(lines: DataFrame, total: int) -> DataFrame:
    """Each (file_name, line_no) of ``total`` lines once, in tasks of bounded
    size. Copies of a line are identical."""
    return _with_runs(lines, total).dropDuplicates(["file_name", "_run", "line_no"]).drop("_run")


def valid_with_copies(checked: DataFrame) -> DataFrame:
    """Valid lines of a :func:`with_reason` frame with the calendar date, as
    often as they were delivered. A negative zero becomes zero."""
    measures = [F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)).alias(c) for c in ("lat", "lon", "speed", "direction")]
    return checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "received_at", "satellite", "day", ordinal_to_date("day").alias("date"), *measures)


def valid_from_reasons(checked: DataFrame, total: int | None = None) -> DataFrame:
    """Valid lines of a :func:`with_reason` frame, each (file_name, line_no)
    once, with the calendar date. Copies of a line are identical. The number of
    lines is counted unless ``total`` gives it."""
    return valid_with_copies(distinct_lines(checked.where(F.col("reason").isNull()), checked.count() if total is None else total))


def bad_from_reasons(checked: DataFrame) -> DataFrame:
    """Invalid lines of a :func:`with_reason` frame, once each, with reason."""
    return (checked.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason").distinct())


def valid_lines(raw: DataFrame) -> DataFrame:
    """Valid lines, each (file_name, line_no) once, with the calendar date."""
    return valid_from_reasons(with_reason(raw), raw.count())


def bad_lines(raw: DataFrame) -> DataFrame:
    """Invalid lines, each (file_name, line_no) once, with their reason."""
    return bad_from_reasons(with_reason(raw))


def complete_lines(raw: DataFrame) -> DataFrame:
    """Typed lines whose six fields all parse (no range check), repeats kept."""
    t = typed_lines(raw)
    cond = None
    for name in OBSERVATION_FIELDS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else (cond & c)
    return t.where(cond)


def file_counts(raw: DataFrame) -> DataFrame:
    """Per delivered file: arrival time, table rows, distinct lines, valid
    and invalid lines, and whether the file was delivered twice."""
    lines = (_with_runs(with_reason(raw), raw.count())
             .groupBy("file_name", "_run", "line_no")
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.max("received_at").alias("received_at"),
                  F.max(F.col("reason").isNull().cast("int")).alias("valid")))
    return (lines.groupBy("file_name")
            .agg(F.max("received_at").alias("received_at"),
                 F.sum("copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum("valid").cast("bigint").alias("n_valid"))
            .withColumn("n_invalid", F.col("n_lines") - F.col("n_valid"))
            .withColumn("delivered_twice", F.col("n_rows") > F.col("n_lines"))
            .select("file_name", "received_at", "n_rows", "n_lines", "n_valid",
                    "n_invalid", "delivered_twice"))
