"""Patient vital-sign CSV exports: typing, validation and the reading store.

A reading is one line of an export file, identified by (file_name, line_no).
Exports delivered twice repeat whole rows, so readings are deduplicated
with a hash aggregate over the raw row before typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import compute_once, parse_decimal
from ..functions.signal import parse_signal

# The eleven numeric measures, in file order.
MEASURES = ("temperature", "spo2_min", "spo2_max", "bpm_min", "bpm_max", "bpm_avg",
            "systolic", "diastolic", "eda_min", "eda_max", "eda_avg")
# Text columns passed through unchanged.
TEXT_COLUMNS = ("patient_id", "institution", "registered_at")
FLAG_COLUMNS = ("result_deleted", "result_uploaded", "uploaded_at", "deleted_at")
# The 19 fields of an export line, in file order.
LINE_FIELDS = (*TEXT_COLUMNS, "ecg", *MEASURES, *FLAG_COLUMNS)
TYPED_COLUMNS = ("file_name", "line_no", *TEXT_COLUMNS, "ecg", *MEASURES, *FLAG_COLUMNS)
KEY = ("file_name", "line_no")


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One raw row per (file_name, line_no); copies are identical rows."""
    return raw.select(*KEY, *LINE_FIELDS).distinct()


def typed_readings(raw: DataFrame) -> DataFrame:
    """Readings with the eleven measures as doubles and the ECG as an
    array; text that does not parse becomes null."""
    r = distinct_readings(raw)
    parsed = compute_once(r, [*KEY, *TEXT_COLUMNS, *FLAG_COLUMNS],
                          [parse_signal("ecg").alias("ecg"), *[parse_decimal(m).alias(m) for m in MEASURES]])
    return parsed.select(*TYPED_COLUMNS)


def typed_measures(raw: DataFrame) -> DataFrame:
    """:func:`typed_readings` without the ECG, which is long and costly to parse."""
    others = [*KEY, *TEXT_COLUMNS, *FLAG_COLUMNS]
    return compute_once(raw.select(*others, *MEASURES).distinct(), others, [parse_decimal(m).alias(m) for m in MEASURES])


def _bad_columns():
    names = [F.when(F.col(m).isNull(), F.lit(m)) for m in MEASURES]
    names.append(F.when(F.col("ecg").isNull(), F.lit("ecg")))
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def with_reason(typed: DataFrame) -> DataFrame:
    """Typed readings plus ``reason`` ('bad_measure', 'bad_ecg' or null)
    and ``bad_columns``."""
    any_measure_null = F.exists(F.array(*[F.col(m).isNull() for m in MEASURES]), lambda x: x)
    reason = (F.when(any_measure_null, F.lit("bad_measure"))
              .when(F.col("ecg").isNull(), F.lit("bad_ecg")))
    return typed.withColumn("reason", reason).withColumn("bad_columns", _bad_columns())


def valid_readings(raw: DataFrame) -> DataFrame:
    """Readings whose eleven measures and ECG all parse."""
    return with_reason(typed_readings(raw)).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def bad_readings(raw: DataFrame) -> DataFrame:
    """Readings that fail validation, with reason and failing columns."""
    return (with_reason(typed_readings(raw)).where(F.col("reason").isNotNull())
            .select(*KEY, "reason", "bad_columns"))


def signal_samples(raw: DataFrame) -> DataFrame:
    """Per reading: the parsed ECG samples and their count."""
    r = raw.select(*KEY, "ecg").distinct()
    s = parse_signal("ecg")
    return r.select(*KEY, F.size(s).cast("int").alias("n_samples"), s.alias("samples")).select(
        *KEY, F.when(F.col("samples").isNotNull(), F.col("n_samples")).alias("n_samples"), "samples")


def patients(raw: DataFrame) -> DataFrame:
    """Distinct patient codes (exact text) with their readings and the
    first and last registration text."""
    r = raw.select(*KEY, "patient_id", "registered_at").distinct()
    return (r.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.min("registered_at").alias("first_registered"),
                 F.max("registered_at").alias("last_registered")))


def line_vectors(raw: DataFrame) -> DataFrame:
    """Measure fields read by position from each line (fields 4 to 14 of
    19), as an array; lines with an unparsable measure are left out."""
    r = distinct_readings(raw)
    fields = F.array(*[F.col(c) for c in LINE_FIELDS])
    values = F.transform(F.slice(fields, 5, len(MEASURES)), lambda x: parse_decimal(x))
    return (r.select(*KEY, values.alias("values"))
            .where(F.forall("values", lambda v: v.isNotNull())))
