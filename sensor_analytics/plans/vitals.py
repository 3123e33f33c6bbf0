"""Patient vital-sign jobs over the stored tables.

Each public function takes ``(spark, data_dir, ...)`` and returns a lazy
DataFrame. Upper-case constants are reference SQL for the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import features as feats
from ..sources import vitals as V
from ..sources.tables import read_table
from . import sql as S


def _raw(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "vital_rows")


def vitals_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with typed measures and parsed ECG, null where unparsable."""
    return V.typed_readings(_raw(spark, data_dir))


_ECG_SQL = (f"(CASE WHEN regexp_replace(ecg, '(, )+$', '') <> '' AND list_bool_and(list_transform("
            f"string_split(regexp_replace(ecg, '(, )+$', ''), ', '), lambda t: regexp_matches(trim(t), '{S.DECIMAL_RE}'))) "
            f"THEN list_transform(string_split(regexp_replace(ecg, '(, )+$', ''), ', '), "
            f"lambda t: CAST(trim(t) AS DOUBLE)) END)")

_MEASURE_LIST = ", ".join(f"{S.decimal(m)} AS {m}" for m in V.MEASURES)

TYPED_VITALS = f"""
vt AS (
  SELECT file_name, line_no, patient_id, institution, registered_at, {_ECG_SQL} AS ecg,
         {_MEASURE_LIST}, result_deleted, result_uploaded, uploaded_at, deleted_at
  FROM (SELECT DISTINCT * FROM vital_rows))"""

_ALL_MEASURES_OK = " AND ".join(f"{m} IS NOT NULL" for m in V.MEASURES)

VITALS_TYPED_SQL = f"WITH {TYPED_VITALS} SELECT * FROM vt"


def vitals_ingest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings (all measures and the ECG parse), once per line."""
    return V.valid_readings(_raw(spark, data_dir))


VITALS_INGEST_SQL = f"WITH {TYPED_VITALS} SELECT * FROM vt WHERE {_ALL_MEASURES_OK} AND ecg IS NOT NULL"


def vitals_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid readings with a reason and the columns that failed."""
    return V.bad_readings(_raw(spark, data_dir))


_BAD_LIST = ", ".join(f"CASE WHEN {m} IS NULL THEN '{m}' END" for m in V.MEASURES)
VITALS_BAD_ROWS_SQL = f"""WITH {TYPED_VITALS}
SELECT file_name, line_no,
       CASE WHEN NOT ({_ALL_MEASURES_OK}) THEN 'bad_measure' ELSE 'bad_ecg' END AS reason,
       list_filter([{_BAD_LIST}, CASE WHEN ecg IS NULL THEN 'ecg' END], lambda x: x IS NOT NULL) AS bad_columns
FROM vt WHERE NOT ({_ALL_MEASURES_OK}) OR ecg IS NULL"""


def ecg_signal_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's ECG samples and their count."""
    return V.signal_samples(_raw(spark, data_dir))


ECG_SIGNAL_PARSE_SQL = f"""SELECT file_name, line_no, CAST(len(s) AS INTEGER) AS n_samples, s AS samples
FROM (SELECT DISTINCT file_name, line_no, {_ECG_SQL} AS s FROM vital_rows)"""


def distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patient codes with readings and first and last registration."""
    return V.patients(_raw(spark, data_dir))


DISTINCT_PATIENTS_SQL = """SELECT patient_id, count(*) AS n_readings,
       min(registered_at COLLATE "binary") AS first_registered,
       max(registered_at COLLATE "binary") AS last_registered
FROM (SELECT DISTINCT file_name, line_no, patient_id, registered_at FROM vital_rows)
WHERE patient_id IS NOT NULL GROUP BY patient_id"""


def vitals_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven measures of each valid reading as one array."""
    r = vitals_ingest_rows(spark, data_dir)
    return r.select("file_name", "line_no", F.array(*V.MEASURES).alias("features"))


VITALS_FEATURE_VECTORS_SQL = f"""WITH {TYPED_VITALS}
SELECT file_name, line_no, [{', '.join(V.MEASURES)}] AS features
FROM vt WHERE {_ALL_MEASURES_OK} AND ecg IS NOT NULL"""


def vitals_line_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fields read by position from each raw line, as an array."""
    return V.line_vectors(_raw(spark, data_dir))


VITALS_LINE_VECTORS_SQL = f"""WITH {TYPED_VITALS}
SELECT file_name, line_no, [{', '.join(V.MEASURES)}] AS "values" FROM vt WHERE {_ALL_MEASURES_OK}"""


def temperature_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature labels indexed by descending frequency."""
    return feats.label_index(vitals_ingest_rows(spark, data_dir), "temperature")


def feature_category_index(spark: SparkSession, data_dir: str, max_categories: int = 20) -> DataFrame:
    """Category indexes of the measures with few distinct values."""
    return feats.category_index(vitals_ingest_rows(spark, data_dir), list(V.MEASURES), max_categories)


_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{m}' AS feature, {m} AS value FROM valid" for m in V.MEASURES)
FEATURE_CATEGORY_INDEX_SQL = f"""WITH {TYPED_VITALS},
valid AS (SELECT * FROM vt WHERE {_ALL_MEASURES_OK} AND ecg IS NOT NULL),
p AS (SELECT DISTINCT feature, value FROM ({_UNPIVOT})),
k AS (SELECT feature FROM p GROUP BY feature HAVING count(*) <= 20)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY CASE WHEN value = 0 THEN 0 ELSE 1 END, value) - 1
            AS INTEGER) AS cat
FROM p JOIN k USING (feature)"""


def patient_institution_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes and one-hot arrays of patient and institution."""
    r = vitals_ingest_rows(spark, data_dir).select("file_name", "line_no", "patient_id", "institution")
    r = feats.one_hot(r, "patient_id", "patient_idx", "patient_vec")
    r = feats.one_hot(r, "institution", "institution_idx", "institution_vec")
    return r.select("file_name", "line_no", "patient_idx", "institution_idx", "patient_vec",
                    "institution_vec")


def _onehot_sql(col: str) -> str:
    return f"""
{col}_ix AS (SELECT {col}, CAST(row_number() OVER (ORDER BY count(*) DESC, {col} COLLATE "binary") - 1 AS INTEGER) AS ix
             FROM valid GROUP BY {col}),
{col}_m AS (SELECT count(*) AS m FROM {col}_ix)"""


PATIENT_INSTITUTION_ONEHOT_SQL = f"""WITH {TYPED_VITALS},
valid AS (SELECT * FROM vt WHERE {_ALL_MEASURES_OK} AND ecg IS NOT NULL),
{_onehot_sql('patient_id')}, {_onehot_sql('institution')}
SELECT file_name, line_no, p.ix AS patient_idx, i.ix AS institution_idx,
       list_transform(range((SELECT m FROM patient_id_m) - 1), lambda j: CASE WHEN j = p.ix THEN 1.0 ELSE 0.0 END) AS patient_vec,
       list_transform(range((SELECT m FROM institution_m) - 1), lambda j: CASE WHEN j = i.ix THEN 1.0 ELSE 0.0 END) AS institution_vec
FROM valid v JOIN patient_id_ix p USING (patient_id) JOIN institution_ix i USING (institution)"""

TEMPERATURE_LABEL_INDEX_SQL = f"""WITH {TYPED_VITALS},
valid AS (SELECT * FROM vt WHERE {_ALL_MEASURES_OK} AND ecg IS NOT NULL)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label COLLATE "binary") - 1 AS INTEGER) AS idx
FROM (SELECT CAST(temperature AS VARCHAR) AS label, count(*) AS n FROM valid GROUP BY temperature)"""


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42,
                     weights=(0.7, 0.3)) -> DataFrame:
    """A repeatable 70/30 split of the valid readings by a key hash."""
    r = vitals_ingest_rows(spark, data_dir)
    return r.select("file_name", "line_no", feats.split_side(["file_name", "line_no"], seed, weights).alias("side"))
