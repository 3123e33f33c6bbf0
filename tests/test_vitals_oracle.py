"""Vitals jobs agree with their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from oracle import compare
from sensor_analytics.plans import vitals as V

CASES = [
    (V.vitals_typed, V.VITALS_TYPED_SQL),
    (V.vitals_ingest_rows, V.VITALS_INGEST_SQL),
    (V.vitals_bad_rows, V.VITALS_BAD_ROWS_SQL),
    (V.ecg_signal_parse, V.ECG_SIGNAL_PARSE_SQL),
    (V.distinct_patients, V.DISTINCT_PATIENTS_SQL),
    (V.vitals_feature_vectors, V.VITALS_FEATURE_VECTORS_SQL),
    (V.vitals_line_vectors, V.VITALS_LINE_VECTORS_SQL),
    (V.temperature_label_index, V.TEMPERATURE_LABEL_INDEX_SQL),
    (V.feature_category_index, V.FEATURE_CATEGORY_INDEX_SQL),
    (V.patient_institution_onehot, V.PATIENT_INSTITUTION_ONEHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, job, sql):
    problems = compare(job(spark, data_dir), con, sql)
    assert not problems, problems


def test_split_is_repeatable_and_near_thirty_percent(spark, data_dir):
    a = V.train_test_split(spark, data_dir)
    b = V.train_test_split(spark, data_dir).repartition(7)
    ra = {(r.file_name, r.line_no): r.side for r in a.collect()}
    rb = {(r.file_name, r.line_no): r.side for r in b.collect()}
    assert ra == rb
    share = sum(1 for s in ra.values() if s == "test") / len(ra)
    assert 0.2 < share < 0.4
