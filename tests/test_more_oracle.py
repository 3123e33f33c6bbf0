"""Export, extract and forecast jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from oracle import compare
from sensor_analytics.plans import analysis as A
from sensor_analytics.plans import exports as X
from sensor_analytics.plans import questions as Q
from sensor_analytics.plans import wind as W

CASES = [
    (W.wind_feature_vectors, W.WIND_FEATURE_VECTORS_SQL),
    (W.duplicate_documents, W.DUPLICATE_DOCUMENTS_SQL),
    (W.satellite_day_coverage, W.SATELLITE_DAY_COVERAGE_SQL),
    (W.region_wind_rose, W.REGION_WIND_ROSE_SQL),
    (X.enriched_text_export, X.ENRICHED_TEXT_EXPORT_SQL),
    (X.wind_docs_ingest, X.WIND_DOCS_INGEST_SQL),
    (X.enriched_arff_export, X.ENRICHED_ARFF_EXPORT_SQL),
    (X.summary_text_lines, X.SUMMARY_TEXT_LINES_SQL),
    (X.vitals_arff_attributes, X.VITALS_ARFF_ATTRIBUTES_SQL),
    (X.region_arff_export, X.REGION_ARFF_EXPORT_SQL),
    (X.summary_csv_export, X.SUMMARY_CSV_EXPORT_SQL),
    (X.region_extract, X.REGION_EXTRACT_SQL),
    (A.region_lag_features, A.REGION_LAG_FEATURES_SQL),
    (Q.observations_by_sql, Q.GALES_PER_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, job, sql):
    problems = compare(job(spark, data_dir), con, sql)
    assert not problems, problems


def test_forecasts_match_reference_sql_within_rounding(spark, data_dir, con):
    """Forecasts are rounded to 4 decimals; moments summed in a different
    order may land on the other side of a rounding boundary."""
    from oracle import rows_of_spark, rows_of_sql
    for job in (A.forecast_by_region, A.forecast_report_sink):
        got = {r[0]: r for r in rows_of_spark(job(spark, data_dir))}
        want = {r[0]: r for r in rows_of_sql(con, A.FORECAST_BY_REGION_SQL)}
        assert got.keys() == want.keys()
        for k, g in got.items():
            w = want[k]
            assert g[:3] == w[:3]
            assert (g[3] is None) == (w[3] is None)
            if g[3] is not None:
                assert abs(g[3] - w[3]) <= 1.01e-4


WORKFLOWS = [
    (A.regional_forecast, A.REGIONAL_FORECAST_SQL),
    (A.regional_peak_forecast, A.REGIONAL_PEAK_FORECAST_SQL),
    (A.wind_csv_analysis, A.WIND_CSV_ANALYSIS_SQL),
    (A.wind_document_analysis, A.WIND_DOCUMENT_ANALYSIS_SQL),
    (A.wind_extract_analysis, A.WIND_EXTRACT_ANALYSIS_SQL),
]


@pytest.mark.parametrize("job,sql", WORKFLOWS, ids=[c[0].__name__ for c in WORKFLOWS])
def test_workflow_rows_match_reference_sql(spark, data_dir, con, job, sql):
    problems = compare(job(spark, data_dir, steps=False), con, sql)
    assert not problems, problems


def test_coverage_reads_the_lines_once(spark, small_dir, capsys):
    W.satellite_day_coverage(spark, small_dir).explain()
    assert "satelite" not in capsys.readouterr().out  # a raw column: the plan begins at the stored places
