"""Wind jobs agree with their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from oracle import compare
from sensor_analytics.plans import wind as W

CASES = [
    (W.wind_lines_typed, W.WIND_LINES_TYPED_SQL),
    (W.wind_lines_bad_rows, W.WIND_LINES_BAD_ROWS_SQL),
    (W.wind_lines_valid, W.WIND_LINES_VALID_SQL),
    (W.loaded_row_counts, W.LOADED_ROW_COUNTS_SQL),
    (W.ordinal_day_dates, W.ORDINAL_DAY_DATES_SQL),
    (W.wind_preview, W.WIND_PREVIEW_SQL),
    (W.daily_wind_stats, W.DAILY_WIND_STATS_SQL),
    (W.daily_wind_stats_text_max, W.DAILY_WIND_STATS_TEXT_MAX_SQL),
    (W.daily_enrich, W.DAILY_ENRICH_SQL),
    (W.enriched_day_slice, W.ENRICHED_DAY_SLICE_SQL),
    (W.region_conf_load, W.REGION_CONF_LOAD_SQL),
    (W.box_filter_open, W.BOX_FILTER_OPEN_SQL),
    (W.box_filter_closed, W.BOX_FILTER_CLOSED_SQL),
    (W.box_filter_max_first, W.BOX_FILTER_MAX_FIRST_SQL),
    (W.satellite_filter, W.SATELLITE_FILTER_SQL),
    (W.box_days_half_open, W.BOX_DAYS_HALF_OPEN_SQL),
    (W.box_days_open, W.BOX_DAYS_OPEN_SQL),
    (W.region_assign, W.REGION_ASSIGN_SQL),
    (W.first_box_distinct, W.FIRST_BOX_DISTINCT_SQL),
    (W.box_union_all, W.BOX_UNION_ALL_SQL),
    (W.multi_region_select, W.MULTI_REGION_SELECT_SQL),
    (W.multi_region_select_once, W.MULTI_REGION_SELECT_ONCE_SQL),
    (W.region_daily_summary, W.REGION_DAILY_SUMMARY_SQL),
    (W.region_days_ordered, W.REGION_DAYS_ORDERED_SQL),
    (W.region_daily_peak, W.REGION_DAILY_PEAK_SQL),
    (W.tile_daily_summary, W.TILE_DAILY_SUMMARY_SQL),
    (W.distinct_days, W.DISTINCT_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, job, sql):
    problems = compare(job(spark, data_dir), con, sql)
    assert not problems, problems
