"""Repaired passes, wind maps, reports and satellite offsets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import compare
from sensor_analytics.plans import exports as X
from sensor_analytics.plans import products as P
from sensor_analytics.plans import wind as W

CASES = [(P.missing_wind_repair, P.MISSING_WIND_REPAIR_SQL), (P.daily_wind_map, P.DAILY_WIND_MAP_SQL),
         (P.institution_monthly_report, P.INSTITUTION_MONTHLY_REPORT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, job, sql):
    problems = compare(job(spark, data_dir), con, sql)
    assert not problems, problems


def test_directions_turn_the_shorter_way(spark, tmp_path):
    # made-up pass: 350 to 10 degrees over north, then exact opposites
    readings = [(1, 0, 0), (2, 4, 350), (3, 0, 0), (4, 8, 10), (5, 0, 0), (6, 2, 190), (7, 0, 0)]
    rows = [("f", n, "1", "2024015", "5", "5", str(s), str(d)) for n, s, d in readings]
    raw = spark.createDataFrame(rows, "file_name string, line_no int, satelite string, fecha string, lat string, "
                                      "lon string, vel_viento string, dir_viento string")
    raw.withColumn("received_at", F.lit("2024-01-16").cast("timestamp")).write.parquet(f"{tmp_path}/wind_lines.parquet")
    found = {r.line_no: (r.speed, r.direction, r.missing) for r in P.missing_wind_repair(spark, str(tmp_path)).collect()}
    assert found[1] == found[7] == (None, None, True) and found[2] == (4.0, 350.0, False)
    assert found[3] == (6.0, 0.0, True) and found[5] == (5.0, 100.0, True)


def test_offsets_minimise_the_squared_differences():
    pairs = [(1, 2, 10, 30.0), (2, 1, 8, -20.0), (2, 3, 5, 5.0), (3, 1, 2, -9.0), (7, 9, 4, 2.0), (9, 7, 4, -2.0)]
    found = P.solve_offsets(pairs)
    assert {s: g for s, (g, _) in found.items()} == {1: 1, 2: 1, 3: 1, 7: 7, 9: 7}
    offset = {s: o for s, (_, o) in found.items()}
    assert abs(offset[1] + offset[2] + offset[3]) < 1e-9 and abs(offset[7] - 0.25) < 1e-9 and abs(offset[9] + 0.25) < 1e-9

    def cost(o):
        return sum(n * (total / n - (o[a] - o[b])) ** 2 for a, b, n, total in pairs)

    for satellite in offset:
        for step in (-1e-3, 1e-3):
            assert cost(offset) <= cost({**offset, satellite: offset[satellite] + step})
    assert P.solve_offsets([]) == {}


def test_calibrated_observations_differ_by_the_offset(spark, data_dir):
    offsets = {r.satellite: r.offset for r in P.satellite_calibration(spark, data_dir).collect()}
    assert len(offsets) > 1 and np.isfinite(list(offsets.values())).all()
    stored = spark.read.parquet(X.job_path(spark, data_dir, "calibrated_wind"))
    both = stored.select("file_name", "line_no", "satellite", F.col("speed").alias("corrected")).join(
        W.wind_lines_valid(spark, data_dir).select("file_name", "line_no", "speed"), ["file_name", "line_no"]).collect()
    assert both and all(abs(r.speed - r.corrected - offsets.get(r.satellite, 0)) < 1e-9 for r in both)
