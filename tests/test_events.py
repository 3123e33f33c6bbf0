"""Event jobs against plain Python on small invented rows."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sensor_analytics.models import classify, forecast
from sensor_analytics.operators import matchup
from sensor_analytics.operators.matchup import nearest_partners
from sensor_analytics.plans import analysis, events
from sensor_analytics.sources import wind_lines
from sensor_analytics.sources.vitals import MEASURES


def test_storms_join_over_corners_days_and_the_first_meridian(spark):
    tiles = spark.createDataFrame([(i, 0.0, 5.0, 5.0 * i, 5.0 * i + 5) for i in range(72)],
                                  "region_id int, lat1 double, lat2 double, lon1 double, lon2 double")
    new_year = date(2023, 12, 31)
    rows = [(71, new_year, 20.0), (0, new_year + timedelta(1), 25.0), (1, new_year + timedelta(2), 25.0),
            (10, new_year, 18.0), (12, new_year, 30.0), (10, new_year + timedelta(2), 19.0)]
    cells = spark.createDataFrame(rows, "tile int, date date, max_speed double")
    found = {(r.first_date, r.first_tile): r for r in events.join_storms(cells, events.neighbouring_tiles(tiles)).collect()}
    assert len(found) == 4
    storm = found[(new_year, 71)]
    assert (storm.n_days, storm.n_tiles, storm.n_cells, storm.max_speed) == (3, 3, 3, 25.0)
    assert (storm.last_date, storm.peak_date, storm.peak_tile) == (new_year + timedelta(2), new_year + timedelta(1), 0)


def test_nearest_partners_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"f{i % 3}", i, date(2024, 1, 1 + i % 2), i % 4, lat, lon, float(i)) for i, (lat, lon) in enumerate(
        [(rng.uniform(10, 11), rng.uniform(0, 0.6) % 360) for _ in range(250)]
        + [(rng.uniform(10, 11), rng.uniform(359.5, 360)) for _ in range(150)]
        + [(rng.uniform(89.8, 90), rng.uniform(0, 360)) for _ in range(60)] + [(10.5, 0.0), (10.5, 360.0)] * 5)]
    found = nearest_partners(spark.createDataFrame(
        rows, "file_name string, line_no int, date date, satellite int, lat double, lon double, speed double"))

    def km(a, b):
        p, q, d = math.radians(a[4]), math.radians(b[4]), math.radians(a[5] - b[5])
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2
        return round(2 * 6371 * math.asin(math.sqrt(h)), 3)

    expected = {}
    for a in rows:
        near = [(km(a, b), b[0], b[1]) for b in rows if a[2] == b[2] and a[3] != b[3] and km(a, b) <= 25]
        if near:
            expected[a[1]] = min(near)
    assert {r.line_no: (r.match.km, r.match.file_name, r.match.line_no) for r in found.collect()} == expected


def test_partners_meet_in_one_shuffle(spark, capsys):
    day = date(2024, 1, 1)
    rows = [("f", 1, day, 1, 10.0, 0.0, 5.0), ("f", 1, day, 1, 10.0, 0.0, 5.0), ("g", 1, day, 2, 10.0, 0.1, 6.0)]
    found = nearest_partners(spark.createDataFrame(
        rows, "file_name string, line_no int, date date, satellite int, lat double, lon double, speed double"))
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted((r.file_name, r.match.file_name) for r in found.collect()) == [("f", "g"), ("g", "f")]


def test_cubes_stay_whole_and_pairs_are_compared_in_blocks(monkeypatch):
    rng = np.random.default_rng(3)
    n = 300
    rows = pd.DataFrame({
        "file_name": "f", "line_no": range(n), "day_no": np.sort(rng.integers(0, 9, n)), "satellite": rng.integers(0, 3, n),
        "lat": rng.uniform(10, 10.3, n), "lon": rng.uniform(20, 20.3, n), "speed": 1.0, "cx": 0, "cy": 0, "cz": 0, "home": True})
    whole = matchup._matched(rows, 25.0)
    monkeypatch.setattr(matchup, "SEARCH_ROWS", 10)
    monkeypatch.setattr(matchup, "PAIRS", 7)
    parts = list(matchup._whole_cubes(rows[i:i + 4] for i in range(0, n, 4)))
    days = [set(part["day_no"]) for part in parts]
    assert len(parts) > 3 and sum(map(len, days)) == 9 and sum(map(len, parts)) == n
    found = pd.concat([matchup._matched(part, 25.0) for part in parts])
    assert len(whole) > 250
    pd.testing.assert_frame_equal(*[x.sort_values("line_no").reset_index(drop=True) for x in (whole, found)])


def test_alerts_look_at_earlier_readings_only(spark):
    rng = random.Random(7)
    rows = []
    for i in range(120):
        values = [rng.gauss(50, 2) if rng.random() > 0.05 else 90.0 for _ in MEASURES]
        values[3] = 0.0 if i % 5 == 0 else values[3]  # the sensor was off
        values[0] = 37.0 if i < 60 else values[0]
        rows.append((f"f{i % 2}", i, " a " if i % 3 else "b", f"2024-01-{1 + i // 20:02d} 10:00:{i % 20:02d}", *values))
    rows += [("g", 1, " ", "2024-01-01 10:00:00", *[1e6] * 11), ("g", 2, "b", "2024-02-30 10:00:00", *[1e6] * 11)]
    schema = "file_name string, line_no int, patient_id string, registered_at string, " + ", ".join(
        f"{m} double" for m in MEASURES)
    found = {(r.line_no, r.measure): r for r in events.vitals_alerts(spark.createDataFrame(rows, schema)).collect()}
    expected = {}
    for k, measure in enumerate(MEASURES):
        for patient in (" a ", "b"):
            history = []
            for row in sorted((r for r in rows[:120] if r[2] == patient), key=lambda r: (r[3], r[0], r[1])):
                value = row[4 + k]
                if value == 0 and measure.startswith("bpm"):
                    continue
                if len(history) >= 10 and len(set(history)) > 1:
                    mean, sd = statistics.mean(history), statistics.stdev(history)
                    if abs(value - mean) > 3 * sd:
                        expected[row[1], measure] = (len(history), mean, sd)
                history.append(value)
    assert found.keys() == expected.keys() and expected
    for key, (n, mean, sd) in expected.items():
        assert found[key].n_history == n and np.allclose([found[key].mean, found[key].sd], [mean, sd])


def test_heart_beats(spark):
    signals = [[0.0, 4.0, 9.0, 9.0, 1.0, 8.0, 0.0, 5.0], [-1.0, -2.0], [0.0], [3.0], [1.0, 0.0, 1.0], None]
    rows = [("f", i, None if s is None else len(s), s) for i, s in enumerate(signals)]
    found = events.heart_beats(spark.createDataFrame(rows, "file_name string, line_no int, n_samples int, samples array<double>"))
    assert {r.line_no: (r.n_beats, r.mean_spacing, r.sd_spacing) for r in found.collect()} == {
        0: (3, 2.5, 0.5), 1: (0, None, None), 2: (0, None, None), 3: (1, None, None), 4: (2, 2.0, 0.0)}


def test_week_forecast_starts_with_the_one_day_forecast(spark, data_dir):
    week = analysis.region_week_forecast(spark, data_dir).collect()
    one = {r.region_id: (r.next_date, r.forecast) for r in analysis.forecast_by_region(spark, data_dir).collect()}
    assert len(week) == 14 * len(one)
    for r in week:
        if r.model == "lags" and r.step == 1:
            day, value = one[r.region_id]
            assert r.date == day and (r.forecast is None) == (value is None)
            assert value is None or abs(r.forecast - value) < 2e-4


def test_trend_forecast_follows_a_line(spark):
    rows = [(1, date(2024, 1, 1) + timedelta(i), 3.0 + i + (i % 3)) for i in range(40)]
    series = forecast.lag_features(spark.createDataFrame(rows, "region_id int, date date, max_speed double"), "region_id")
    found = {(r.model, r.step): r.forecast for r in forecast.forecast_days(series, "region_id").collect()}
    assert all(abs(found["trend", i] - (42 + i)) < 3 for i in range(1, 8))


def test_strength_classes_beat_the_most_frequent_one(spark, data_dir, small_dir):
    for folder in (small_dir, data_dir):
        found = analysis.wind_strength_classification(spark, folder, show=False)
        rows = found.collect()
        n = analysis.docs_src.valid_docs(analysis.read_table(spark, folder, "wind_docs")).count()
        assert abs(len(rows) - 0.3 * n) <= max(1, 0.03 * n) and len({r.doc_id for r in rows}) == len(rows)
        most = max(r["count"] for r in found.groupBy("label").count().collect()) / len(rows)
        assert classify.accuracy(found) >= most - 0.02
        speeds = sorted((r.speed, r.label) for r in rows)
        assert [label for _, label in speeds] == sorted(label for _, label in speeds)


def test_wind_folder_keeps_or_drops_bad_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(wind_lines.HEADER_LINE + "\n1,2024001,5, 6\t,7.5,8\n1,2024001,x,6,7,8\n1,2\n\n1,2,3,4,5,6,7\n")
    good = (1, 2024001, 5.0, 6.0, 7.5, 8.0)
    assert [tuple(r) for r in wind_lines.load_wind_folder(spark, str(tmp_path)).collect()] == [good]
    kept = wind_lines.load_wind_folder(spark, str(tmp_path), "null")
    assert kept.count() == 5 and kept.where(F.col("satellite").isNull()).count() == 3
