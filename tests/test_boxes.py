"""Box selection, region assignment and summaries on small invented rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sensor_analytics.operators import boxes, summaries

OBS = [
    (1, 1, 2024001, 5.0, 5.0, 9.5, 10.0),
    (2, 1, 2024001, 5.0, 5.0, 9.5, 10.0),
    (3, 0, 2024001, 2.0, 2.0, 14.5, 30.0),
    (4, 0, 2024001, 10.0, 10.0, 14.5, 40.0),
    (5, 2, 2024002, 15.0, 15.0, 0.0, 0.0),
    (6, 1, 2024002, 50.0, 50.0, 3.0, 60.0),
]
SCHEMA = "obs_id long, satellite int, day int, lat double, lon double, speed double, direction double"
REGIONS = "region_id int, lat1 double, lon1 double, lat2 double, lon2 double, day1 int, day2 int"


def _obs(spark):
    return spark.createDataFrame(OBS, SCHEMA)


def _regions(spark):
    return spark.createDataFrame([(0, 0.0, 0.0, 10.0, 10.0, None, None),
                                  (1, 4.0, 4.0, 20.0, 20.0, None, None)], REGIONS)


def _ids(df):
    return sorted(r.obs_id for r in df.select("obs_id").collect())


def test_single_box_conventions(spark):
    obs = _obs(spark)
    box = {"lat1": 0.0, "lon1": 0.0, "lat2": 10.0, "lon2": 10.0}
    assert _ids(boxes.filter_box(obs, box, "open")) == [1, 2, 3]
    assert _ids(boxes.filter_box(obs, box, "closed")) == [1, 2, 3, 4]
    assert _ids(boxes.filter_box(obs, box, "closed", corners="max_first")) == []
    assert _ids(boxes.filter_satellites(obs)) == [1, 2, 3, 4, 6]


def test_closed_assignment(spark):
    a = boxes.assign_regions(_obs(spark), _regions(spark), bounds="closed")
    got = {}
    for r in a.collect():
        got.setdefault(r.region_id, []).append(r.obs_id)
    assert sorted(got[0]) == [1, 2, 3, 4]
    assert sorted(got[1]) == [1, 2, 4, 5]


def test_summary_first_and_peak(spark):
    a = boxes.assign_regions(_obs(spark), _regions(spark), bounds="closed")
    first = summaries.region_daily_summary(a, ["obs_id"]).where("region_id = 0 AND day = 2024001").first()
    assert (first.lat, first.direction, first.max_speed, first.avg_speed) == (5.0, 10.0, 14.5, 12.0)
    peak = summaries.region_daily_summary(a, ["obs_id"], peak_direction=True) \
        .where("region_id = 0 AND day = 2024001").first()
    assert (peak.lat, peak.direction) == (5.0, 30.0)


def test_multi_region_select(spark):
    rows = _obs(spark).drop("obs_id")
    regs = _regions(spark)
    first = regs.where("region_id = 0").first()
    sel = boxes.multi_region_select(rows, regs, first, "open")
    assert sel.count() == 6  # 2 distinct rows from box 0, 4 rows from box 1
    once = boxes.inside_any_region(_obs(spark), regs, "open")
    assert _ids(once) == [1, 2, 3, 4, 5]
    assert boxes.multi_region_select(rows, regs, None, "open").count() == 6


def test_grid_join_equals_nested_loop(spark):
    random.seed(11)
    pts = [(i, 0, 2024001, round(random.uniform(-60, 60), 2), round(random.uniform(0, 360), 2), 1.0, 1.0)
           for i in range(2000)]
    pts += [(5000 + i, 0, 2024001, float(random.randint(-12, 12) * 5), float(random.randint(0, 72) * 5), 1.0, 1.0)
            for i in range(300)]
    obs = spark.createDataFrame(pts, SCHEMA)
    regs = []
    for i in range(60):
        a, b = random.uniform(-60, 60), random.uniform(0, 360)
        regs.append((i, a, b, a + random.uniform(-5, 30), b + random.uniform(-5, 60), None, None))
    regions = spark.createDataFrame(regs, REGIONS)
    for bounds in ("open", "closed"):
        got = sorted((r.region_id, r.obs_id) for r in
                     boxes.assign_regions(obs, regions, bounds=bounds).select("region_id", "obs_id").collect())
        want = []
        for (rid, la1, lo1, la2, lo2, _, _) in regs:
            for p in pts:
                lat, lon = p[3], p[4]
                inside = (la1 < lat < la2 and lo1 < lon < lo2) if bounds == "open" else \
                    (la1 <= lat <= la2 and lo1 <= lon <= lo2)
                if inside:
                    want.append((rid, p[0]))
        assert got == sorted(want), bounds


def test_day_ranges(spark):
    obs = _obs(spark)
    regs = spark.createDataFrame([(0, 0.0, 0.0, 60.0, 60.0, 2024000, 2024002),
                                  (1, 0.0, 0.0, 60.0, 60.0, None, None)], REGIONS)
    a = boxes.assign_regions(obs, regs, bounds="open", days="open")
    by = {}
    for r in a.collect():
        by.setdefault(r.region_id, set()).add(r.obs_id)
    assert by[0] == {1, 2, 3, 4}
    assert by[1] == {1, 2, 3, 4, 5, 6}
    half = boxes.assign_regions(obs, regs.where(F.col("day1").isNotNull()), bounds="open", days="half_open")
    assert {r.obs_id for r in half.collect()} == {1, 2, 3, 4}
