"""Micro-batches of the wind file stream are idempotent and order-safe."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from sensor_analytics.sources import wind_lines as lines_src
from sensor_analytics.streaming import deltas, wind_files

T0 = dt.datetime(2024, 1, 20, 10, 0, 0)

# made-up delivered lines: file, line, arrival, satellite, day, lat, lon, speed, direction
FILE_A = [("a.csv", 1, T0, "Satelite", "Fecha", "lat", "long", "velViento", "dirViento"),
          ("a.csv", 2, T0, "1", "2024015", "5.0", "5.0", "9.5", "10.0"),
          ("a.csv", 3, T0, "1", "2024015", "5.5", "5.5", "12.0", "20.0")]
FILE_B = [("b.csv", 1, T0, "2", "2024016", "6.0", "6.0", "3.0", "30.0"),
          ("b.csv", 2, T0, "2", "2024016", "bad", "6.0", "3.0", "30.0")]
# a late file for an earlier day, arriving after day 2024016
FILE_LATE = [("c.csv", 1, T0 + dt.timedelta(days=9), "3", "2024015", "7.0", "7.0", "20.0", "40.0")]


def _batch(spark, rows):
    return spark.createDataFrame(rows, wind_files.RAW_SCHEMA)


def _snapshot(spark, tables):
    store = sorted(tuple(r) for r in wind_files.read_store(spark, tables).collect())
    stats = sorted(tuple(r) for r in wind_files.read_daily_stats(spark, tables).collect())
    summary = sorted(tuple(r) for r in wind_files.read_region_summary(spark, tables).collect())
    return store, stats, summary


def test_replay_late_and_repeated_files(spark, tmp_path):
    root = str(tmp_path)
    tables = wind_files.WindStreamTables(f"{root}/store", f"{root}/quarantine", f"{root}/deltas",
                                         f"{root}/summary")
    regions = spark.createDataFrame([(0, 0.0, 0.0, 10.0, 10.0, None, None)],
                                    "region_id int, lat1 double, lon1 double, lat2 double, lon2 double, "
                                    "day1 int, day2 int")
    wind_files.process_batch(_batch(spark, FILE_A + FILE_B), 0, tables, regions)
    first = _snapshot(spark, tables)
    wind_files.process_batch(_batch(spark, FILE_A + FILE_B), 0, tables, regions)  # replay after a restart
    assert _snapshot(spark, tables) == first

    wind_files.process_batch(_batch(spark, FILE_LATE + FILE_A), 1, tables, regions)  # late file, A again
    store, stats, summary = _snapshot(spark, tables)
    assert len(store) == 4  # a2, a3, b1, c1: the repeated file adds nothing
    by_day = {s[0]: s for s in stats}
    assert by_day[2024015][1] == 3 and by_day[2024015][3] == 20.0
    assert by_day[2024016] == first[1][1]  # the later day is untouched
    day15 = [s for s in summary if s[1] == 2024015][0]
    assert day15[-1] == 3 and day15[6] == 20.0 and day15[3] == 5.0  # first member is still a.csv line 2
    quarantine = spark.read.parquet(tables.quarantine).collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in quarantine) == [
        ("a.csv", 1, "not_number"), ("b.csv", 2, "not_number")]


def test_folded_deltas_equal_one_pass_and_keep_few_files(spark, tmp_path):
    def fold(parts):
        return parts.groupBy("day").agg(F.sum("n").alias("n"))

    path, total = str(tmp_path / "days"), Counter()
    for batch in range(20):
        # some batches have no rows, also the first and the last of a round
        days = {} if batch in (5, 6, 7, 8, 9, 10, 11, 12, 16) else {batch % 7: 1, 100: batch}
        delta = spark.createDataFrame([*days.items()], "day int, n long")
        for _ in range(1 + (batch % 4 in (0, 3))):  # replays, also of batches that fold
            deltas.add_delta(delta, batch, path, fold, every=4)
        total.update(days)
        assert {r.day: r.n for r in deltas.read_folded(spark, path, fold, every=4).collect()} == dict(total)
    assert len(list((tmp_path / "days").glob("deltas/place=*"))) == 8
    assert len(list((tmp_path / "days").glob("base/place=*"))) == 2


def test_no_task_of_a_batch_holds_many_lines(spark, tmp_path, monkeypatch):
    # lines made up for this test, all of one day; each comes twice
    monkeypatch.setattr(lines_src, "TASK_LINES", 100)
    monkeypatch.setattr(lines_src, "RUN_LINES", 10)
    batch = spark.range(8000).selectExpr(
        "CAST(id % 2 AS STRING) AS file_name", "CAST(id % 4000 AS INT) AS line_no", "TIMESTAMP '2024-01-01 00:00:00' AS received_at",
        "'1' AS satelite", "'2024001' AS fecha", "'5' AS lat", "'6' AS lon", "'7' AS vel_viento", "'8' AS dir_viento")
    tables = wind_files.WindStreamTables(*[str(tmp_path / name) for name in ("store", "quarantine", "days")])
    for batch_id in (0, 1):  # the second batch delivers the same files again
        wind_files.process_batch(batch, batch_id, tables)
        sizes = [r["count"] for r in spark.read.parquet(tables.store).groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 4000 and max(sizes) < 300
