"""Raw delivered files read into the stored-table layouts."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensor_analytics.operators.views import sql_over_view
from sensor_analytics.sources import delivered
from sensor_analytics.sources import wind_lines as lines_src
from sensor_analytics.sources.arff import parse_values
from sensor_analytics.sources.regions import parse_regions


def _write(path, name, text):
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text(text, encoding="utf-8")


def test_wind_csv_files(spark, tmp_path):
    # made-up passes: one with a header, a short line and a glued line
    _write(tmp_path / "wind", "pass1.csv",
           "Satelite,Fecha,lat,long,velViento,dirViento\n1,2024015,5.0,5.0,9.5,10.0\n1,2024015,5.5\n")
    _write(tmp_path / "wind", "pass2.csv", "2,2024016.0,6.0,6.0,3.0,30.0,2,2024016,6.1,6.1,3.1,31.0\n")
    rows = delivered.read_wind_csv(spark, str(tmp_path / "wind"))
    got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r for r in rows.collect()}
    assert len(got) == 4 and got[("pass1.csv", 1)].satelite == "Satelite"
    assert got[("pass1.csv", 3)].lon is None
    assert got[("pass2.csv", 1)].dir_viento.startswith("30.0,2,")
    typed = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r for r in lines_src.typed_lines(rows).collect()}
    assert typed[("pass1.csv", 2)].speed == 9.5 and typed[("pass2.csv", 1)].day == 2024016
    assert typed[("pass2.csv", 1)].direction is None
    valid = lines_src.valid_lines(rows).collect()
    assert [(r.file_name.rsplit("/", 1)[-1], r.line_no) for r in valid] == [("pass1.csv", 2)]


def test_vitals_csv_with_quoted_signal(spark, tmp_path):
    header = ",".join(["IDPatient", "Institution", "Register", "ECG"] + ["m"] * 11 + ["d", "u", "du", "dd"])
    # made-up reading for the test
    line = 'P 01,HVN,2024-01-01 10:00:00,"0.1, -0.2, 0.3",36.4,95,97,60,70,65,110,70,0.1,0.3,0.2,N,Y,N,N'
    _write(tmp_path / "vitals", "export.csv", header + "\n" + line + "\n")
    rows = delivered.read_vitals_csv(spark, str(tmp_path / "vitals")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.line_no, r.patient_id, r.ecg, r.temperature, r.deleted_at) == (2, "P 01", "0.1, -0.2, 0.3", "36.4", "N")


def test_region_conf_and_arff_files(spark, tmp_path):
    _write(tmp_path / "conf", "pair.txt", "0,0,10,10\n4,4,20,20,2024001,2024010\n")
    regions = parse_regions(delivered.read_region_conf(spark, str(tmp_path / "conf"))).orderBy("region_id").collect()
    assert [(r.conf_name, r.region_id, r.status, r.day2) for r in regions] == [
        ("pair", 0, "ok", None), ("pair", 1, "ok", 2024010)]
    _write(tmp_path / "arff", "a.arff", "% made-up relation\n@relation demo\n@attribute x NUMERIC\n"
                                        "@attribute s STRING\n@data\n1.5,'a, b'\n?,c\n")
    vals = parse_values(delivered.read_arff_files(spark, str(tmp_path / "arff"))).collect()
    assert sorted((r.row_no, r.attr_name, r.value, r.num_value) for r in vals) == [
        (1, "s", "a, b", None), (1, "x", "1.5", 1.5), (2, "s", "c", None), (2, "x", None, None)]


def test_sql_over_view_uses_parameters(spark):
    df = spark.createDataFrame([(2024015, 1.0), (2024016, 2.0)], "day int, speed double")
    out = sql_over_view(df, "obs", "SELECT speed FROM obs WHERE day = :day", {"day": 2024016}).collect()
    assert [r.speed for r in out] == [2.0]


def test_lines_are_grouped_in_tasks_of_bounded_size(spark, monkeypatch):
    # lines made up for this test; each comes twice
    monkeypatch.setattr(lines_src, "TASK_LINES", 100)
    monkeypatch.setattr(lines_src, "RUN_LINES", 10)
    raw = spark.range(4000).selectExpr(
        "CAST(id % 2 AS STRING) AS file_name", "CAST(id % 2000 AS INT) AS line_no", "TIMESTAMP '2024-01-01 00:00:00' AS received_at",
        "'1' AS satelite", "'2024001' AS fecha", "'-0.0' AS lat", "'6' AS lon", "'7' AS vel_viento", "'8' AS dir_viento")
    valid = lines_src.valid_lines(raw)
    sizes = [r["count"] for r in valid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) > 20 and max(sizes) < 400
    assert {str(r.lat) for r in valid.collect()} == {"0.0"}
    assert [tuple(r)[2:] for r in lines_src.file_counts(raw).collect()] == [(2000, 1000, 1000, 0, True)] * 2
