"""Files read in blocks, documents of unknown shape and the box store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensor_analytics.operators import box_store
from sensor_analytics.session import scratch_path
from sensor_analytics.sources import documents
from sensor_analytics.sources.numbered import numbered_lines
from sensor_analytics.sources.wind_lines import HEADER_LINE, load_numbered_wind_file


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_do_not_depend_on_blocks(spark, tmp_path, small_blocks):
    texts = {"a.txt": [f"line {i} " + "x" * (i % 90) for i in range(400)], "b.txt": ["", "only", ""], "c.txt": []}
    (tmp_path / "a.txt").write_bytes("\r\n".join(texts["a.txt"]).encode() + b"\r\n")
    (tmp_path / "b.txt").write_bytes("\n".join(texts["b.txt"]).encode() + b"\n")
    (tmp_path / "c.txt").write_bytes(b"")
    found = numbered_lines(spark, str(tmp_path))
    assert found.select(F.spark_partition_id()).distinct().count() > 10
    rows = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in found.collect()}
    assert rows == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def test_numbered_wind_file_keeps_bad_lines_in_quarantine(spark, tmp_path, small_blocks):
    good = [f"{i % 7},2024015.0,{i / 10},{i},3.5,10" for i in range(100)]
    lines = [HEADER_LINE, *good, "1,2024015,5,5", HEADER_LINE, "1,N/A,5,5,5,5", ""]
    (tmp_path / "wind.csv").write_text("\n".join(lines) + "\n")
    store = scratch_path(spark, "numbered")
    rows = {r.line_no: r for r in load_numbered_wind_file(spark, str(tmp_path / "wind.csv"), store).collect()}
    assert sorted(rows) == [*range(2, 103), 105 - 1, 105]
    assert rows[12].lat == 1.0 and rows[12].satellite == 3 and rows[102].lat is None
    assert rows[104].lat == 5.0 and rows[104].day is None
    bad = spark.read.parquet(f"{store}/bad=true").select("line_no", "text").collect()
    assert {tuple(r) for r in bad} == {(102, "1,2024015,5,5"), (104, "1,N/A,5,5,5,5"), (105, "")}


def test_documents_of_any_shape_are_kept_and_described(spark, tmp_path):
    lines = ['{"a": 1, "b": {"c": "x", "d": [1, "2", {"e": 1.50}, {"e": 2}]}, "A": true, "n": null}',
             '{"a": "1", "b": 2.5e3, "big": 123456789012345678901234567890.5}', "not json", "[1, 2]", ""]
    (tmp_path / "dump.json").write_text("\n".join(lines))
    stored = documents.store_documents(spark, str(tmp_path / "dump.json"), scratch_path(spark, "documents"))
    found = {(r.path, r.type): r.n_docs for r in documents.discover_fields(stored).collect()}
    assert found == {
        ("a", "number"): 1, ("a", "string"): 1, ("b", "object"): 1, ("b", "number"): 1, ("b.c", "string"): 1,
        ("b.d", "array"): 1, ("b.d.[]", "number"): 1, ("b.d.[]", "string"): 1, ("b.d.[]", "object"): 1,
        ("b.d.[].e", "number"): 1, ("A", "boolean"): 1, ("n", "null"): 1, ("big", "number"): 1,
        ("", "string"): 1, ("", "array"): 1, ("[]", "number"): 1}
    values = stored.select(F.to_json("document").alias("json")).collect()
    assert any("123456789012345678901234567890.5" in r.json for r in values)
    assert documents.discover_fields(stored.limit(0)).count() == 0


def test_box_store_opens_few_files(spark):
    points = spark.range(20_000).select(
        "id", (F.rand(1) * 120 - 60).alias("lat"), (F.rand(2) * 360).alias("lon"))
    # a third of all points lies in one place
    points = points.withColumn("lat", F.when(F.col("id") % 3 == 0, 10.0).otherwise(F.col("lat")))
    points = points.withColumn("lon", F.when(F.col("id") % 3 == 0, 20.0).otherwise(F.col("lon")))
    rows = spark.createDataFrame(points.collect(), points.schema)
    path = scratch_path(spark, "boxes")
    box_store.write_box_store(rows, path, files=64)
    boxes = [{"region_id": 3, "lat1": 0, "lon1": 100, "lat2": 12, "lon2": 115},
             {"region_id": 4, "lat1": 9, "lon1": 19, "lat2": 10, "lon2": 20},
             {"region_id": 5, "lat1": 12, "lon1": 100, "lat2": 0, "lon2": 115}]
    found = box_store.read_boxes(spark, path, boxes)
    expected = {r.id for r in rows.where("lat > 0 and lat < 12 and lon > 100 and lon < 115").collect()}
    assert {r.id for r in found.where("region_id = 3").collect()} == expected and expected
    assert found.where("region_id = 5").count() == 0
    touched = {r.region_id: r.n for r in box_store.touched_files(spark, path, boxes).groupBy("region_id").agg(
        F.sum("n").alias("n")).collect()}
    assert touched[3] < 3000 and 5 not in touched
    assert box_store.read_boxes(spark, path, boxes[2:]).count() == 0
    assert box_store.read_boxes(spark, path, []).count() == 0
    # the place with very many points is divided over files
    assert spark.read.parquet(f"{path}/extents").agg(F.max("n")).first()[0] < 1500


def test_the_type_of_a_value_is_found_once():
    assert str(documents.kind(F.col("document"))).count("schema_of_variant") == 1
