"""No value, attribute or row is left out because of its size or number."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensor_analytics.functions.numbers import exact_mean, parse_decimal
from sensor_analytics.models import classify, forecast
from sensor_analytics.operators import boxes
from sensor_analytics.sources import arff


def test_mean_keeps_large_and_tiny_speeds(spark):
    df = spark.createDataFrame([("a", 1e21), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("c", None), ("d", 1e-25)],
                               "k string, speed double")
    means = {r.k: r.m for r in df.groupBy("k").agg(exact_mean("speed").alias("m")).collect()}
    assert means["a"] == pytest.approx(5e20) and means["b"] == 0.15000000000000002 or means["b"] == 0.15
    assert means["c"] is None and means["d"] == pytest.approx(1e-25)


def test_numbers_are_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("\t5",), (" 6\r\n",), ("7 8",)], "t string")
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == [5.0, 6.0, None]


def test_huge_box_makes_few_cells(spark):
    regions = spark.createDataFrame([(1, -1e10, -1e10, 1e10, 1e10, None, None)],
                                    "region_id int, lat1 double, lon1 double, lat2 double, lon2 double, day1 int, day2 int")
    cells, _ = boxes.box_cells(regions)
    assert cells.count() <= boxes.MAX_GRID_CELLS
    points = spark.createDataFrame([(1.0, 2.0, 1), (5e9, -5e9, 1), (2e10, 0.0, 1)], "lat double, lon double, day int")
    assert boxes.assign_regions(points, regions).count() == 2


def _lines(spark, text, name="f"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(text)],
                                 "file_name string, line_no int, line string")


def test_arff_reads_very_long_quoted_values(spark):
    signal = "'" + ", ".join(["12"] * 30_000) + "'"
    head = ["@relation r", "@attribute a string", "@attribute b numeric", "@data"]
    rows = arff.parse_values(_lines(spark, [*head, f"{signal},4", "\t", "'it\\'s, fine',?", "x,"])).collect()
    values = {(r.row_no, r.attr_no): r.value for r in rows}
    assert len(values) == 6 and values[1, 1] == signal[1:-1] and values[1, 2] == "4"
    assert values[2, 1] == "it's, fine" and values[2, 2] is None and values[3, 1] == "x" and values[3, 2] == ""


def test_relation_has_the_attributes_of_all_files(spark):
    a = _lines(spark, ["@relation r", "@attribute x numeric", "@attribute c {p,q}", "@data", "1,p"], "a")
    b = _lines(spark, ["@relation r", "@attribute x numeric", "@attribute y numeric", "@attribute c {q,s}", "@data",
                       "2,3,s"], "b")
    wide, attrs = arff.relation_table(a.union(b), "r")
    assert [x[0] for x in attrs] == ["x", "y", "c"] and sorted(attrs[2][2]) == ["p", "q", "s"]
    assert {r.file_name: r.y for r in wide.collect()} == {"a": None, "b": "3"}


def test_forest_takes_seventy_nominal_values(spark):
    wide = spark.createDataFrame([("f", i, f"v{i % 70}", "yes" if i % 70 < 35 else "no") for i in range(140)],
                                 "file_name string, row_no int, v string, c string")
    attrs = [("v", "nominal", None), ("c", "nominal", None)]
    rows = classify.random_forest_relation(wide, attrs, num_trees=5).collect()
    assert len(rows) == 140 and sum(r.label == r.predicted for r in rows) > 120


def test_tree_split_and_empty_selection(spark):
    df = spark.range(30).select("id", F.col("id").cast("double").alias("x"), (F.col("id") % 2).cast("double").alias("y"))
    assert classify.train_tree(df, "y", ["x"], ["id"]).predictions.count() == 9
    assert classify.train_tree(df.limit(0), "y", ["x"], ["id"]).predictions.count() == 0


def test_forecast_errors_use_observed_days_only(spark):
    # noise on every second day: no day has two observed days before it
    days = spark.range(200).where("id % 2 = 0").select(
        F.lit(1).alias("k"), F.expr("date_add(date'2024-01-01', cast(id as int))").alias("date"),
        F.pmod(F.xxhash64("id"), F.lit(10)).cast("double").alias("max_speed"))
    assert forecast.walk_forward_errors(forecast.lag_features(days, "k"), "k").count() == 0
