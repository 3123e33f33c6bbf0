"""Column expressions on small invented rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from sensor_analytics.functions.days import day_from_text, ordinal_to_date
from sensor_analytics.functions.numbers import (parse_decimal, parse_whole, round_half_up_text,
                                                shortest_decimal, with_shortest_texts)
from sensor_analytics.functions.signal import parse_signal
from sensor_analytics.sources import wind_lines
from sensor_analytics.streaming import wind_files


def test_parse_decimal_and_whole(spark):
    texts = ["1", "2024015.0", " 5 ", "N/A", "-1e3", "", None, "1e999", "NaN", "Infinity", ".5",
             "5.", "1.5", "+3", "1E2", "36,4", "err"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", parse_decimal("s").alias("d"), parse_whole("s").alias("w")).collect()
    got = {r.s: (r.d, r.w) for r in rows}
    assert got["2024015.0"] == (2024015.0, 2024015)
    assert got[" 5 "] == (5.0, 5)
    assert got["-1e3"] == (-1000.0, -1000)
    assert got["1.5"] == (1.5, None)
    for bad in ["N/A", "", None, "1e999", "NaN", "Infinity", "36,4", "err"]:
        assert got[bad] == (None, None), bad


def test_ordinal_days(spark):
    days = [2024060, 2023366, 2024000, 2024015, 999999, None]
    rows = spark.createDataFrame([(d,) for d in days], "d int").select(
        "d", ordinal_to_date("d").alias("date")).collect()
    got = {r.d: r.date for r in rows}
    assert got[2024060] == dt.date(2024, 2, 29)
    assert got[2023366] == dt.date(2024, 1, 1)
    assert got[2024000] == dt.date(2023, 12, 31)
    assert got[999999] is None and got[None] is None
    t = spark.createDataFrame([(" 2024015 ",), ("2024015.0",), ("24015",)], "t string")
    assert [r[0] for r in t.select(day_from_text("t")).collect()] == [2024015, None, None]


def test_signal_parsing(spark):
    cases = {
        "1.5": [1.5],
        "-0.25, 0.5, -1": [-0.25, 0.5, -1.0],
        "0.1, 0.2, ": [0.1, 0.2],
        "0.1, , ": [0.1],
        "0.1, x, 0.2": None,
        "0.1, NaN": None,
        "": None,
        ", ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "e string")
    got = {r.e: r.s for r in df.select("e", parse_signal("e").alias("s")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_shortest_decimal_matches_python_repr(spark):
    random.seed(5)
    vals = [random.uniform(-500, 500) for _ in range(3000)] + [random.randint(0, 3000) / 100 for _ in range(500)]
    vals += [0.0, 10.0, 0.1 + 0.2, 1e-3, 123456.789, -0.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    staged = with_shortest_texts(df, {"s": F.col("x")})
    for r in staged.select("x", "s", shortest_decimal("x", keep_point=False).alias("t")).collect():
        want = repr(r.x)
        assert r.s == want
        assert r.t == (want[:-2] if want.endswith(".0") else want)


def test_round_half_up_uses_exact_value(spark):
    vals = [1.005, 0.125, 2.675, 1.115, 0.0, 10.0, 4.808235294117647]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for r in df.select("x", round_half_up_text("x").alias("r")).collect():
        assert r.r == str(Decimal(r.x).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_wind_fields_parse_like_single_values(spark):
    # odd texts made up for the test
    texts = ["7", " 7.0\t", " 7", "7.5", "1d", "0x1p3", "NaN", "Infinity", "1e999", "-.5", "", " ", None, "\x017", "3e9", "7\n"]
    raw = spark.createDataFrame([("f", i, None, *[t] * 6) for i, t in enumerate(texts)], wind_files.RAW_SCHEMA)
    typed = wind_lines.typed_lines(raw).select("line_no", "satellite", "lat")
    alone = raw.select("line_no", parse_whole("satelite"), parse_decimal("lat"))
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, alone.collect()))
