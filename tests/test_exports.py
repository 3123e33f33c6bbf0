"""Writers and readers: round trips, header order, idempotent stores."""

from __future__ import annotations

import os
import re

from sensor_analytics.plans import exports as X
from sensor_analytics.plans import wind as W
from sensor_analytics.sinks import files
from sensor_analytics.sources import arff as arff_src


def _fmt(v):
    if v is None:
        return "null"
    return repr(v) if isinstance(v, float) else str(v)


def test_text_export_round_trip(spark, data_dir):
    back = X.enriched_text_export(spark, data_dir)
    got = sorted(r.line for r in back.collect())
    rows = W.daily_enrich(spark, data_dir).select(*X.ENRICHED_COLUMNS).collect()
    want = sorted(",".join(_fmt(v) for v in r) for r in rows)
    assert got == want


def test_summary_csv_round_trip(spark, data_dir):
    back = X.summary_csv_export(spark, data_dir)
    want = W.region_daily_summary(spark, data_dir)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_arff_header_first_and_parse_back(spark, tmp_path):
    # made-up rows with quotes, commas, spaces, accents and missing values
    df = spark.createDataFrame([(1, 2.5, "a b", None), (2, None, "x,y", 3.0), (3, 1.0, "ñandú's", 4.0)],
                               "id int, v double, name string, w double").repartition(3)
    lines = files.arff_lines(df, "demo")
    path = str(tmp_path / "demo_arff")
    files.write_arff(lines, path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    text = []
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as fh:
            text += fh.read().splitlines()
    assert text[0] == "@RELATION demo"
    assert text.index("@DATA") == 5 and all(not t.startswith("@") for t in text[6:])
    stored = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no int, line string")
    vals = arff_src.parse_values(stored).collect()
    by = {(r.row_no, r.attr_name): r for r in vals}
    assert len(vals) == 12
    names = sorted(by[(i, "name")].value for i in (1, 2, 3))
    assert names == sorted(["a b", "x,y", "ñandú's"])
    missing = [r for r in vals if r.attr_name in ("v", "w") and r.value is None]
    assert len(missing) == 2


def test_region_arff_lines_in_day_order(spark, data_dir):
    lines = X.region_arff_export(spark, data_dir).collect()
    by = {}
    for r in lines:
        by.setdefault(r.region_id, []).append((r.line_no, r.line))
    for rid, ls in by.items():
        ls.sort()
        assert ls[0][1] == f"@RELATION region_{rid}"
        assert ls[9][1] == "@DATA"
        days = [int(t.split(",")[2]) for _, t in ls[10:]]
        assert days == sorted(days)
        assert [n for n, _ in ls] == list(range(1, len(ls) + 1))


def test_ingest_rerun_adds_nothing(spark, data_dir):
    first = X.vitals_ingest(spark, data_dir).count()
    again = X.vitals_ingest(spark, data_dir).count()
    assert first == again > 0
    stored = X.wind_lines_ingest(spark, data_dir)
    assert stored.count() == stored.select("file_name", "line_no").distinct().count()


def test_bad_and_valid_lines_partition_keys(spark, data_dir):
    valid = W.wind_lines_valid(spark, data_dir).select("file_name", "line_no")
    bad = W.wind_lines_bad_rows(spark, data_dir).select("file_name", "line_no")
    raw = W.wind_lines_typed(spark, data_dir).select("file_name", "line_no").distinct()
    assert valid.intersect(bad).count() == 0
    assert valid.union(bad).count() == raw.count()


def test_vitals_arff_values_are_in_their_domains(spark, small_dir):
    X.vitals_arff_attributes(spark, small_dir)
    lines = [r.value for r in spark.read.text(X.job_path(spark, small_dir, "vitals_arff")).collect()]

    def values(text):
        return [quoted or plain for quoted, plain in re.findall(r"'((?:[^'\\]|\\.)*)'|([^,]+)", text)]

    types = [line.split(" ", 2)[2] for line in lines if line.startswith("@ATTRIBUTE")]
    domains = [set(values(t[1:-1])) if t.startswith("{") else t for t in types]
    rows = [line for line in lines if not line.startswith("@")]
    assert len(domains) == 19 and any(isinstance(d, set) for d in domains) and rows
    for row in rows:
        found = values(row)
        assert len(found) == 19
        for value, domain in zip(found, domains):
            if value == "?" or domain == "STRING":
                continue
            assert value in domain if isinstance(domain, set) else float(value) is not None


def test_texts_made_beforehand_give_the_same_lines(spark):
    rows = spark.createDataFrame([(1, 0.1 + 0.2), (2, 1e-7), (3, 10.0), (4, None)], "day int, mean double")
    expected = [r.line for r in files.lines_of(rows, ["day", "mean"]).collect()]
    assert [r.line for r in files.lines_of(files.with_texts(rows, ["mean"]), ["day", "mean"]).collect()] == expected
