"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from sensor_analytics.operators import boxes, daily, summaries
from sensor_analytics.plans import wind as W
from sensor_analytics.sources import regions as regions_src
from sensor_analytics.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_statistics_equal_under_any_partitioning(spark, data_dir):
    rows = W.wind_lines_typed(spark, data_dir).drop("received_at")
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), "random40")
    results = []
    for parts in (1, 3, 17):
        shuffled = rows.repartition(parts)
        spark.conf.set("spark.sql.shuffle.partitions", str(parts + 2))
        try:
            stats = _rows(daily.daily_stats(shuffled))
            assigned = boxes.assign_regions(shuffled.where("speed IS NOT NULL AND day IS NOT NULL"),
                                            regs, bounds="closed")
            summary = _rows(summaries.region_daily_summary(assigned, ["file_name", "line_no"]))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        results.append((stats, summary))
    assert results[0] == results[1] == results[2]
