"""Shards are balanced, complete and stable."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sensor_analytics.llm import sharding


def dealt(rows) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for row in rows.collect():
        found.setdefault(row["shard"], []).append(row["slot"])
    return found


def test_a_hot_key_is_spread_and_slots_have_no_gaps(spark):
    # a third of all rows has one key, and some have none
    keys = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id"))
    rows = spark.range(5003).select(keys.alias("doc_id"), F.lit("kept").alias("row"), F.lit("clash").alias("Shard"))
    found = sharding.assign_shards(rows)
    assert found.columns == ["doc_id", "row", "shard", "slot"]
    shards = dealt(found)
    assert sorted(shards) == list(range(16)) and {len(s) for s in shards.values()} == {312, 313}
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert Counter(r[0] for r in found.select("doc_id").collect()) == Counter(r[0] for r in rows.select("doc_id").collect())


def test_few_rows_move_when_a_shard_is_added(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")

    def moved(headroom: float) -> float:
        before, after = (sharding.assign_shards(rows, shards=n, headroom=headroom).select("doc_id", F.col("shard").alias(f"s{n}"))
                         for n in (16, 17))
        return before.join(after, "doc_id").where("s16 <> s17").count() / 20_000

    # the new shard must get a 17th; dealing by remainder would move nearly all
    assert moved(0.25) < 0.15 and moved(0.0) < 0.35


def test_capacity_holds_with_headroom(spark):
    shards = dealt(sharding.assign_shards(spark.range(4000), key="id", headroom=0.1))
    assert max(len(s) for s in shards.values()) <= 275 and sum(len(s) for s in shards.values()) == 4000


def test_few_or_no_rows(spark):
    assert sharding.assign_shards(spark.range(0), key="id").count() == 0
    assert sorted(len(s) for s in dealt(sharding.assign_shards(spark.range(3), key="id")).values()) == [1, 1, 1]
