"""Deal documents to shards by a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring, its virtual nodes, and a key
belongs to the first node clockwise from its own place. A shard takes no more
rows than its capacity: what overflows continues clockwise to the next shard
with room. Balance is therefore guaranteed whatever the keys are, and adding a
shard moves few rows besides those that it takes over.

Keys are ranked once along the ring. Only the number of rows at each place of
the ring, a fixed number of places, is needed to plan who takes what; the plan
is a short list of rank ranges, so a place that holds a third of all rows is
split over shards like any other.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.llm.common import with_results
from sensor_analytics.operators.positions import global_rank
from sensor_analytics.sources.tables import table_path

SHARDS = 16
# Places of the ring, and virtual nodes of each shard.
RING = 1 << 16
NODES = 128

RANGE_SCHEMA = "place int, first long, last long, shard int, slot long"


def ring_nodes(shards: int) -> list[tuple[int, int]]:
    """Place and shard of every virtual node, clockwise. Shards keep their
    places however many others there are."""
    places = [(int.from_bytes(blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) % RING, shard)
              for shard in range(shards) for node in range(NODES)]
    return sorted(places)


def capacities(own: np.ndarray, headroom: float) -> np.ndarray:
    """Most rows per shard. Without headroom shards differ by one row at most;
    those that own the most keys take the odd ones."""
    total, shards = int(own.sum()), len(own)
    if headroom:
        return np.full(shards, -int(-total * (1 + headroom) // shards))
    room = np.full(shards, total // shards)
    room[np.argsort(-own, kind="stable")[:total % shards]] += 1
    return room


def plan_ring(counts: dict[int, tuple[int, int]], shards: int, headroom: float = 0.0) -> list[tuple]:
    """Rank ranges and the shard that takes each, with the first slot there.

    ``counts`` gives for each occupied place its first rank and its rows.
    """
    nodes = ring_nodes(shards)
    at = np.searchsorted([place for place, _ in nodes], list(counts)) % len(nodes)
    waiting: list[list[tuple]] = [[] for _ in nodes]
    own = np.zeros(shards, np.int64)
    for node, (place, (first, n)) in sorted(zip(at.tolist(), counts.items())):
        waiting[node].append((place, first, n))
        own[nodes[node][1]] += n
    room, slots, ranges = capacities(own, headroom), np.zeros(shards, np.int64), []

    def take(shard: int, pieces: list[tuple]) -> list[tuple]:
        """Fill the shard from the pieces and return what does not fit."""
        for i, (place, first, n) in enumerate(pieces):
            taken = min(n, int(room[shard] - slots[shard]))
            if taken:
                ranges.append((place, first, first + taken - 1, shard, int(slots[shard])))
                slots[shard] += taken
            if taken < n:
                return [(place, first + taken, n - taken), *pieces[i + 1:]]
        return []

    # every shard serves its own keys first; the rest then moves on clockwise
    for node, (_, shard) in enumerate(nodes):
        waiting[node] = take(shard, waiting[node])
    moving: list[tuple] = []
    for node in [*range(len(nodes)), *range(len(nodes))]:
        moving = take(nodes[node][1], moving) + waiting[node]
        waiting[node] = []
    return ranges


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, headroom: float = 0.0) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot`` (place in the shard,
    without gaps from 0), which replace input columns of these names.

    Without ``headroom`` the shards' row counts differ by one at most. With it,
    a shard holds up to that share more than the mean, and fewer rows move when
    the number of shards changes. Null and repeated keys share a place of the
    ring and are dealt like others; an empty table stays empty. All columns
    travel through a sort, so pass only those that are needed.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(RING)).cast("int")
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), place.alias("place"),
                        F.xxhash64(F.col(key).cast("string")).alias("hash"),
                        F.monotonically_increasing_id().alias("input_order"))
    # the input order only divides rows of one key over the sorting tasks
    ranked = global_rank(keyed, ["place", "hash", "input_order"])
    counts = ranked.groupBy("place").agg(F.min("rank").alias("first"), F.count("*").alias("n")).collect()
    ranges = plan_ring({r.place: (r.first, r.n) for r in counts}, shards, headroom)
    plan = rows.sparkSession.createDataFrame(ranges, RANGE_SCHEMA)
    dealt = ranked.join(F.broadcast(plan), "place").where(F.col("rank").between(F.col("first"), F.col("last")))
    results = dealt.select("row.*", F.struct("shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
                           .alias("_dealt"))
    return with_results(results, {"shard": F.col("_dealt.shard"), "slot": F.col("_dealt.slot")}).drop("_dealt")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every stored document, with the size and checksum of
    its text, to verify shards that were written."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(narrow).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
