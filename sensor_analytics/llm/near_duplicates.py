"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint is the bitwise majority of its shingle hashes.
Distinct fingerprints are split by a vantage-point tree: each node divides its
fingerprints by Hamming distance to a vantage point, and those so near the
border that a partner may lie beyond it go to both sides (the triangle
inequality proves that no other pair can straddle it). The top of the tree is
built from a bounded sample and deals fingerprints to shards; each shard grows
its own subtree and compares exactly inside its leaves. Copies share one
fingerprint and are compared once, however many they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.llm.common import unused_name
from sensor_analytics.session import stored
from sensor_analytics.operators.components import connected_components
from sensor_analytics.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints that a shard should hold, sampled fingerprints per shard, and
# fingerprints compared with each other in a leaf.
SHARD_SIZE = 4096
SAMPLE_PER_SHARD = 16
LEAF_SIZE = 512


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included;
    0 without words. A text with fewer words is one shingle."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]][: max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + 65536], ends[at:at + 65536])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * votes > len(starts))
    return int(majority.view(">i8")[0])


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def split(values: np.ndarray, salt: int) -> tuple[np.uint64, int]:
    """A vantage point, and the radius that halves the values around it."""
    vantage = values[(salt * 7919) % len(values)]
    return vantage, int(np.median(distance(values, vantage)))


def count_splits(count: int) -> int:
    """Splits above the shards for ``count`` fingerprints. Shards hold about
    SHARD_SIZE each; once there are as many shards as that, their number and
    their size both grow with the square root of the count, and so does the
    sample that the tree is built from."""
    return max(0, math.ceil(min(math.log2(max(1, count) / SHARD_SIZE), math.log2(max(1, count)) / 2)))


def grow_tree(sample: np.ndarray, splits: int) -> np.ndarray:
    """Nodes of a complete tree, root first: vantage points and their radii."""
    nodes, level = [], [sample]
    for _ in range(splits):
        below = []
        for values in level:
            vantage, radius = split(values, len(nodes)) if len(values) else (np.uint64(0), 32)
            near = distance(values, vantage) <= radius
            nodes.append((vantage, radius))
            below += [values[near], values[~near]]
        level = below
    return np.array(nodes, np.uint64).reshape(-1, 2)


def deal(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and shards of the values; those near a border go to both sides."""
    vantages, radii = nodes[:, 0], nodes[:, 1].astype(int)
    rows, at = np.arange(len(values)), np.zeros(len(values), int)
    for _ in range(len(nodes).bit_length()):
        beyond = distance(values[rows], vantages[at]).astype(int) - radii[at]
        near, far = beyond <= 0, beyond > -max_bits
        rows = np.concatenate([rows[near], rows[far]])
        at = np.concatenate([2 * at[near] + 1, 2 * at[far] + 2])
    return rows, at - len(nodes)


def leaf_links(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect the values as all near pairs would, fewer than one
    for each value: (value, smallest value of its group)."""
    labels = np.arange(len(values))
    while True:
        new = labels.copy()
        for at in range(0, len(values), LEAF_SIZE):
            near = distance(values[at:at + LEAF_SIZE, None], values[None, :]) <= max_bits
            new[at:at + LEAF_SIZE] = np.where(near, labels[None, :], len(values)).min(axis=1)
        new = new[new]
        if (new == labels).all():
            linked = labels != np.arange(len(values))
            return np.stack([values[linked], values[labels[linked]]], axis=1)
        labels = new


def shard_links(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Search one shard with a subtree of its own."""
    found, todo = [], [(np.unique(values), 0)]
    while todo:
        part, depth = todo.pop()
        if len(part) > LEAF_SIZE:
            vantage, radius = split(part, depth)
            d = distance(part, vantage)
            near, far = part[d <= radius], part[d > radius - max_bits]
            if max(len(near), len(far)) < 0.9 * len(part):
                todo += [(near, depth + 1), (far, depth + 1)]
                continue
        found.append(leaf_links(part, max_bits))
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.uint64)


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints (column
    ``fingerprint``) exactly as all pairs within ``max_bits`` would."""
    splits = count_splits(values.count())
    nodes = np.empty((0, 2), np.uint64)
    if splits:
        sample = values.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_PER_SHARD << splits).toPandas()
        nodes = grow_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), splits)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            rows, shards = deal(own.view(np.uint64), nodes, max_bits)
            yield pd.DataFrame({"shard": shards, "fingerprint": own[rows]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        links = shard_links(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    return (values.select("fingerprint").mapInPandas(to_shards, "shard long, fingerprint long")
            .groupBy("shard").applyInPandas(search, "a long, b long"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint``
    (signed 64-bit), ``component_id``, the smallest doc_id reachable over
    fingerprints that differ in at most ``max_bits`` bits, and ``root``, a
    fingerprint that tells the group from all others. Component ids do not:
    ids can be null, or repeated with other texts.

    Null, empty and blank texts share fingerprint 0. Repeated rows stay
    repeated. A null doc_id keeps its row; a group of null ids alone has a
    null component. Other columns are ignored.
    """
    hashed = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64"), "long")
    prints = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                                hashed(F.coalesce("text", F.lit(""))).alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = connected_components(near_links(classes, max_bits))
    linked = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(smallest, "root").select("fingerprint", "component_id", "root"),
                       "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, all
    columns kept. A repeated row counts as a copy of itself and stays once;
    documents without an id go only where their group has another."""
    groups = group_near_duplicates(docs, shingle_words, max_bits)
    kept_id, kept_hash = unused_name(docs, "kept_id"), unused_name(docs, "kept_hash")
    kept = groups.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias(kept_id),
        F.col("text_hash").alias(kept_hash))).alias("kept")).select(f"kept.{kept_id}", f"kept.{kept_hash}")
    found = docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col(kept_id))
                      & (F.xxhash64("text") == F.col(kept_hash)), "left_semi")
    repeated = groups.groupBy("doc_id", "text_hash").count().where("count > 1").limit(1).count()
    return found.dropDuplicates(["doc_id", "text"]) if repeated else found


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all stored documents by near-identical wording."""
    groups = group_near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
