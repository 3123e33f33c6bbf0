"""Remove every byte run that the corpus has more than once.

A position counts as repeated when the ``length`` bytes that start there also
start somewhere else. Only positions that can have a partner are compared: of
the shorter strings inside each such run, the one with the smallest hash is
its anchor, and equal runs have equal anchors. Neighbouring runs with the same
anchor travel as one stretch of text. Stretches that occur twice are settled
by counting them; the rest are compared by suffix arrays, one group of anchors
at a time: each batch of stretches gets a suffix array, is merge-scanned
against the arrays already there, and arrays of equal size are merged, so that
a suffix is rewritten a logarithmic number of times only. Suffixes are ordered
by a 64-bit hash of their first ``length`` bytes, which is all that matters.

An anchor with very many different surroundings would not fit in one task. Its
suffix hashes are counted by a distributed aggregate instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensor_analytics.session import stored
from sensor_analytics.sources.tables import table_path

LENGTH = 400
# Stretches per suffix array, per group compared in one task, and most of one
# anchor in such a group.
BATCH = 500
GROUP = 5000
COMMON = 20_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Places in a text of any size fit.
PLACE_BITS = np.uint64(31)
# Hashes of single bytes. With the bytes themselves, changes of neighbouring
# bytes could cancel out.
BYTE_HASHES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position, by doubling."""
    if len(data) < length:
        return np.zeros(0, np.uint64)

    def join(hashes: np.ndarray, ahead: int) -> np.ndarray:
        left = hashes[:-ahead]
        return (left ^ (left >> np.uint64(31))) * MULTIPLIER + hashes[ahead:]

    hashes, size = BYTE_HASHES[data], 1
    while 2 * size <= length:
        hashes, size = join(hashes, size), 2 * size
    return join(hashes, length - size) if size < length else hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:size - width], values[width - size:]) if size < width else values


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of each group of neighbouring runs
    that share an anchor; together they cover every start."""
    short = length // 2
    hashes = window_hashes(data, short)
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    mask = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    mixed = (hashes ^ (hashes >> np.uint64(29))) * MULTIPLIER
    lowest = sliding_minimum((mixed & ~mask) | (np.arange(len(hashes), dtype=np.uint64) & mask), length - short + 1)
    first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    anchor = first + ((lowest[first] - first.astype(np.uint64)) & mask).astype(np.int64)
    return hashes[anchor], first, np.r_[first[1:], len(lowest)] - 1


class SuffixIndex:
    """Suffix arrays of growing size over batches of suffix hashes."""

    def __init__(self, total: int):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(total, bool)

    def add(self, hashes: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        same = hashes[1:] == hashes[:-1]
        self.repeated[places[1:][same]] = self.repeated[places[:-1][same]] = True
        for known, known_places in self.levels:
            for a, a_places, b in ((hashes, places, known), (known, known_places, hashes)):
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                self.repeated[a_places[b[at] == a]] = True
        self.levels.append((hashes, places))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, a_places), (b, b_places) = self.levels.pop(), self.levels.pop()
            merged = np.concatenate([a, b])
            order = np.argsort(merged, kind="stable")
            self.levels.append((merged[order], np.concatenate([a_places, b_places])[order]))


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def compare_stretches(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated starts inside distinct stretches, relative to each stretch."""
    hashes = [window_hashes(np.frombuffer(text, np.uint8), length) for text in group["bytes"]]
    bounds = np.r_[0, np.cumsum([len(h) for h in hashes])]
    index = SuffixIndex(int(bounds[-1]))
    for at in range(0, len(hashes), BATCH):
        part = hashes[at:at + BATCH]
        index.add(np.concatenate(part), np.arange(bounds[at], bounds[at + len(part)]))
    found = []
    for anchor, content, start, stop in zip(group["anchor"], group["content"], bounds, bounds[1:]):
        found += [(anchor, content, int(a), int(b)) for a, b in zip(*runs_of(index.repeated[start:stop]))]
    return pd.DataFrame(found, columns=["anchor", "content", "first", "last"])


def count_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """What :func:`compare_stretches` finds, for anchors of any size: suffix
    hashes are counted over all tasks, and neighbouring repeats are joined."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at:at + BATCH]
                hashes = [window_hashes(np.frombuffer(text, np.uint8), length) for text in part["bytes"]]
                sizes = [len(h) for h in hashes]
                yield pd.DataFrame({"anchor": np.repeat(part["anchor"].to_numpy(), sizes),
                                    "content": np.repeat(part["content"].to_numpy(), sizes),
                                    "at": np.concatenate([np.arange(n) for n in sizes]),
                                    "suffix": np.concatenate(hashes).view(np.int64)})

    suffixes = texts.select("anchor", "content", "bytes").mapInPandas(
        explode, "anchor long, content long, at int, suffix long")
    twice = suffixes.groupBy("anchor", "suffix").count().where("count > 1")
    repeated = suffixes.join(twice, ["anchor", "suffix"], "left_semi")
    run = F.col("at") - F.row_number().over(Window.partitionBy("anchor", "content").orderBy("at"))
    return repeated.withColumn("run", run).groupBy("anchor", "content", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last")).drop("run")


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.

    A byte goes if any string of ``length`` bytes over it starts anywhere else
    in the table, in the same document too; all copies go. Texts are UTF-8
    bytes; null is empty; a repeated row is another place of its text. Anchors
    with more than ``common`` surroundings are counted instead of compared in
    one task, with equal results.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63))).alias("id"),
                        F.xxhash64("text").alias("hash"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                parts = []
                for key, text_hash, text in batch.iloc[at:at + 500].itertuples(index=False):
                    anchor, first, last = stretches(np.frombuffer(text, np.uint8), length)
                    content = [xxhash.xxh64_intdigest(text[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                    parts.append(pd.DataFrame({
                        "id": key, "hash": text_hash, "anchor": anchor.view(np.int64),
                        "content": np.array(content, np.uint64).view(np.int64), "first": first, "last": last}))
                yield pd.concat(parts)

    places = keyed.select("id", "hash", "bytes").mapInPandas(
        cut, "id long, hash long, anchor long, content long, first int, last int")
    places = stored(places, "stretches")
    contents = places.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "hash", "first", "last")).alias("place"))
    shared = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("places")).where("places > 1")
    contents = stored(contents.join(shared, "anchor"), "contents")

    # a stretch that occurs twice is repeated from end to end
    whole = contents.where("n > 1").select("anchor", "content", F.lit(0).alias("first"),
                                           (F.col("place.last") - F.col("place.first")).alias("last"))
    open_places = contents.where("contents > 1").select(
        "anchor", "content", "place.*", (F.col("contents") > common).alias("common"))
    groups = max(1, open_places.count() // GROUP)
    texts = keyed.select("id", "hash", "bytes").join(
        open_places.groupBy("id", "hash").agg(F.collect_list(
            F.struct("anchor", "content", "first", "last", "common")).alias("found")), ["id", "hash"])
    texts = texts.select("bytes", F.explode("found").alias("f")).select(
        "f.anchor", "f.content", "f.common", F.expr("substring(bytes, f.first + 1, f.last - f.first + " + str(length) + ")")
        .alias("bytes"), F.pmod("f.anchor", F.lit(groups)).alias("group"))
    # rows that repeat a document bring its stretches twice
    texts = texts.groupBy("common", "group", "anchor", "content").agg(F.first("bytes").alias("bytes"))
    partly = texts.where("not common").groupBy("group").applyInPandas(
        lambda group: compare_stretches(group, length), "anchor long, content long, first int, last int")
    if open_places.where("common").limit(1).count():
        partly = partly.union(count_suffixes(texts.where("common"), length))

    repeated = whole.union(partly).withColumnsRenamed({"first": "a", "last": "b"})
    removed = places.join(repeated, ["anchor", "content"]).groupBy("id", "hash").agg(
        F.collect_set(F.struct((F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b")).alias("b")))
        .alias("runs"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["bytes"], batch["runs"]):
                edges = np.zeros(len(text) + 1, np.int64)
                for run in runs if runs is not None else ():
                    edges[run["a"]] += 1
                    edges[run["b"] + length] -= 1
                gone = edges.cumsum()[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else bytes(text)
                rows.append((doc_id, len(text), int(gone.sum()), len(runs_of(gone)[0]), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype(
                {"doc_id": "Int64"})

    return keyed.join(removed, ["id", "hash"], "left").select(F.col("doc_id").cast("long"), "bytes", "runs").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every stored document: counts, checksum and text. A
    character that was cut in two shows as a replacement character."""
    found = remove_repeated_bytes(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
