"""Find benchmark passages inside training documents by winnowing.

Texts are hashed in runs of a few words. Of the runs inside every window of
benchmark length, the one with the smallest hash is the window's fingerprint,
so a passage shared by both sides always has a fingerprint in common.
Documents and benchmark are joined on fingerprints, and each hit is extended
word by word in both directions to tell which windows really occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.llm.common import let, letter_words, row_key, unused_name, with_results
from sensor_analytics.sources.tables import table_path

WINDOW_WORDS = 13
RUN_WORDS = 5


def _marks(words: Column, run: int, last: Column) -> Column:
    """For each run of ``run`` words that starts at 0..last, its hash in the
    upper and its start in the lower half of a long."""
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(
        F.xxhash64(F.slice(words, i + 1, F.lit(run))), 32).bitwiseOR(i.cast("long")))).otherwise(
            F.array().cast("array<long>"))


def fingerprints(words: Column, window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> Column:
    """The marks (see ``_marks``) that are smallest in some window, the first
    on ties; none for texts shorter than a window."""
    span = window - run + 1
    marks = _marks(words, run, F.when(F.size(words) >= window, F.size(words) - run).otherwise(-1))
    return let(marks, lambda m: F.when(F.size(m) > 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(m) - span + 1), lambda i: F.array_min(F.slice(m, i, F.lit(span))))))
        .otherwise(m))


def _seeds(marks: Column, length: int) -> Column:
    """Marks as join keys: window length, hash and start."""
    return F.transform(marks, lambda m: F.struct(
        F.lit(length).alias("length"), F.shiftright(m, 32).alias("hash"),
        m.bitwiseAND(0xFFFFFFFF).cast("int").alias("at")))


def benchmark_seeds(benchmark: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """Fingerprints of the benchmark with the words around each, as far as a
    window around it can reach, and the items that have this very context."""
    items = benchmark.select("item_id", letter_words("text").alias("words")).where(F.size("words") > 0)
    items = items.groupBy("words").agg(F.collect_set("item_id").alias("items"))
    size = F.size("words")
    long = items.where(size >= window).select(
        "items", "words", F.explode(_seeds(fingerprints(F.col("words"), window, run), window)).alias("seed"))
    reach = window - run
    first = F.greatest(F.col("seed.at") - reach, F.lit(0))
    long = long.select("items", "seed.length", "seed.hash", (F.col("seed.at") - first).alias("lead"),
                       F.slice("words", first + 1, F.col("seed.at") - first + run + reach).alias("context"))
    short = items.where(size < window).select(
        "items", size.alias("length"), F.shiftright(F.shiftleft(F.xxhash64("words"), 32), 32).alias("hash"),
        F.lit(0).alias("lead"), F.col("words").alias("context"))
    return long.union(short).groupBy("length", "hash", "lead", "context").agg(
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def _extended(words: Column, hit: Column) -> Column:
    """The stretch of equal words around a hit: ``start``, ``stop``, whether
    it holds a whole window, and the items."""
    lead = hit["lead"]
    return let(F.transform(hit["context"], lambda w, j: F.get(words, hit["at"] - lead + j).eqNullSafe(w)),
               lambda same: let(F.struct(
                   _run_of_true(F.reverse(F.slice(same, F.lit(1), lead))).alias("left"),
                   _run_of_true(F.slice(same, lead + 1, F.size(same))).alias("right")), lambda n: F.struct(
                       (hit["at"] - n["left"]).alias("start"), (hit["at"] + n["right"]).alias("stop"),
                       (n["left"] + n["right"] >= hit["length"]).alias("whole"), hit["items"].alias("items"))))


def _run_of_true(flags: Column) -> Column:
    stop = F.array_position(flags, F.lit(False)).cast("int")
    return F.when(stop > 0, stop - 1).otherwise(F.size(flags))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       run: int = RUN_WORDS) -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` (words inside any benchmark
    window), ``item_ids`` (items with such windows, as sorted strings) and
    ``contaminated``: at least one word in twenty is hit.

    A window is ``window`` consecutive words of an item, or the whole item if
    it is shorter. Null and wordless texts are clean on either side, repeated
    rows get equal results, null item ids are not listed, and result columns
    replace input columns of the same name.
    """
    seeds = benchmark_seeds(benchmark, window, run)
    shorter = [r[0] for r in seeds.where(F.col("length") < window).select("length").distinct().collect()]
    hits = docs.select(row_key().alias("key"), F.explode(let(letter_words("text"), lambda w: F.concat(
        _seeds(fingerprints(w, window, run), window),
        *[_seeds(_marks(w, n, F.size(w) - n), n) for n in shorter]))).alias("seed"))
    hits = hits.select("key", "seed.*").join(seeds, ["length", "hash"]).groupBy("key").agg(
        F.collect_set(F.struct("at", "length", "lead", "context", "items")).alias("hits"))
    key, own_hits, spans_found = (unused_name(docs, name) for name in ("_row_key", "_hits", "_found"))
    found = docs.withColumn(key, row_key()).join(
        hits.select(F.col("key").alias(key), F.col("hits").alias(own_hits)), key, "left")
    result = let(letter_words("text"), lambda words: let(
        F.filter(F.transform(F.coalesce(own_hits, F.array()), lambda hit: _extended(words, hit)),
                 lambda s: s["whole"]),
        lambda spans: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.transform(
                spans, lambda s: F.sequence(s["start"], s["stop"] - 1))))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.transform(
                spans, lambda s: s["items"].cast("array<string>")))))).alias("item_ids"))))
    found = found.withColumn(spans_found, result)
    n_words, n_hit = F.col(spans_found)["n_words"], F.col(spans_found)["n_hit"]
    return with_results(found, {
        "n_words": n_words, "n_hit": n_hit, "item_ids": F.col(spans_found)["item_ids"],
        "contaminated": (n_hit > 0) & (20 * n_hit >= n_words)}).drop(key, own_hits, spans_found)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every stored document how much of it is benchmark text."""
    found = find_contamination(spark.read.parquet(table_path(data_dir, "documents")),
                               spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
