"""Document quality from histogram gradient-boosted trees over text statistics.

Statistics are computed on whole texts, batch by batch. The trees are
grown from histograms of binned statistics on a bounded labelled sample and
kept as flat arrays, so that a batch of documents walks all trees at once.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.llm.common import with_results
from sensor_analytics.sources.tables import table_path

# Most labelled documents used for training.
TRAINING_ROWS = 20_000
TREES = 40
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.2
PENALTY = 5.0

STATISTICS = ("characters", "words", "word_length", "distinct_words", "symbols", "capitals", "digits",
              "exclamations", "lines", "distinct_lines", "beyond_ascii")


CLASSES = (b"#*$%&|<>", string.ascii_uppercase.encode(), string.digits.encode(), b"!")


def text_statistics(texts: pd.Series) -> np.ndarray:
    """A row of the values named in STATISTICS for each text: logarithms of
    sizes, and shares of the characters, words or lines. All are finite."""
    rows = np.empty((len(texts), len(STATISTICS)))
    for row, text in enumerate(texts):
        data = (text or "").encode()
        words, lines = data.split(), data.split(b"\n")
        size, count = max(1, len(data)), max(1, len(words))
        rows[row] = (np.log1p(len(data)), np.log1p(len(words)), len(data) / count, len(set(words)) / count,
                     *[(len(data) - len(data.translate(None, chars))) / size for chars in CLASSES],
                     np.log1p(len(lines)), len(set(lines)) / len(lines), 1 - len(text or "") / size if data else 0.0)
    return rows


@dataclass
class BoostedTrees:
    """Complete trees of equal depth, flattened: node i has the children
    2i + 1 and 2i + 2; a row goes right where the value exceeds the cut."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Boost trees on log loss; each split is the best cut between bins."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    inner = 2 ** depth - 1
    model = BoostedTrees(float(np.log(rate / (1 - rate))), np.zeros((trees, inner), np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(y), model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f, cuts in enumerate(edges):
                cell = (node - first) * BINS + binned[f]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS)
                left_g, left_h = g.cumsum(1)[:, :len(cuts)], h.cumsum(1)[:, :len(cuts)]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = (left_g ** 2 / (left_h + PENALTY) + (all_g - left_g) ** 2 / (all_h - left_h + PENALTY)
                        - all_g ** 2 / (all_h + PENALTY))
                at = gain.argmax(axis=1) if len(cuts) else np.zeros(width, int)
                better = gain[np.arange(width), at] > best if len(cuts) else np.zeros(width, bool)
                best[better] = gain[np.arange(width), at][better]
                model.feature[tree, first:first + width][better] = f
                model.cut[tree, first:first + width][better] = cuts[at[better]] if len(cuts) else 0
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[tree, node]] > model.cut[tree, node])
        node -= inner
        model.leaf[tree] = LEARNING_RATE * np.bincount(node, slope, inner + 1) / (
            np.bincount(node, weight, inner + 1) + PENALTY)
        total += model.leaf[tree, node]
    return model


def held_out() -> Column:
    """Documents whose labels are never used for training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def train_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit trees on at most ``training_rows`` labelled documents that are not
    held out, chosen by a hash of their id; ``labels`` has ``doc_id`` and
    ``quality``. Without labels every score is one half."""
    chosen = labels.where(~held_out()).select("doc_id", F.col("quality").cast("double")).dropna()
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    measure = F.pandas_udf(lambda texts: pd.Series(list(text_statistics(texts))), "array<double>")
    # the sample has a fixed bound, so it can go to all executors
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", "text").dropDuplicates(["doc_id"])
    sample = sample.select("doc_id", "quality", measure("text").alias("x")).toPandas().sort_values("doc_id")
    if sample.empty:
        return BoostedTrees(0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)))
    return grow_trees(np.stack(sample["x"].map(np.asarray)), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """The documents with ``score``, the probability of good quality (0 to 1).

    Null and empty texts are scored as texts without words; repeated rows get
    equal scores; a result replaces an input column of the same name.
    """
    score = F.pandas_udf(lambda texts: pd.Series(model.probability(text_statistics(texts))), "double")
    return with_results(docs, {"score": score("text")})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document with trees trained on the stored labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = train_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
