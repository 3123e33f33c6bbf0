"""Toxicity scores from classifier chains over word stems.

Categories are predicted one after the other by linear models. Each model sees
how often a document has known stems, and the probabilities of the categories before it; in
training these probabilities come from models that did not see the document
(out-of-fold), so that later models learn how far to trust them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.llm.common import unused_name, with_results
from sensor_analytics.session import stored
from sensor_analytics.sources.tables import table_path

# Most labelled documents used for training, and stems kept as features.
TRAINING_ROWS = 10_000
FEATURES = 256
FOLDS = 3
STEM_LENGTHS = (3, 4, 5, 6, 8)
THRESHOLD = 0.5

WORD = re.compile(r"[^\W\d_]+")


def stems(text: str | None) -> set[str]:
    """The distinct lower-case words of a text (marked by a final space) and
    their beginnings."""
    words = set(WORD.findall(text.lower())) if text else set()
    return {w + " " for w in words} | {w[:n] for w in words for n in STEM_LENGTHS if len(w) > n}


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; bias last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = probability(x, weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:x.shape[1]] + weights[x.shape[1]:].sum(), -30, 30)))


@dataclass
class ToxicityChain:
    """Stems with their column, and one weight vector per category."""

    categories: list[str]
    columns: dict[str, int] = field(default_factory=dict)
    weights: list[np.ndarray] = field(default_factory=list)

    def matrix(self, texts: pd.Series) -> np.ndarray:
        """Logarithms of how often each stem occurs: a few stray hits weigh
        less than abuse throughout a text."""
        x = np.zeros((len(texts), len(self.columns)))
        beginnings = {stem[:STEM_LENGTHS[0]] for stem in self.columns}
        for row, text in enumerate(texts):
            for word, count in Counter(WORD.findall(text.lower())).items() if text else ():
                if word[:STEM_LENGTHS[0]] in beginnings or word + " " in self.columns:
                    for stem in (word + " ", *(word[:n] for n in STEM_LENGTHS if len(word) > n)):
                        if stem in self.columns:
                            x[row, self.columns[stem]] += count
        return np.log1p(x)

    def fit(self, x: np.ndarray, labels: np.ndarray) -> None:
        fold = np.arange(len(x)) % FOLDS
        for category in range(len(self.categories)):
            y = labels[:, category]
            self.weights.append(fit_linear(x, y))
            unseen = np.empty(len(x))
            for part in range(FOLDS):
                unseen[fold == part] = probability(x[fold == part], fit_linear(x[fold != part], y[fold != part]))
            x = np.hstack([x, unseen[:, None]])

    def score(self, texts: pd.Series) -> np.ndarray:
        x = self.matrix(texts)
        for weights in self.weights:
            x = np.hstack([x, probability(x, weights)[:, None]])
        return x[:, len(self.columns):]


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str],
                training_rows: int = TRAINING_ROWS, features: int = FEATURES) -> ToxicityChain:
    """Fit a chain on at most ``training_rows`` labelled documents, chosen by a
    hash of their id. ``labels`` has ``doc_id`` and a 0/1 column per category;
    rows with nulls are left out. Stems are counted on the executors; the
    driver gets the strongest ones and the sample's feature rows."""
    chosen = labels.select("doc_id", *[F.col(c).cast("double") for c in categories]).dropna()
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    # the sample has a fixed bound, so it can go to all executors
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.dropDuplicates(["doc_id"]), "labelled")
    chain = ToxicityChain(categories)

    means = sample.agg(F.count("*"), *[F.avg(c) for c in categories]).first()
    if not means[0]:
        chain.weights = [np.array([-30.0])] + [np.array([0.0] * i + [-30.0]) for i in range(1, len(categories))]
        return chain
    split = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(stems(t))), "array<string>")
    counted = sample.select(*categories, F.explode(split("text")).alias("stem")).groupBy("stem").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 3")
    strength = F.greatest(F.lit(0.0), *[F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / F.col("n") / mean))
                                        for c, mean in zip(categories, means[1:]) if mean])
    best = counted.orderBy(strength.desc(), "stem").limit(features).select("stem").collect()
    chain.columns = {row["stem"]: i for i, row in enumerate(best)}

    measure = F.pandas_udf(lambda texts: pd.Series(list(chain.matrix(texts))), "array<double>")
    rows = sample.select("doc_id", *categories, measure("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.stack(rows["x"].map(np.asarray))
    chain.fit(x, rows[categories].to_numpy(float))
    return chain


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """The documents with a probability column per category.

    Whole texts are scored; null and empty texts get the probabilities of a
    text without known stems; repeated rows get equal scores; result columns
    replace input columns of the same name.
    """
    schema = ", ".join(f"`{c}` double" for c in chain.categories)
    score = F.pandas_udf(lambda texts: pd.DataFrame(chain.score(texts), columns=chain.categories), schema)
    name = unused_name(docs, "_scores")
    scored = docs.withColumn(name, score(F.coalesce("text", F.lit(""))))
    return with_results(scored, {c: F.col(name)[c] for c in chain.categories}).drop(name)


def toxic_categories(labels: DataFrame) -> DataFrame:
    """Categories from the stored marks: abuse in junk (quality 0), abuse in
    prose (quality 1), and any abuse, which builds on the other two."""
    toxic, good = F.col("toxic"), F.col("quality")
    return labels.select("doc_id", (toxic * (1 - good)).alias("toxic_junk"), (toxic * good).alias("toxic_prose"),
                         toxic.alias("toxic"))


def score_stored(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score documents with a chain trained on the stored labels, which belong
    to the stored documents, whatever part of them is to be scored."""
    labels = toxic_categories(spark.read.parquet(table_path(data_dir, "labels")))
    stored_docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_toxicity(docs, train_chain(stored_docs, labels, [c for c in labels.columns if c != "doc_id"]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document and mark those to reject."""
    scored = score_stored(spark, spark.read.parquet(table_path(data_dir, "documents")), data_dir)
    return scored.select("doc_id", "toxic_junk", "toxic_prose", "toxic", (F.col("toxic") >= THRESHOLD).alias("rejected"))
