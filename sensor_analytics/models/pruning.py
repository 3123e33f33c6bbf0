"""Pruning of classification trees by pessimistic error.

A leaf's errors on its training rows are too few, the more so the fewer rows it
has. The upper confidence limit of its error rate is a fairer estimate. From
the bottom up, a subtree becomes a leaf where that promises no more errors.
"""

from __future__ import annotations

from math import sqrt
from statistics import NormalDist

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import SparkSession

from ..session import scratch_path


def pessimistic_errors(rows: float, errors: float, confidence: float) -> float:
    """Upper limit of the expected errors among ``rows`` rows of which
    ``errors`` were wrong: the true rate exceeds it with the probability
    ``confidence`` only."""
    none = rows * (1 - confidence ** (1 / rows))
    if errors < 1:  # exact without errors, and even steps up to the first
        return none if errors == 0 else none + errors * (pessimistic_errors(rows, 1, confidence) - none)
    if errors + 0.5 >= rows:
        return rows
    z, rate = NormalDist().inv_cdf(1 - confidence), (errors + 0.5) / rows
    spread = z * sqrt(rate * (1 - rate) / rows + (z / rows) ** 2 / 4)
    return rows * (rate + z * z / (2 * rows) + spread) / (1 + z * z / rows)


def prune(nodes: dict[int, tuple[list[float], int, int]], confidence: float) -> list[int]:
    """The class that each leaf predicts after pruning, leaves from left to
    right. ``nodes`` gives for each node id the rows per class and the ids of
    its children, negative for a leaf; the root is node 0."""
    def visit(node: int) -> tuple[float, list[int]]:
        counts, left, right = nodes[node]
        rows, most = sum(counts), max(counts)
        own = pessimistic_errors(rows, rows - most, confidence) if rows else 0.0
        if left < 0:
            return own, [counts.index(most)]
        (left_errors, left_classes), (right_errors, right_classes) = visit(left), visit(right)
        classes = left_classes + right_classes
        if own <= left_errors + right_errors:
            return own, [counts.index(most)] * len(classes)
        return left_errors + right_errors, classes

    return visit(0)[1]


def pruned_classes(spark: SparkSession, model: DecisionTreeClassificationModel, confidence: float,
                   copies: int = 1) -> list[int]:
    """The class of each leaf of a fitted tree after pruning, by leaf index.
    ``copies`` says how often each training row was repeated for the fit. Only
    the tree's nodes, whose number its depth bounds, reach the driver."""
    path = scratch_path(spark, "tree")
    model.save(path)
    rows = spark.read.parquet(f"{path}/data").collect()
    return prune({r["id"]: ([n / copies for n in r["impurityStats"]], r["leftChild"], r["rightChild"]) for r in rows},
                 confidence)
