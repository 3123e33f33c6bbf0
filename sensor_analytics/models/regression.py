"""Regression forests that are judged on rows their trees have not seen."""

from __future__ import annotations

from math import exp, factorial

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..session import materialize
from .classify import repeat_rows

TREES = 16
BINS = 64


def relation_features(wide: DataFrame, attrs: list) -> tuple[DataFrame, list[str]]:
    """Rows of a relation whose last attribute is numeric, as ``label`` and a
    vector ``features`` of the others: dates as their number of days, nominal
    values by index, missing numbers as the mean. Text attributes are left out,
    and so are rows without a label. Also gives the names of the features."""
    target = attrs[-1][0]
    named = {f"f_{i}": (name, type_) for i, (name, type_, _) in enumerate(attrs[:-1]) if type_ != "string"}

    def value(name: str, type_: str) -> Column:
        text = F.col(f"`{name}`")
        if type_ == "date":
            return F.unix_date(text.try_cast("date")).cast("double")
        return F.coalesce(text, F.lit("?")) if type_ == "nominal" else parse_decimal(text)

    rows = wide.select("file_name", "row_no", parse_decimal(F.col(f"`{target}`")).alias("label"),
                       *[value(*of).alias(c) for c, of in named.items()]).where(F.col("label").isNotNull())
    numbers = [c for c, (_, type_) in named.items() if type_ != "nominal"]
    means = rows.agg(F.count("*"), *[F.avg(c) for c in numbers]).first()
    rows = rows.fillna({c: mean or 0.0 for c, mean in zip(numbers, means[1:])}) if numbers else rows
    inputs = list(numbers)
    for c in named.keys() - set(numbers) if means[0] else ():
        rows = StringIndexer(inputCol=c, outputCol=f"{c}_i", stringOrderType="alphabetAsc").fit(rows).transform(rows)
        inputs.append(f"{c}_i")
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
    return rows.select("file_name", "row_no", "label", "features"), [named[c.removesuffix("_i")][0] for c in inputs]


def times_drawn(*key: Column | str) -> Column:
    """How often a row is in a sample of the table's size drawn with
    replacement: Poisson distributed, and fixed by the key."""
    share = F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / float(1 << 40)
    steps, total = [], 0.0
    for n in range(8):
        total += exp(-1) / factorial(n)
        steps.append((share >= total).cast("int"))
    return sum(steps[1:], steps[0])


def unseen_estimates(rows: DataFrame, trees: int = TREES, max_depth: int = 8, seed: int = 42) -> DataFrame:
    """Each row's ``label`` and ``predicted``, the mean estimate of the trees
    whose sample lacks the row; null if every sample has it.

    Every tree grows on a sample of its own, drawn with replacement, and looks
    at a random third of the features in each node.
    """
    rows = materialize(rows)
    scored, estimates = rows, []
    for tree in range(trees):
        drawn = times_drawn("file_name", "row_no", F.lit(seed), F.lit(tree))
        sample = repeat_rows(rows.withColumn("times", drawn.cast("double")).where("times > 0"), BINS)
        if sample.isEmpty():
            continue
        model = RandomForestRegressor(numTrees=1, bootstrap=False, featureSubsetStrategy="onethird", weightCol="times",
                                      maxDepth=max_depth, maxBins=BINS, minInstancesPerNode=2, seed=seed + tree,
                                      predictionCol=f"tree_{tree}").fit(sample)
        scored = model.transform(scored)
        estimates.append(F.when(drawn == 0, F.col(f"tree_{tree}")))
    known = F.array_compact(F.array(*estimates)) if estimates else F.array().cast("array<double>")
    mean = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, b: a + b) / F.size(known))
    return scored.select("file_name", F.col("row_no").cast("int"), "label", mean.alias("predicted"))
