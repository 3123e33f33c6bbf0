"""Feature preparation: label encoding, categorical detection, one-hot codes
and a repeatable train/test split, all as distributed DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import shortest_decimal
from ..operators.positions import frequency_index


def label_index(df: DataFrame, label: str) -> DataFrame:
    """Each distinct label as text (shortest decimal for numbers) with its
    count ``n`` and index ``idx``: 0 for the most frequent label, ties by
    code-point order of the text (so '10.5' precedes '9.5')."""
    dtype = dict(df.dtypes)[label]
    text = shortest_decimal(label) if dtype in ("double", "float") else F.col(label).cast("string")
    labels = df.select(text.alias("label"))
    return frequency_index(labels, "label").select("label", "n", "idx")


def category_index(df: DataFrame, features: list[str], max_categories: int = 20) -> DataFrame:
    """For every feature with at most ``max_categories`` distinct values:
    one row per (feature, value) with its category index. 0.0 takes index
    0 when present; the other values follow in ascending order. Features
    with more values stay continuous and give no rows."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    small = counts.where(F.col("_k") <= max_categories).select("feature")
    # at most len(features) rows: safe to broadcast
    kept = pairs.join(F.broadcast(small), "feature", "inner")
    from pyspark.sql import Window
    w = Window.partitionBy("feature").orderBy(F.when(F.col("value") == 0.0, 0).otherwise(1), "value")
    return kept.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("cat"))


def one_hot(df: DataFrame, col: str, idx_name: str, vec_name: str) -> DataFrame:
    """Index ``col`` by descending frequency (ties by code point) and add a
    0/1 array of length m - 1 with a 1 at the index (all zeros for the last
    category)."""
    index = frequency_index(df, col, idx_name).select(col, idx_name)
    m = index.count()
    # the index has one row per category and is small next to the readings
    joined = df.join(F.broadcast(index) if m <= 1_000_000 else index, col, "left")
    if m <= 1:
        vec = F.array().cast("array<double>")
    else:
        vec = F.transform(F.sequence(F.lit(0), F.lit(m - 2)),
                          lambda i: F.when(i == F.col(idx_name), F.lit(1.0)).otherwise(F.lit(0.0)))
    return joined.withColumn(vec_name, F.when(F.col(idx_name).isNotNull(), vec))


def split_side(keys: list[str], seed: int = 42, weights=(0.7, 0.3)) -> F.Column:
    """'train' or 'test' from a hash of the row's key and the seed only, so
    the split is repeatable, independent of partitioning and row order, and
    adding rows never moves existing ones."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    u = F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)
    train_share = weights[0] / (weights[0] + weights[1])
    return F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
