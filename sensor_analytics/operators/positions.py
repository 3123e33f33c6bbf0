"""Row positions in a total order without a single-partition window.

A window with no partition (or with one huge partition, such as one ARFF
file holding a third of all lines) runs in one task. Here the rows are
range-sorted across many partitions, each row gets its offset inside its
partition, and per-partition counts (one row per partition) are summed into
starting offsets, so the work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import materialize

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add a 1-based position of every row in the given total order."""
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_off", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    stored = materialize(sorted_df)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    starts = F.broadcast(materialize(starts))
    out = stored.join(starts, "_pid", "left")
    return (out.withColumn(name, (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_off") + 1).cast("long"))
            .drop("_pid", "_off", "_start"))


def rank_within(df: DataFrame, groups: list[str], order: list, name: str = "pos") -> DataFrame:
    """1-based position of each row inside its group, in the given order,
    computed from one global ranking (no per-group window)."""
    ranked = global_rank(df, [*[F.col(g) for g in groups], *order], "_grank")
    firsts = ranked.groupBy(*groups).agg(F.min("_grank").alias("_gfirst"))
    out = ranked.join(firsts, groups, "inner")
    return out.withColumn(name, (F.col("_grank") - F.col("_gfirst") + 1).cast("int")).drop("_grank", "_gfirst")


def frequency_index(df: DataFrame, col: str, index_name: str = "idx") -> DataFrame:
    """Distinct values of ``col`` with their count ``n`` and an index by
    descending count, ties by code-point order of the value's text."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.col("n").desc(), F.col(col).cast("string").asc()], "_r")
    return ranked.withColumn(index_name, (F.col("_r") - 1).cast("int")).drop("_r")


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
