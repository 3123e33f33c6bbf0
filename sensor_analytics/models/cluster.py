"""Clustering: k-means on scaled numeric attributes with optional nominal
attributes (k-prototypes: squared distance plus 1 per nominal mismatch,
mean and mode centres), MLlib k-means, and cluster quality measures.

The mixed algorithm runs Lloyd rounds as DataFrame jobs over a
checkpointed, imputed and scaled table: in each round, tasks assign batches of
rows to their nearest of ``k`` centres and add up the members' values, and one
grouped aggregation makes the new centres of these sums. Only the ``k`` centres
travel to the driver between rounds. Several clusterings share their rounds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, spread

# Counts of nominal values that a task holds before it passes them on.
COUNTED_VALUES = 200_000


@dataclass
class Clustering:
    assigned: DataFrame          # keys, scaled/imputed attributes, cluster
    centres: list                # [(numeric values scaled, nominal values)] per cluster id
    mins: list                   # per numeric attribute: (min, max) used for scaling
    numeric: list
    nominal: list
    rounds: int


def _sql_double(v) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)" if v is not None else "CAST(NULL AS DOUBLE)"


def _sql_string(v) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _distance_sql(numeric: list[str], nominal: list[str], centre) -> str:
    """Squared distance to one centre plus 1 per nominal mismatch, as SQL
    text (one expression parsed once, instead of hundreds of small column
    objects built one by one)."""
    nums, noms = centre
    terms = [f"POW(`{c}` - {_sql_double(v)}, 2)" for c, v in zip(numeric, nums)]
    terms += [f"(CASE WHEN `{c}` <=> {_sql_string(v)} THEN 0.0D ELSE 1.0D END)" for c, v in zip(nominal, noms)]
    return " + ".join(terms) if terms else "0.0D"


def _assign(df: DataFrame, numeric, nominal, centres) -> Column:
    """Index of the nearest centre, ties to the lowest index."""
    dists = ", ".join(f"named_struct('d', {_distance_sql(numeric, nominal, c)}, 'i', {i})"
                      for i, c in enumerate(centres))
    return F.expr(f"array_min(array({dists})).i")


def prepare(df: DataFrame, keys: list[str], numeric: list[str], nominal: list[str]) -> tuple[DataFrame, list]:
    """Impute (numeric mean, nominal mode with ties to the smallest text)
    and min-max scale numeric attributes over all rows (a constant column
    scales to 0). Returns the checkpointed table and the (min, max) pairs."""
    aggs = []
    for c in numeric:
        aggs += [F.avg(c).alias(f"avg_{c}"), F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    for c in nominal:
        aggs.append(F.mode(c, True).alias(f"mode_{c}"))
    stats = df.agg(*aggs).first() if aggs else None
    cols = [*keys]
    bounds = []
    for c in numeric:
        mean, lo, hi = stats[f"avg_{c}"], stats[f"min_{c}"], stats[f"max_{c}"]
        imputed = F.coalesce(F.col(c).cast("double"), F.lit(mean).cast("double"))
        span = (hi - lo) if (hi is not None and lo is not None) else 0.0
        scaled = ((imputed - F.lit(lo)) / F.lit(span)) if span and span > 0 else F.lit(0.0)
        cols.append(scaled.alias(c))
        bounds.append((lo, hi))
    for c in nominal:
        cols.append(F.coalesce(F.col(c), F.lit(stats[f"mode_{c}"])).alias(c))
    return materialize(df.select(*cols)), bounds


def _nearest_distance(numeric, nominal, centres) -> Column:
    return F.expr("array_min(array(" + ", ".join(_distance_sql(numeric, nominal, c) for c in centres) + "))")


def _farthest(prepared: DataFrame, numeric, nominal, centres) -> tuple | None:
    """The attributes of the row farthest from its nearest centre; None when
    every row is a centre."""
    attrs = [*numeric, *nominal]
    far = prepared.agg(F.max(F.struct(_nearest_distance(numeric, nominal, centres).alias("_d"), *attrs))).first()[0]
    return ([far[c] for c in numeric], [far[c] for c in nominal]) if far and far["_d"] > 0 else None


def spread_centres(prepared: DataFrame, numeric, nominal, k: int, seed: int = 1) -> list:
    """Up to k starting centres far from each other: first the attribute
    vector with the smallest hash, then again and again the row farthest from
    all chosen ones, one pass over the table each. Groups that lie far apart
    all get a centre, which random starts often miss."""
    attrs = [*numeric, *nominal]
    first = prepared.select(*attrs).orderBy(F.xxhash64(*attrs, F.lit(seed)), *attrs).limit(1).collect()
    centres = [([r[c] for c in numeric], [r[c] for c in nominal]) for r in first]
    while centres and len(centres) < k:
        far = _farthest(prepared, numeric, nominal, centres)
        if far is None:
            break
        centres.append(far)
    return centres


def sampled_centres(prepared: DataFrame, numeric, nominal, k: int, seed: int = 1, passes: int = 4) -> list:
    """Up to k starting centres by oversampling in parallel.

    Each pass draws about 2k rows, with a chance in proportion to the distance
    from what was drawn before. Every candidate then counts the rows nearest to
    it, and of these few candidates the k that cover the rows best are taken
    one by one. Single outliers weigh little, unlike in :func:`spread_centres`.
    """
    attrs = [*numeric, *nominal]
    candidates = spread_centres(prepared, numeric, nominal, 1, seed)
    for number in range(passes if candidates else 0):
        distance = _nearest_distance(numeric, nominal, candidates)
        total = prepared.agg(F.sum(distance)).first()[0]
        if not total:
            break
        chance = F.pmod(F.xxhash64(*attrs, F.lit(seed), F.lit(number)), F.lit(1 << 40)) / float(1 << 40)
        drawn = prepared.where(chance < distance * (2 * k / total)).select(*attrs).distinct().collect()
        candidates += [([r[c] for c in numeric], [r[c] for c in nominal]) for r in drawn]
    counts = prepared.groupBy(_assign(prepared, numeric, nominal, candidates).alias("i")).count() if candidates else None
    weights = np.zeros(len(candidates))
    for row in counts.collect() if candidates else ():
        weights[row["i"]] = row["count"]
    apart = np.array([[sum((x - y) ** 2 for x, y in zip(a, b)) + sum(x != y for x, y in zip(m, n))
                       for b, n in candidates] for a, m in candidates]).reshape(len(candidates), -1)
    chosen, nearest = [], np.full(len(candidates), np.inf)
    while len(chosen) < min(k, len(candidates)) and (nearest > 0).any():
        best = int((np.minimum(apart, nearest) @ weights).argmin())
        nearest = np.minimum(nearest, apart[best])
        chosen.append(candidates[best])
    return chosen


def _nearest(columns: list[np.ndarray], named: list[tuple[np.ndarray, list]], centres: list) -> np.ndarray:
    """Index of each row's nearest centre, ties to the lowest, as :func:`_assign`
    finds it. ``named`` holds codes and their values per nominal attribute."""
    nearest = np.zeros(len(columns[0] if columns else named[0][0]), np.int64)
    best = np.full(len(nearest), np.inf)
    for i, (nums, noms) in enumerate(centres):
        distance = np.zeros(len(nearest))
        for column, value in zip(columns, nums):
            apart = column - value
            distance += apart * apart
        for (codes, values), value in zip(named, noms):
            distance += np.array([v != value for v in values], float)[codes]
        closer = distance < best
        nearest[closer], best[closer] = i, distance[closer]
    return nearest


def _member_totals(prepared: DataFrame, numeric, nominal, runs: list[list]) -> DataFrame:
    """For each of several sets of centres (``run``) and each cluster and
    attribute: the members' number ``n`` and ``total`` or, if nominal, how many
    have each ``value``; one row or more per task."""
    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["run", "cluster", "attribute", "value", "n", "total"]
        sums = [np.zeros((len(numeric) + 1, len(centres))) for centres in runs]
        counts = Counter()
        for batch in batches:
            columns = [batch[c].to_numpy(float) for c in numeric]
            named = []
            for c in nominal:
                codes, values = pd.factorize(batch[c], use_na_sentinel=False)
                named.append((codes, [None if pd.isna(v) else v for v in values]))
            for run, centres in enumerate(runs):
                nearest = _nearest(columns, named, centres)
                for total, weights in zip(sums[run], [None, *columns]):
                    total += np.bincount(nearest, weights, len(centres))
                for place, (codes, values) in enumerate(named, len(numeric)):
                    pairs, n = np.unique(nearest * len(values) + codes, return_counts=True)
                    for pair, members in zip(pairs.tolist(), n.tolist()):
                        counts[run, pair // len(values), place, values[pair % len(values)]] += members
            if len(counts) > COUNTED_VALUES:
                yield pd.DataFrame([(*key, n, None) for key, n in counts.items()], columns=names)
                counts.clear()
        rows = [(*key, n, None) for key, n in counts.items()]
        for run, (sizes, *columns) in enumerate(sums):
            rows += [(run, i, place, None, int(sizes[i]), column[i]) for place, column in enumerate(columns)
                     for i in np.flatnonzero(sizes).tolist()]
        yield pd.DataFrame(rows, columns=names)

    return prepared.select(*numeric, *nominal).mapInPandas(
        totals, "run int, cluster int, attribute int, value string, n long, total double")


def _next_centres(prepared: DataFrame, numeric, nominal, runs: list[list]) -> tuple[list[list], list[list[int]]]:
    """The members' means and modes, and their numbers, for several sets of
    centres, in one pass over the table. An empty cluster keeps its centre."""
    cell = ["run", "cluster", "attribute"]
    # all parts of a cell come together at once, so neither grouping moves them again
    values = _member_totals(prepared, numeric, nominal, runs).repartition(*cell).groupBy(*cell, "value").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = values.groupBy(*cell).agg((F.sum("total") / F.sum("n")).alias("mean"),
                                      F.sum("n").alias("n"),
                                      F.min(F.struct(-F.col("n"), "value"))["value"].alias("mode")).collect()
    new = [[([*nums], [*noms]) for nums, noms in centres] for centres in runs]
    sizes = [[0] * len(centres) for centres in runs]
    for r in found:  # one row per cluster and attribute
        nums, noms = new[r["run"]][r["cluster"]]
        sizes[r["run"]][r["cluster"]] = r["n"]
        if r["attribute"] < len(numeric):
            nums[r["attribute"]] = r["mean"]
        else:
            noms[r["attribute"] - len(numeric)] = r["mode"]
    return new, sizes


def _recompute(prepared: DataFrame, numeric, nominal, centres: list) -> tuple[list, list]:
    """:func:`_next_centres` for one set of centres."""
    new, sizes = _next_centres(prepared, numeric, nominal, [centres])
    return new[0], sizes[0]


def _same(a: list, b: list, tol: float = 1e-12) -> bool:
    for (an, am), (bn, bm) in zip(a, b):
        if am != bm:
            return False
        for x, y in zip(an, bn):
            if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                return False
    return True


def settle_all(prepared: DataFrame, numeric, nominal, starts: list[list], max_rounds: int = 1000) -> tuple[list[list], int]:
    """Lloyd rounds until each of several sets of centres is a fixed point, and
    the number of rounds; an error after ``max_rounds`` without one. A round is
    one pass over the table for all sets that still move."""
    found, moving = list(starts), [i for i, centres in enumerate(starts) if centres]
    rows = spread(prepared.select(*numeric, *nominal)).persist()
    try:
        for rounds in range(1, max_rounds + 1):
            new = _next_centres(rows, numeric, nominal, [found[i] for i in moving])[0] if moving else []
            settled = [_same(centres, found[i]) for i, centres in zip(moving, new)]
            for i, centres in zip(moving, new):
                found[i] = centres
            moving = [i for i, done in zip(moving, settled) if not done]
            if not moving:
                return found, rounds
    finally:
        rows.unpersist()
    raise RuntimeError(f"no fixed point after {max_rounds} rounds")


def settle(prepared: DataFrame, numeric, nominal, centres: list, max_rounds: int = 1000) -> tuple[list, int]:
    """:func:`settle_all` for one set of centres."""
    found, rounds = settle_all(prepared, numeric, nominal, [centres], max_rounds)
    return found[0], rounds


def kprototypes(df: DataFrame, keys: list[str], numeric: list[str], nominal: list[str], k: int,
                seed: int = 1, max_rounds: int = 1000) -> Clustering:
    """At most k clusters around mean and mode centres that are a fixed point."""
    prepared, bounds = prepare(df, keys, numeric, nominal)
    centres, rounds = settle(prepared, numeric, nominal, sampled_centres(prepared, numeric, nominal, k, seed), max_rounds)
    assigned = prepared.withColumn("cluster", _assign(prepared, numeric, nominal, centres).cast("int"))
    return Clustering(assigned, centres, bounds, numeric, nominal, rounds)


def total_cost(prepared: DataFrame, numeric, nominal, centres: list) -> float:
    """Sum of all rows' distances to their nearest centre."""
    return prepared.agg(F.sum(_nearest_distance(numeric, nominal, centres))).first()[0] or 0.0


def compare_counts(df: DataFrame, numeric: list[str], nominal: list[str], counts: list[int], seed: int = 1) -> DataFrame:
    """Clusterings into each number of groups, in rising order, to choose the
    number by: k, cluster, size, cost (the members' distances to the centre) and
    the centre in original units.

    Every k starts from far-apart centres. Should that end worse than the k
    before, it starts again from that result and the row farthest from it, so
    the total cost never rises.
    """
    prepared, bounds = prepare(df, [], numeric, nominal)
    starts = spread_centres(prepared, numeric, nominal, max(counts), seed)
    report, centres, cost = None, [], float("inf")
    counts = sorted(counts) if starts else []
    settled, _ = settle_all(prepared, numeric, nominal, [starts[:k] for k in counts])
    for k, found in zip(counts, settled):
        now = total_cost(prepared, numeric, nominal, found)
        if now > cost:
            far = _farthest(prepared, numeric, nominal, centres)
            found, _ = settle(prepared, numeric, nominal, centres + [far] * (far is not None))
            now = total_cost(prepared, numeric, nominal, found)
        centres, cost = found, now
        assigned = prepared.withColumn("cluster", _assign(prepared, numeric, nominal, centres).cast("int")).withColumn(
            "_cost", _nearest_distance(numeric, nominal, centres))
        costs = assigned.groupBy("cluster").agg(F.sum("_cost").alias("cost"))
        rows = centre_report(Clustering(assigned, centres, bounds, numeric, nominal, 0)).join(costs, "cluster").select(
            F.lit(k).alias("k"), "cluster", "size", "cost", *numeric, *nominal)
        report = rows if report is None else report.unionByName(rows)
    if report is None:
        types = ["k int", "cluster int", "size long", "cost double", *[f"`{c}` double" for c in numeric],
                 *[f"`{c}` string" for c in nominal]]
        return df.sparkSession.createDataFrame([], ", ".join(types))
    return report


def centre_report(result: Clustering) -> DataFrame:
    """Per non-empty cluster: size, share and the centre in original units
    (members' means unscaled, nominal modes)."""
    a = result.assigned
    aggs = [F.count(F.lit(1)).alias("size")]
    for c, (lo, hi) in zip(result.numeric, result.mins):
        span = (hi - lo) if (hi is not None and lo is not None) else 0.0
        aggs.append((F.avg(c) * F.lit(float(span)) + F.lit(float(lo if lo is not None else 0.0))).alias(c))
    for c in result.nominal:
        aggs.append(F.mode(c, True).alias(c))
    g = a.groupBy("cluster").agg(*aggs)
    total = a.count()
    return g.select(F.col("cluster").cast("int"), "size",
                    (F.col("size") / F.lit(float(total))).alias("share"), *result.numeric, *result.nominal)


def member_profile(assigned: DataFrame, readings: DataFrame, keys: list[str], measures: list[str],
                   nominal: list[str]) -> DataFrame:
    """Per cluster: size, share, mean of each measure over members where it
    is present, and the most frequent value of each nominal column (ties to
    the smallest text, nulls ignored)."""
    joined = readings.join(assigned.select(*keys, "cluster"), keys, "inner")
    total = joined.count()
    g = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                      *[F.avg(m).alias(m) for m in measures],
                                      *[F.mode(n, True).alias(n) for n in nominal])
    return g.select(F.col("cluster").cast("int"), "size", (F.col("size") / F.lit(float(total))).alias("share"),
                    *measures, *nominal)


# ------------------------------------------------------- MLlib k-means ---

def mllib_kmeans(df: DataFrame, keys: list[str], features: list[str], k: int = 2, seed: int = 1,
                 max_iter: int = 20):
    """Unscaled MLlib k-means; returns (model, assignments with vectors)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=features, outputCol="features").transform(
        df.select(*keys, *features))
    data = materialize(data)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster", distanceMeasure="euclidean").fit(data)
    return model, model.transform(data).withColumn("cluster", F.col("cluster").cast("int"))


def _cluster_stats(assigned: DataFrame, features: list[str]) -> list:
    """Per cluster: size, mean vector and mean squared norm (k rows)."""
    sq = F.lit(0.0)
    for f in features:
        sq = sq + F.col(f) * F.col(f)
    rows = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                           *[F.avg(f).alias(f) for f in features],
                                           F.avg(sq).alias("_sq")).collect()
    return sorted(rows, key=lambda r: r["cluster"])


def within_cluster_cost(assigned: DataFrame, features: list[str]) -> DataFrame:
    """Per cluster: size and sum of squared distances to the members' mean."""
    stats = _cluster_stats(assigned, features)
    d = F.lit(0.0)
    for f in features:
        centre = F.lit(None).cast("double")
        for r in stats:
            centre = F.when(F.col("cluster") == r["cluster"], F.lit(float(r[f]))).otherwise(centre)
        d = d + (F.col(f) - centre) * (F.col(f) - centre)
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum(d).alias("cost")) \
        .select(F.col("cluster").cast("int"), "size", "cost")


def silhouette(assigned: DataFrame, features: list[str]) -> DataFrame:
    """Silhouette with squared Euclidean distance, per cluster and overall
    (cluster null). The mean squared distance from a point to all members of
    a cluster is |x|^2 - 2 x.mean + mean(|y|^2), so no pairs are formed."""
    stats = _cluster_stats(assigned, features)
    sq = F.lit(0.0)
    for f in features:
        sq = sq + F.col(f) * F.col(f)
    mean_d = {}
    for r in stats:
        dot = F.lit(0.0)
        for f in features:
            dot = dot + F.col(f) * F.lit(float(r[f]))
        mean_d[r["cluster"]] = sq - F.lit(2.0) * dot + F.lit(float(r["_sq"]))
    own = F.lit(None).cast("double")
    for c, e in mean_d.items():
        own = F.when(F.col("cluster") == c, e).otherwise(own)
    other = F.lit(None).cast("double")
    for c, e in mean_d.items():
        cand = F.when(F.col("cluster") != c, e)
        other = F.when(other.isNull(), cand).when(cand.isNull(), other).otherwise(F.least(other, cand))
    sizes = {r["cluster"]: r["n"] for r in stats}
    size = F.lit(None).cast("long")
    for c, n in sizes.items():
        size = F.when(F.col("cluster") == c, F.lit(n)).otherwise(size)
    a, b = F.greatest(own, F.lit(0.0)), F.greatest(other, F.lit(0.0))
    s = (F.when((size <= 1) | b.isNull(), F.lit(0.0))
         .when(F.greatest(a, b) == 0, F.lit(0.0))
         .otherwise((b - a) / F.greatest(a, b)))
    scored = assigned.select(F.col("cluster").cast("int").alias("cluster"), s.alias("s"))
    per = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.avg("s").alias("silhouette"))
    overall = scored.agg(F.count(F.lit(1)).alias("size"), F.avg("s").alias("silhouette")) \
        .select(F.lit(None).cast("int").alias("cluster"), "size", "silhouette")
    return per.unionByName(overall)
