"""Models checked by their laws on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from sensor_analytics.models import classify, cluster, forecast


def _series(spark, values, start=dt.date(2023, 12, 28), skip=()):
    rows = [(1, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values) if i not in skip]
    return spark.createDataFrame(rows, "k int, date date, max_speed double")


def test_two_lag_recurrence_is_continued(spark):
    y = [1.0, 2.0]
    for _ in range(30):
        y.append(0.5 + 0.6 * y[-1] + 0.3 * y[-2])
    lags = forecast.lag_features(_series(spark, y), "k")
    f = forecast.fit_and_forecast(lags, "k").first()
    want = 0.5 + 0.6 * y[-1] + 0.3 * y[-2]
    assert abs(f.forecast - round(want, 4)) < 1e-4
    assert f.next_date == dt.date(2023, 12, 28) + dt.timedelta(days=len(y))  # crosses New Year


def test_constant_and_short_series(spark):
    f = forecast.fit_and_forecast(forecast.lag_features(_series(spark, [4.2] * 10), "k"), "k").first()
    assert f.forecast == 4.2
    short = forecast.fit_and_forecast(forecast.lag_features(_series(spark, [1.0, 2.0, 3.0]), "k"), "k").first()
    assert short.n_fit == 1 and short.forecast is None


def test_gaps_are_interpolated(spark):
    lags = forecast.lag_features(_series(spark, [0, 1, 2, 3, 4], skip=(2, 3)), "k").orderBy("date").collect()
    assert [r.filled for r in lags] == [False, False, True, True, False]
    assert [round(r.max_speed, 9) for r in lags] == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert lags[4].lag1 == 3.0 and lags[4].lag2 == 2.0 and lags[4].t == 4


def test_kprototypes_fixed_point_on_planted_groups(spark):
    random.seed(3)
    rows = []
    for i in range(300):
        g = i % 3
        rows.append((i, 10.0 * g + random.random(), 100.0 - 20 * g + random.random(), ["a", "b", "c"][g]))
    rows.append((999, None, 50.0, None))  # a reading with missing values, made up for the test
    df = spark.createDataFrame(rows, "id int, x double, y double, tag string")
    res = cluster.kprototypes(df, ["id"], ["x", "y"], ["tag"], k=3, seed=1)
    a = res.assigned.collect()
    groups = {}
    for r in a:
        if r.id != 999:
            groups.setdefault(r.id % 3, set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3
    # fixed point: reassigning to the reported centres changes nothing
    again = res.assigned.withColumn("again", cluster._assign(res.assigned, ["x", "y"], ["tag"], res.centres))
    assert again.where(F.col("again") != F.col("cluster")).count() == 0


def test_silhouette_and_cost_match_brute_force(spark):
    random.seed(4)
    pts = [(i, random.gauss(0 if i % 2 else 5, 1), random.gauss(0, 1), i % 2) for i in range(80)]
    df = spark.createDataFrame(pts, "id int, x double, y double, cluster int")
    sil = {r.cluster: r.silhouette for r in cluster.silhouette(df, ["x", "y"]).collect()}
    cost = {r.cluster: r.cost for r in cluster.within_cluster_cost(df, ["x", "y"]).collect()}
    arr = np.array([[p[1], p[2]] for p in pts])
    lab = np.array([p[3] for p in pts])
    s = []
    for i in range(len(pts)):
        d = ((arr - arr[i]) ** 2).sum(1)
        a = d[lab == lab[i]].mean()
        b = d[lab != lab[i]].mean()
        s.append((b - a) / max(a, b))
    s = np.array(s)
    for c in (0, 1):
        assert abs(sil[c] - s[lab == c].mean()) < 1e-9
        centre = arr[lab == c].mean(0)
        assert abs(cost[c] - ((arr[lab == c] - centre) ** 2).sum()) < 1e-6
    assert abs(sil[None] - s.mean()) < 1e-9


def test_tree_learns_a_planted_rule(spark):
    random.seed(6)
    rows = []
    for i in range(600):
        x = random.uniform(0, 10)
        rows.append((i, x, random.uniform(0, 1), 1.0 if x > 5 else 0.0))
    df = spark.createDataFrame(rows, "id int, x double, noise double, label double")
    res = classify.train_tree(df, "label", ["x", "noise"], ["id"], seed=7)
    preds = res.predictions
    n = preds.count()
    assert 0.2 * 600 < n < 0.4 * 600
    assert classify.accuracy(preds) > 0.95
    assert classify.misclassified(preds).count() + preds.where("predicted = label").count() == n


def test_walk_forward_errors_match_refitting(spark):
    random.seed(8)
    y = [random.uniform(0, 10) for _ in range(25)]
    lags = forecast.lag_features(_series(spark, y), "k")
    got = forecast.walk_forward_errors(lags, "k").first()
    errs = []
    for t in range(2, len(y)):
        rows = [(y[i - 1], y[i - 2], y[i]) for i in range(2, t)]
        if len(rows) < 3:
            continue
        x = np.array([[1.0, r[0], r[1]] for r in rows])
        tgt = np.array([r[2] for r in rows])
        beta = np.linalg.solve(x.T @ x + np.diag([0.0, 1e-8, 1e-8]), x.T @ tgt)
        errs.append(y[t] - (beta[0] + beta[1] * y[t - 1] + beta[2] * y[t - 2]))
    errs = np.array(errs)
    assert got.n_eval == len(errs)
    assert abs(got.mae - np.abs(errs).mean()) < 1e-6
    assert abs(got.rmse - np.sqrt((errs ** 2).mean())) < 1e-6


def test_any_number_of_lags_equals_least_squares(spark):
    random.seed(9)
    series = {k: [random.uniform(0, 10) for _ in range(30 + k)] for k in (1, 2)}
    rows = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for k, y in series.items() for i, v in enumerate(y)]
    df = spark.createDataFrame(rows, "k int, date date, max_speed double")
    for lags in (1, 3, 7):
        found = forecast.fit_and_forecast(forecast.lag_features(df, "k", lags=lags), "k", lags=lags).collect()
        for row in found:
            y = series[row.k]
            x = np.array([[1.0, *y[i - lags:i][::-1]] for i in range(lags, len(y))])
            beta = np.linalg.lstsq(x, np.array(y[lags:]), rcond=None)[0]
            assert row.n_fit == len(x) and abs(row.forecast - beta @ [1.0, *y[-lags:][::-1]]) < 1e-4


def _planted(spark, groups, size):
    random.seed(11)
    rows = [(i, 10.0 * (i % groups) + random.random(), 7.0 * (i % groups % 3) + random.random()) for i in range(groups * size)]
    # very unequal groups, made up so that random starts often miss the small ones
    rows += [(10_000 + i, random.random(), random.random()) for i in range(2000)]
    return spark.createDataFrame(rows, "id int, x double, y double")


def test_starting_centres_cover_planted_groups(spark):
    prepared, _ = cluster.prepare(_planted(spark, 8, 12), ["id"], ["x", "y"], [])
    rows = prepared.select("x", "y").orderBy(F.xxhash64("x", "y")).limit(8).collect()
    by_hash = cluster.total_cost(prepared, ["x", "y"], [], cluster.settle(
        prepared, ["x", "y"], [], [([r.x, r.y], []) for r in rows])[0])
    starts = cluster.sampled_centres(prepared, ["x", "y"], [], 8)
    sampled = cluster.total_cost(prepared, ["x", "y"], [], cluster.settle(prepared, ["x", "y"], [], starts)[0])
    assert len(starts) == 8 and sampled < 0.5 * by_hash


def test_costs_never_rise_with_more_clusters(spark):
    random.seed(12)
    rows = [(1000.0 * (i % 4) + random.random(), "n") for i in range(400)] + [(None, None)]
    df = spark.createDataFrame(rows, "x double, tag string")
    found = cluster.compare_counts(df.where("x is not null"), ["x"], ["tag"], [2, 3, 4, 5, 6]).collect()
    costs = {k: sum(r.cost for r in found if r.k == k) for k in range(2, 7)}
    assert all(costs[k + 1] <= costs[k] * (1 + 1e-9) for k in range(2, 6))
    assert sorted(r.size for r in found if r.k == 4) == [100] * 4
    assert all(sum(r.size for r in found if r.k == k) == 400 for k in costs)
    assert cluster.compare_counts(df.limit(0), ["x"], ["tag"], [2, 3]).count() == 0
    same = spark.createDataFrame([(1.0, "a")] * 5, "x double, tag string")
    assert [(r.k, r.size, r.cost) for r in cluster.compare_counts(same, ["x"], ["tag"], [2, 3]).collect()] == [(2, 5, 0.0), (3, 5, 0.0)]


def test_several_clusterings_share_their_rounds(spark):
    prepared, _ = cluster.prepare(_planted(spark, 8, 12), ["id"], ["x", "y"], [])
    starts = cluster.spread_centres(prepared, ["x", "y"], [], 6)
    starts = [starts[:k] for k in (2, 4, 6)]
    alone = [cluster.settle(prepared, ["x", "y"], [], s) for s in starts]
    found, rounds = cluster.settle_all(prepared, ["x", "y"], [], starts)
    assert all(cluster._same(a, b) for a, (b, _) in zip(found, alone))
    assert rounds == max(n for _, n in alone)


def test_forest_judges_rows_by_trees_that_lack_them(spark):
    from sensor_analytics.models import regression

    random.seed(13)
    rows = [("f", i, str(random.random() * 10), "2024-01-0" + str(1 + i % 9), "ab"[i % 2], None) for i in range(1200)]
    rows = [(*r[:5], str(float(r[2]) * 2 + (r[4] == "b") * 5 + random.random())) for r in rows]
    # rows with a missing feature, and one without a label
    rows += [("f", 5000, None, None, None, "3.0"), ("f", 5001, "1.0", "2024-01-01", "a", None)]
    wide = spark.createDataFrame(rows, "file_name string, row_no int, x string, d string, c string, y string")
    attrs = [("x", "numeric", None), ("d", "date", None), ("c", "nominal", ["a", "b"]), ("y", "numeric", None)]
    features, names = regression.relation_features(wide, attrs)
    found = regression.unseen_estimates(features).collect()
    known = [r for r in found if r.predicted is not None]
    labels = np.array([r.label for r in known])
    assert sorted(names) == ["c", "d", "x"] and len(found) == 1201 and len(known) >= 0.99 * 1201
    assert np.sqrt(np.mean((labels - [r.predicted for r in known]) ** 2)) < 0.5 * labels.std()
    assert all(labels.min() <= r.predicted <= labels.max() for r in known)


def test_a_class_that_is_never_predicted_has_no_precision(spark):
    confusion = spark.createDataFrame([("a", "a", 3), ("b", "a", 1)], "actual string, predicted string, n long")
    found = {r.cls: (r.precision, r.recall, r.accuracy) for r in classify.class_metrics(confusion).collect()}
    assert found == {"a": (0.75, 1.0, 0.75), "b": (None, 0.0, 0.75)}
