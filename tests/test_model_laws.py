"""Model jobs over the stored tables satisfy their stated laws."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sensor_analytics.models import cluster
from sensor_analytics.plans import analysis as A
from sensor_analytics.plans import vitals as V
from sensor_analytics.sources import vitals as vitals_src


def _majority_accuracy(train_labels, test_labels):
    values, counts = np.unique(np.array(train_labels), return_counts=True)
    top = values[counts.argmax()]
    return float(np.mean(np.array(test_labels) == top)) if len(test_labels) else 0.0


def test_linear_regression_matches_least_squares(spark, data_dir):
    coef = {r.term: r.coef for r in A.vitals_linear_regression(spark, data_dir).collect()}
    rows = V.vitals_ingest_rows(spark, data_dir).select(*vitals_src.MEASURES).collect()
    data = np.array([[r[m] for m in vitals_src.MEASURES] for r in rows])
    y, x = data[:, 0], data[:, 1:]
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + 1e-8 * np.eye(x.shape[1]), xc.T @ yc)
    b0 = y.mean() - x.mean(0) @ beta
    names = [m for m in vitals_src.MEASURES if m != "temperature"]
    for name, b in zip(names, beta):
        assert abs(coef[name] - b) < 1e-6 * max(1.0, abs(b))
    assert abs(coef["intercept"] - b0) < 1e-5 * max(1.0, abs(b0))


def test_vitals_classification_laws(spark, data_dir):
    preds = A.vitals_classification(spark, data_dir, show=False).collect()
    keys = [(r.file_name, r.line_no) for r in preds]
    assert len(keys) == len(set(keys))
    typed = V.vitals_typed(spark, data_dir).collect()
    complete = [r for r in typed if all(r[m] is not None for m in vitals_src.MEASURES)]
    share = len(preds) / len(complete)
    assert 0.27 <= share <= 0.33 or len(complete) < 1000
    labels_seen = {r.temperature for r in complete}
    assert all(r.predicted in labels_seen for r in preds)
    acc = np.mean([r.predicted == r.label for r in preds])
    test_keys = set(keys)
    train = [r.temperature for r in complete if (r.file_name, r.line_no) not in test_keys]
    assert acc >= _majority_accuracy(train, [r.label for r in preds]) - 1e-9


def test_forest_and_cross_validation_laws(spark, data_dir):
    forest = A.random_forest(spark, data_dir).collect()
    keys = [(r.file_name, r.row_no) for r in forest]
    assert len(keys) == len(set(keys))
    labels = [r.label for r in forest]
    assert np.mean([r.predicted == r.label for r in forest]) >= _majority_accuracy(labels, labels)
    confusion = A.entropy_tree_cv(spark, data_dir).collect()
    assert sum(r.n for r in confusion) == len(forest)
    correct = sum(r.n for r in confusion if r.actual == r.predicted)
    assert correct / len(forest) >= _majority_accuracy(labels, labels) - 0.02


def test_mixed_clusters_are_a_fixed_point(spark, data_dir):
    res = A._vitals_mixed(spark, data_dir)
    a = res.assigned
    sizes = a.groupBy("cluster").count().collect()
    assert sum(r["count"] for r in sizes) == V.vitals_typed(spark, data_dir).count()
    assert len(sizes) <= 5
    centres, _ = cluster._recompute(a.drop("cluster"), res.numeric, res.nominal, res.centres)
    again = a.withColumn("again", cluster._assign(a, res.numeric, res.nominal, centres))
    assert again.where(F.col("again") != F.col("cluster")).count() == 0


def test_raw_kmeans_members_are_nearest(spark, data_dir):
    _, assigned = A._raw_kmeans(spark, data_dir)
    feats = A.RAW_FEATURES
    rows = assigned.select("cluster", *feats).collect()
    x = np.array([[r[f] for f in feats] for r in rows])
    lab = np.array([r.cluster for r in rows])
    centres = {c: x[lab == c].mean(0) for c in set(lab)}
    ok = 0
    for xi, li in zip(x, lab):
        own = ((xi - centres[li]) ** 2).sum()
        ok += all(own <= ((xi - c) ** 2).sum() + 1e-9 for c in centres.values())
    assert ok / len(rows) >= 0.999
    assert len(centres) == 2


def test_forecast_leaves_out_days_without_a_speed(spark):
    days = [("2024-01-01", 3.0), ("2024-01-02", None), ("2024-01-03", None)]
    series = spark.createDataFrame(days, "date string, max_speed double").withColumn("date", F.col("date").cast("date"))
    row = A._series_forecast(series).first()
    assert (row.n_days, row.n_fit, str(row.next_date), row.forecast) == (1, 0, "2024-01-02", None)


def test_speed_tree_covers_the_basins(spark, data_dir):
    tested = A.wind_speed_tree(spark, data_dir, show=False)
    assert tested.count() == A.wind_speed_tree(spark, data_dir, "basins", show=False).count() > 500
    wrong = A.misclassified_rows(spark, data_dir).count()
    assert wrong == tested.where("label <> predicted").count()


def test_regions_that_are_gone_lose_their_forecast(spark, data_dir):
    from sensor_analytics.plans import exports as X
    from sensor_analytics.plans import wind as W
    from sensor_analytics.sources.regions import usable_regions
    from sensor_analytics.sources.tables import read_table

    summary = W.region_daily_summary(spark, data_dir, "random40")
    regions = usable_regions(read_table(spark, data_dir, "region_conf"), "random40")
    path = X.job_path(spark, data_dir, "shrinking", "conf=random40", "forecast")
    for condition in ("region_id < 4", "region_id < 2"):
        A._write_region_outputs(spark, data_dir, "shrinking", summary.where(condition), regions.where(condition), "random40")
    assert {r.region_id for r in spark.read.parquet(path).collect()} <= {0, 1}
