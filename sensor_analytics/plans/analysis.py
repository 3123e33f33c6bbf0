"""Model jobs (classification, clustering, regression, forecasting) and the
end-to-end analysis workflows that chain selection, export and models.

Each public function takes ``(spark, data_dir, ...)`` and returns a
DataFrame; workflows also perform their export and reporting steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.days import ordinal_to_date
from ..models import classify, cluster, forecast, regression
from ..operators import boxes, daily, summaries
from ..session import materialize, spread, stored
from ..sinks import files
from ..sources import arff as arff_src
from ..sources import regions as regions_src
from ..sources import vitals as vitals_src
from ..sources import wind_docs as docs_src
from ..sources import wind_lines as lines_src
from ..sources.tables import read_table
from . import exports as X
from . import vitals as V
from . import sql as S
from . import wind as W

WIND_TREE_FEATURES = ["lat", "lon", "speed", "avg_speed", "max_speed"]
SPEED_TREE_FEATURES = ["lat", "lon", "direction", "avg_speed", "max_speed"]


def _show(title: str, df: DataFrame, n: int = 20) -> None:
    """Print a short preview of a report, as a console job would."""
    print(title)
    df.show(n, truncate=False)


# ------------------------------------------------------------- vitals ---

def _complete_readings(spark, data_dir) -> DataFrame:
    typed = V.vitals_typed(spark, data_dir)
    cond = None
    for m in vitals_src.MEASURES:
        c = F.col(m).isNotNull()
        cond = c if cond is None else cond & c
    return typed.where(cond)


def vitals_classification(spark: SparkSession, data_dir: str, seed: int = 42,
                          show: bool = True) -> DataFrame:
    """Decision tree predicting the temperature class of each reading from
    its other ten measures; returns test predictions."""
    readings = _complete_readings(spark, data_dir)
    if show:
        _show("patients", V.distinct_patients(spark, data_dir).select("patient_id"))
    features = [m for m in vitals_src.MEASURES if m != "temperature"]
    result = classify.train_tree(readings, "temperature", features, ["file_name", "line_no"], seed=seed)
    preds = result.predictions.select("file_name", "line_no", "label", "predicted")
    if show:
        for v in (36.31, 36.3):
            _show(f"test rows predicted {v}", classify.rows_predicted_as(result.predictions, v))
        _show("misclassified test rows", classify.misclassified(result.predictions))
    return preds


def vitals_linear_regression(spark: SparkSession, data_dir: str, ridge: float = 1e-8) -> DataFrame:
    """Temperature on the other ten measures with a tiny ridge on the slopes;
    one row per term. RMSE and R-squared are printed."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    readings = materialize(V.vitals_ingest_rows(spark, data_dir))
    features = [m for m in vitals_src.MEASURES if m != "temperature"]
    data = VectorAssembler(inputCols=features, outputCol="features").transform(readings)
    n = data.count()
    # MLlib minimises SSE/(2n) + regParam/2 |w|^2, i.e. SSE + n regParam |w|^2
    lr = LinearRegression(featuresCol="features", labelCol="temperature", solver="normal",
                          regParam=ridge / max(n, 1), elasticNetParam=0.0, standardization=False,
                          fitIntercept=True)
    model = lr.fit(data)
    print(f"rmse={model.summary.rootMeanSquaredError} r2={model.summary.r2}")
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coef double")


def _vitals_mixed(spark, data_dir, k: int = 5, seed: int = 1) -> cluster.Clustering:
    typed = vitals_src.typed_measures(read_table(spark, data_dir, "vital_rows"))
    return cluster.kprototypes(typed, ["file_name", "line_no"], list(vitals_src.MEASURES),
                               ["institution", "result_deleted", "result_uploaded"], k, seed)


def vitals_kmeans_mixed(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Each reading's cluster among k over scaled measures and nominal codes."""
    return _vitals_mixed(spark, data_dir, k, seed).assigned.select("file_name", "line_no", "cluster")


def vitals_clustering(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Cluster report: size, share and centre of each of k clusters. Also
    infers the ARFF attribute list and writes the report as a table."""
    attrs = arff_src.infer_attributes(V.vitals_typed(spark, data_dir), list(vitals_src.LINE_FIELDS))
    _show("attributes", attrs.orderBy("attr_no").select("attr_no", "name", "arff_type", "n_values"), 19)
    report = cluster.centre_report(_vitals_mixed(spark, data_dir, k, seed))
    path = X.job_path(spark, data_dir, "vitals_cluster_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vitals_cluster_count(spark: SparkSession, data_dir: str, counts: tuple[int, ...] = tuple(range(2, 11))) -> DataFrame:
    """Cluster the readings into 2 to 10 groups and report sizes, costs and
    centres, to choose the number of groups by; written as a result table."""
    typed = vitals_src.typed_measures(read_table(spark, data_dir, "vital_rows"))
    report = cluster.compare_counts(typed, list(vitals_src.MEASURES), ["institution", "result_deleted", "result_uploaded"], list(counts))
    path = X.job_path(spark, data_dir, "vitals_cluster_count")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Members' measure means and nominal modes per mixed cluster."""
    assigned = vitals_kmeans_mixed(spark, data_dir, k, seed)
    typed = V.vitals_typed(spark, data_dir)
    return cluster.member_profile(assigned, typed, ["file_name", "line_no"], list(vitals_src.MEASURES),
                                  ["institution", "result_deleted", "result_uploaded"])


def _raw_kmeans_input(spark, data_dir) -> DataFrame:
    """Readings with the patient's frequency index; a reading without a
    patient code gets the index after the last code, as a label indexer
    that keeps unknown values does."""
    from ..operators.positions import frequency_index

    readings = V.vitals_ingest_rows(spark, data_dir)
    index = frequency_index(readings, "patient_id", "patient_idx").select("patient_id", "patient_idx")
    n_codes = index.count()
    joined = readings.join(F.broadcast(index) if n_codes <= 1_000_000 else index, "patient_id", "left")
    return joined.select(
        "file_name", "line_no",
        F.coalesce(F.col("patient_idx"), F.lit(n_codes)).cast("double").alias("patient_idx"),
        *vitals_src.MEASURES)


RAW_FEATURES = ["patient_idx", *vitals_src.MEASURES]


def _raw_kmeans(spark, data_dir, k=2, seed=1, max_iter=20):
    return cluster.mllib_kmeans(_raw_kmeans_input(spark, data_dir), ["file_name", "line_no"], RAW_FEATURES,
                                k, seed, max_iter)


def vitals_kmeans_raw(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1,
                      max_iter: int = 20) -> DataFrame:
    """Unscaled k-means over the patient index and eleven measures; the
    fitted model is saved for reuse."""
    model, assigned = _raw_kmeans(spark, data_dir, k, seed, max_iter)
    model.write().overwrite().save(X.job_path(spark, data_dir, "vitals_kmeans_model"))
    return assigned.select("file_name", "line_no", "cluster")


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the two-cluster split."""
    _, assigned = _raw_kmeans(spark, data_dir)
    return cluster.within_cluster_cost(assigned, RAW_FEATURES)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette (squared Euclidean) of the two-cluster split."""
    _, assigned = _raw_kmeans(spark, data_dir)
    return cluster.silhouette(materialize(assigned), RAW_FEATURES)


def kmeans_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted k-means model, reload it and assign clusters with the
    reloaded model, without refitting."""
    from pyspark.ml.clustering import KMeansModel
    from pyspark.ml.feature import VectorAssembler

    model, _ = _raw_kmeans(spark, data_dir)
    path = X.job_path(spark, data_dir, "vitals_kmeans_model")
    model.write().overwrite().save(path)
    loaded = KMeansModel.load(path)
    data = VectorAssembler(inputCols=RAW_FEATURES, outputCol="features").transform(
        _raw_kmeans_input(spark, data_dir))
    return loaded.transform(data).select("file_name", "line_no", F.col("cluster").cast("int"))


def _vitals_relation(spark, data_dir):
    lines = read_table(spark, data_dir, "arff_lines")
    return arff_src.relation_table(lines, "vitals export")


def random_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random forest on the vitals ARFF relation (last attribute is the
    class); predicts every kept row."""
    wide, attrs = _vitals_relation(spark, data_dir)
    return classify.random_forest_relation(wide, attrs, seed)


def summary_speed_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Estimate the mean speed of region summaries with a regression forest,
    each row by trees that have not seen it. The root mean square error is
    printed beside the labels' deviation."""
    wide, attrs = arff_src.relation_table(read_table(spark, data_dir, "arff_lines"), "summary")
    if not attrs:
        return spark.createDataFrame([], "file_name string, row_no int, label double, predicted double")
    found = materialize(regression.unseen_estimates(regression.relation_features(wide, attrs)[0], seed=seed))
    error = F.sqrt(F.avg(F.pow(F.col("label") - F.col("predicted"), F.lit(2.0))))
    _show("error on unseen rows", found.agg(error.alias("rmse"), F.stddev_pop("label").alias("label_deviation")))
    return found


def entropy_tree_cv(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Cross-validated entropy tree on the vitals ARFF relation; confusion
    counts, with accuracy, precision and recall printed."""
    wide, attrs = _vitals_relation(spark, data_dir)
    confusion = materialize(classify.entropy_tree_cv(wide, attrs, folds, seed))
    _show("accuracy, precision and recall", classify.class_metrics(confusion))
    return confusion


# ----------------------------------------------------------------- wind ---

def _document_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wind_docs").select(F.col("wind_speed").alias("speed")) \
        .where(F.col("speed").isNotNull())


def _speed_edges(docs: DataFrame, bins: int) -> list[float]:
    """The lower bounds of all speed bins but the first."""
    probs = [i / bins for i in range(1, bins)]
    found = docs.agg(F.percentile_approx("speed", probs, 100000).alias("q"), F.min("speed").alias("least")).first()
    # a cut at the smallest speed would leave the first bin empty
    return sorted({float(c) for c in found["q"] or [] if c > found["least"]})


def _speed_bin(edges: list[float]) -> Column:
    b = F.lit(0)
    for e in edges:
        b = b + (F.col("speed") >= F.lit(e)).cast("int")
    return b


def speed_label_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Approximate quantile classes of document speeds (equal speeds share
    a bin, so heavy values may merge bins)."""
    docs = _document_speeds(spark, data_dir)
    edges = _speed_edges(docs, bins)
    counts = docs.groupBy(_speed_bin(edges).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for i, e in enumerate(edges):
        lower = F.when(F.col("bin") == i + 1, F.lit(e)).otherwise(lower)
        upper = F.when(F.col("bin") == i, F.lit(e)).otherwise(upper)
    return counts.select(F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"), "n")


def region_lag_features(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Each region's daily maximum on a calendar axis with two lags."""
    s = W.region_daily_summary(spark, data_dir, conf)
    return forecast.lag_features(s, "region_id")


def forecast_by_region(spark: SparkSession, data_dir: str, conf: str = "random40", lags: int = 2) -> DataFrame:
    """One-step forecast of each region's daily maximum from its last days."""
    features = forecast.lag_features(W.region_daily_summary(spark, data_dir, conf), "region_id", lags=lags)
    return forecast.fit_and_forecast(features, "region_id", lags=lags)


def _lag_features_sql(summary_sql: str) -> str:
    return f"""WITH s AS ({summary_sql}),
b AS (SELECT region_id, min(date) AS f, max(date) AS l FROM s GROUP BY region_id),
axis AS (SELECT region_id, f, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
j AS (SELECT a.region_id, a.date, a.f, s.max_speed AS y
      FROM axis a LEFT JOIN s ON a.region_id = s.region_id AND a.date = s.date),
k AS (SELECT *,
        last_value(CASE WHEN y IS NOT NULL THEN date END IGNORE NULLS) OVER w1 AS pd,
        last_value(y IGNORE NULLS) OVER w1 AS py,
        first_value(CASE WHEN y IS NOT NULL THEN date END IGNORE NULLS) OVER w2 AS nd,
        first_value(y IGNORE NULLS) OVER w2 AS ny
      FROM j
      WINDOW w1 AS (PARTITION BY region_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY region_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
v AS (SELECT region_id, date, y IS NULL AS filled, CAST(date - f AS INTEGER) AS t,
             CASE WHEN y IS NOT NULL THEN y ELSE py + (ny - py) * ((date - pd) / (nd - pd)) END AS max_speed
      FROM k)
SELECT region_id, date, filled, t, max_speed,
       lag(max_speed, 1) OVER (PARTITION BY region_id ORDER BY date) AS lag1,
       lag(max_speed, 2) OVER (PARTITION BY region_id ORDER BY date) AS lag2
FROM v"""


REGION_LAG_FEATURES_SQL = _lag_features_sql(W.REGION_DAILY_SUMMARY_SQL)

FORECAST_BY_REGION_SQL = f"""WITH lf AS ({REGION_LAG_FEATURES_SQL}),
fit AS (SELECT * FROM lf WHERE lag1 IS NOT NULL AND lag2 IS NOT NULL),
m AS (SELECT region_id, count(*) AS n, avg(max_speed) AS my, avg(lag1) AS m1, avg(lag2) AS m2,
             var_pop(lag1) AS v11, var_pop(lag2) AS v22, covar_pop(lag1, lag2) AS v12,
             covar_pop(lag1, max_speed) AS v1y, covar_pop(lag2, max_speed) AS v2y
      FROM fit GROUP BY region_id),
c AS (SELECT region_id, n, n * v11 + 1e-8 AS s11, n * v22 + 1e-8 AS s22, n * v12 AS s12,
             n * v1y AS s1y, n * v2y AS s2y, my, m1, m2 FROM m),
co AS (SELECT region_id, n, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
              (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, my, m1, m2 FROM c),
last AS (SELECT region_id, arg_max(max_speed, date) AS ly, arg_max(lag1, date) AS l1, max(date) AS ld
         FROM lf GROUP BY region_id)
SELECT last.region_id, CAST(coalesce(n, 0) AS INTEGER) AS n_fit, CAST(ld + 1 AS DATE) AS next_date,
       CASE WHEN n >= 3 THEN round((my - b1 * m1 - b2 * m2) + b1 * ly + b2 * l1, 4) END AS forecast
FROM last LEFT JOIN co USING (region_id)"""

FORECAST_REPORT_SINK_SQL = FORECAST_BY_REGION_SQL


def region_forecast_accuracy(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Walk-forward accuracy of the two-lag forecast per region: each present
    day is predicted by the model fitted on the region's earlier days only,
    so the errors show whether the forecasts of ``forecast_by_region`` can be
    trusted."""
    return forecast.walk_forward_errors(region_lag_features(spark, data_dir, conf), "region_id")


def region_week_forecast(spark: SparkSession, data_dir: str, conf: str = "random40", horizon: int = 7,
                         lags: int = 2) -> DataFrame:
    """Each region's daily maximum for the coming days, with and without trend
    terms."""
    return forecast.forecast_days(region_lag_features(spark, data_dir, conf), "region_id", horizon, lags)


def forecast_report_sink(spark: SparkSession, data_dir: str, conf: str = "random40") -> DataFrame:
    """Write each region's forecast partitioned by region, replacing all
    earlier reports of the configuration, and return the table read back."""
    f = forecast_by_region(spark, data_dir, conf)
    path = X.job_path(spark, data_dir, "forecast_reports", f"conf={conf}")
    (f.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("region_id").parquet(path))
    back = spark.read.schema(f.schema).parquet(path)
    return back.select(F.col("region_id").cast("int"), "n_fit", "next_date", "forecast")


def _series_forecast(daily_max: DataFrame) -> DataFrame:
    """Forecast for one series given (date, max_speed) rows; days without a
    speed are left out."""
    s = daily_max.where(F.col("max_speed").isNotNull()).withColumn("_k", F.lit(0))
    lags = forecast.lag_features(s, "_k")
    f = forecast.fit_and_forecast(lags, "_k")
    n_days = s.agg(F.count(F.lit(1)).cast("int").alias("n_days"))
    return n_days.join(f, F.col("n_days") > 0, "left").select(
        "n_days", F.coalesce("n_fit", F.lit(0)).alias("n_fit"), "next_date", "forecast")


def _document_selection(spark, data_dir, conf: str) -> DataFrame:
    docs = docs_src.typed_docs(read_table(spark, data_dir, "wind_docs"))
    enriched = daily.enrich_daily(docs)
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    first = W._first_box(spark, data_dir, conf)
    sel = boxes.multi_region_select(enriched, regs, first, "open")
    return sel.select("day", "satellite", "doc_id", "lat", "lon", "speed", "direction", "avg_speed",
                      "max_speed")


def forecast_global(spark: SparkSession, data_dir: str, conf: str = "pair") -> DataFrame:
    """Next-day forecast of the daily maximum over the document selection."""
    return _selection_forecast(_document_selection(spark, data_dir, conf))


def _selection_forecast(selection: DataFrame) -> DataFrame:
    per_day = selection.groupBy("day").agg(F.max("max_speed").alias("max_speed"))
    return _series_forecast(per_day.select(ordinal_to_date("day").alias("date"), "max_speed").where("date is not null"))


def _speed_tree(spark, data_dir, conf="basins", seed=42) -> classify.TreeResult:
    return _selection_speed_tree(_document_selection(spark, data_dir, conf), seed)


def _selection_speed_tree(sel: DataFrame, seed: int = 42) -> classify.TreeResult:
    cond = None
    for c in ["lat", "lon", "speed", "direction", "avg_speed", "max_speed"]:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    docs = sel.where(cond).dropDuplicates(["doc_id"])
    return classify.train_tree(docs, "speed", SPEED_TREE_FEATURES, ["doc_id"], seed=seed)


def wind_speed_tree(spark: SparkSession, data_dir: str, conf: str = "basins", seed: int = 42,
                    show: bool = True) -> DataFrame:
    """Tree predicting a selected document's speed class; test predictions.
    Test rows predicted 0 and 1 and the misclassified rows are shown."""
    result = _speed_tree(spark, data_dir, conf, seed)
    if show:
        for v in (0, 1):
            _show(f"test rows predicted {v}", classify.rows_predicted_as(result.predictions, v))
        _show("misclassified test rows", classify.misclassified(result.predictions))
    return result.predictions.select("doc_id", "label", "predicted")


def wind_strength_classification(spark: SparkSession, data_dir: str, bins: int = 10, seed: int = 42,
                                 show: bool = True) -> DataFrame:
    """Tree predicting the strength class (speed bin) of a valid document from
    position, direction and the day's statistics; test predictions. Accuracy
    and the counts per label and predicted label are printed."""
    docs = daily.enrich_daily(docs_src.valid_docs(read_table(spark, data_dir, "wind_docs")))
    edges = _speed_edges(_document_speeds(spark, data_dir), bins)
    labelled = docs.withColumn("strength", _speed_bin(edges))
    found = classify.train_tree(labelled, "strength", SPEED_TREE_FEATURES, ["doc_id"], seed=seed,
                                extra=["speed"]).predictions
    if show:
        print("test accuracy:", classify.accuracy(found))
        _show("labels and predictions", found.groupBy("label", "predicted").count().orderBy("label", "predicted"), 100)
    return found.select("doc_id", "speed", "label", "predicted")


_PRED_COLS = ["doc_id", "predicted", "label", "lat", "lon", "direction", "avg_speed", "max_speed"]


def predicted_class_rows(spark: SparkSession, data_dir: str, value: float = 0.0, conf: str = "basins") -> DataFrame:
    """Scored test documents predicted as a chosen speed."""
    return classify.rows_predicted_as(_speed_tree(spark, data_dir, conf).predictions, value).select(*_PRED_COLS)


def misclassified_rows(spark: SparkSession, data_dir: str, conf: str = "basins") -> DataFrame:
    """Scored test documents whose predicted speed differs from the true one."""
    return classify.misclassified(_speed_tree(spark, data_dir, conf).predictions).select(*_PRED_COLS)


def wind_direction_tree(spark: SparkSession, data_dir: str, conf: str = "pair", seed: int = 42,
                        show: bool = True) -> DataFrame:
    """Tree predicting an observation's direction class from position,
    speed and daily statistics (over all typed rows)."""
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    return _direction_tree(_checked_once(spark, data_dir), regs, seed, show)


def _checked_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """All wind lines typed and checked, parsed once for all steps of a job."""
    return stored(lines_src.with_reason(spread(read_table(spark, data_dir, "wind_lines"))), "checked_lines")


def _direction_tree(checked: DataFrame, regs: DataFrame, seed: int = 42, show: bool = True) -> DataFrame:
    inside = boxes.inside_any_region(lines_src.valid_from_reasons(checked), regs, "open")
    enriched = daily.enrich_daily(inside, daily.daily_stats(checked))
    result = classify.train_tree(enriched, "direction", WIND_TREE_FEATURES, ["file_name", "line_no"], seed=seed)
    if show:
        for v in (0, 1):
            _show(f"test rows predicted {v}", classify.rows_predicted_as(result.predictions, v))
        _show("misclassified test rows", classify.misclassified(result.predictions))
    return result.predictions.select("file_name", "line_no", "label", "predicted")


def wind_kmeans_normalized(spark: SparkSession, data_dir: str, k: int = 10, conf: str = "basins",
                           seed: int = 1) -> DataFrame:
    """Ten clusters of the pooled enriched extract over its seven numeric
    columns, min-max scaled; cluster report written as a table."""
    return _extract_clusters(wind_extract_rows(spark, data_dir, conf), data_dir, conf, k, seed)


def _extract_clusters(rows: DataFrame, data_dir: str, conf: str, k: int = 10, seed: int = 1) -> DataFrame:
    spark = rows.sparkSession
    keyed = rows.withColumn("_row", F.monotonically_increasing_id())
    numeric = ["day", "lat", "lon", "speed", "direction", "avg_speed", "max_speed"]
    result = cluster.kprototypes(keyed.select("_row", *[F.col(c).cast("double").alias(c) for c in numeric]),
                                 ["_row"], numeric, [], k, seed)
    report = cluster.centre_report(result).drop("share")
    path = X.job_path(spark, data_dir, "wind_cluster_report", f"conf={conf}")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ workflows ---

def wind_csv_analysis(spark: SparkSession, data_dir: str, conf: str = "pair", steps: bool = True) -> DataFrame:
    """Raw wind lines -> daily statistics -> enriched rows -> multi-box
    selection; exports the selection as ARFF, forecasts the daily maximum
    over it and trains a direction tree."""
    checked = _checked_once(spark, data_dir)
    enriched = daily.enrich_daily(checked)
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    first = W._first_box(spark, data_dir, conf)
    cols = ["day", "satellite", "lat", "lon", "speed", "direction", "avg_speed", "max_speed"]
    selection = boxes.multi_region_select(enriched.select(*cols), regs, first, "open")
    if steps:
        selection = materialize(selection)
        files.write_arff(files.arff_lines(selection, "wind", cols),
                         X.job_path(spark, data_dir, "wind_csv_analysis", f"conf={conf}", "selection_arff"))
        _show("forecast", _selection_forecast(selection))
        _direction_tree(checked, regs)
    return selection


def wind_document_analysis(spark: SparkSession, data_dir: str, conf: str = "pair", steps: bool = True) -> DataFrame:
    """Documents -> daily statistics -> enriched rows -> multi-box
    selection; exports ARFF, forecasts and trains a speed tree."""
    selection = _document_selection(spark, data_dir, conf)
    if steps:
        selection = materialize(selection)
        files.write_arff(files.arff_lines(selection, "wind_documents"),
                         X.job_path(spark, data_dir, "wind_document_analysis", f"conf={conf}", "selection_arff"))
        _show("forecast", _selection_forecast(selection))
        result = _selection_speed_tree(selection)
        for v in (0, 1):
            _show(f"test rows predicted {v}", classify.rows_predicted_as(result.predictions, v))
        _show("misclassified test rows", classify.misclassified(result.predictions))
    return selection


def wind_extract_rows(spark: SparkSession, data_dir: str, conf: str = "basins") -> DataFrame:
    """Pooled per-region extracts (repeats kept) with pooled daily stats."""
    return _pooled_extract(W.box_days_open(spark, data_dir, conf))


def _pooled_extract(inside: DataFrame) -> DataFrame:
    pooled = inside.select("day", "lat", "lon", "speed", "direction")
    return daily.enrich_daily(pooled).select("day", "lat", "lon", "speed", "direction", "avg_speed",
                                             "max_speed")


def wind_extract_analysis(spark: SparkSession, data_dir: str, conf: str = "basins", steps: bool = True) -> DataFrame:
    """Per-region extracts pooled and enriched with pooled daily statistics;
    writes extracts and ARFF, reports counts, a cluster profile and a tree."""
    inside = W.box_days_open(spark, data_dir, conf)
    if steps:
        inside = stored(inside, "region_rows")
    rows = _pooled_extract(inside)
    if steps:
        rows = materialize(rows)
        X.write_region_extract(inside, data_dir, conf)
        print("pooled rows:", rows.count())
        _show("days", rows.select("day").distinct().orderBy("day"))
        _show("rows of day 2024015", rows.where(F.col("day") == 2024015))
        files.write_arff(files.arff_lines(rows, "wind_extract"),
                         X.job_path(spark, data_dir, "wind_extract_analysis", f"conf={conf}", "arff"))
        _show("cluster profile", _extract_clusters(rows, data_dir, conf))
        keyed = rows.withColumn("row_id", F.monotonically_increasing_id())
        keyed = keyed.where(F.col("speed").isNotNull())
        result = classify.train_tree(keyed, "speed", SPEED_TREE_FEATURES, ["row_id"])
        for v in (0, 1):
            _show(f"test rows predicted {v}", classify.rows_predicted_as(result.predictions, v))
    return rows


def _write_region_outputs(spark, data_dir, job, summary, regs, conf):
    lines = X.region_arff_lines(summary, regs)
    files.write_arff_per_shard(lines, X.job_path(spark, data_dir, job, f"conf={conf}", "arff"),
                               "region_id", ["line_no"])
    lags = forecast.lag_features(summary, "region_id")
    f = forecast.fit_and_forecast(lags, "region_id")
    (f.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("region_id")
     .parquet(X.job_path(spark, data_dir, job, f"conf={conf}", "forecast")))


def regional_forecast(spark: SparkSession, data_dir: str, conf: str = "basins", steps: bool = True) -> DataFrame:
    """Wind lines assigned to closed boxes, summarised per region and day
    (first member by file and line); writes per-region ARFF and forecasts."""
    raw = read_table(spark, data_dir, "wind_lines")
    rows = lines_src.complete_lines(raw).drop("received_at")
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    assigned = boxes.assign_regions(rows, regs, bounds="closed")
    summary = summaries.region_daily_summary(assigned, ["file_name", "line_no"])
    if steps:
        summary = materialize(summary)
        n_rows = raw.count()
        n_kept = rows.count()
        print(f"lines left out as unparsable: {n_rows - n_kept}")
        _write_region_outputs(spark, data_dir, "regional_forecast", summary, regs, conf)
    return summary


def regional_peak_forecast(spark: SparkSession, data_dir: str, conf: str = "max_first",
                           steps: bool = True) -> DataFrame:
    """Satellite 0 and 1 documents in maximum-first boxes, summarised per
    region and day with the fastest reading's direction; writes per-region
    ARFF and forecasts."""
    docs = docs_src.typed_docs(read_table(spark, data_dir, "wind_docs"))
    docs = boxes.filter_satellites(docs, (0, 1)).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("speed").isNotNull()
        & F.col("day").isNotNull())
    regs = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    assigned = boxes.assign_regions(docs, regs, bounds="closed", corners="max_first")
    summary = summaries.region_daily_summary(assigned, ["doc_id"], peak_direction=True)
    if steps:
        summary = materialize(summary)
        _write_region_outputs(spark, data_dir, "regional_peak_forecast", summary, regs, conf)
    return summary


# ------------------------------------------------- reference SQL (workflows) ---

REGIONAL_FORECAST_SQL = f"""WITH {S.TYPED_LINES}, {S.REGIONS},
c AS (SELECT * FROM typed WHERE satellite IS NOT NULL AND day IS NOT NULL AND lat IS NOT NULL
      AND lon IS NOT NULL AND speed IS NOT NULL AND direction IS NOT NULL),
a AS (SELECT region_id, c.* FROM c JOIN regions r ON r.conf_name = 'basins' AND r.status = 'ok'
      AND lat >= lat1 AND lat <= lat2 AND lon >= lon1 AND lon <= lon2)
SELECT region_id, day, {S.ordinal_date('day')} AS date,
       arg_min(satellite, (file_name COLLATE "binary", line_no)) AS satellite,
       arg_min(lat, (file_name COLLATE "binary", line_no)) AS lat,
       arg_min(lon, (file_name COLLATE "binary", line_no)) AS lon,
       arg_min(direction, (file_name COLLATE "binary", line_no)) AS direction,
       max(speed) AS max_speed, {S.exact_avg('speed')} AS avg_speed, count(*) AS n
FROM a GROUP BY region_id, day"""

REGIONAL_PEAK_FORECAST_SQL = f"""WITH {S.TYPED_DOCS}, {S.REGIONS},
c AS (SELECT * FROM docs WHERE satellite IN (0, 1) AND lat IS NOT NULL AND lon IS NOT NULL
      AND speed IS NOT NULL AND day IS NOT NULL),
a AS (SELECT region_id, c.* FROM c JOIN regions r ON r.conf_name = 'max_first' AND r.status = 'ok'
      AND lat >= lat2 AND lat <= lat1 AND lon >= lon2 AND lon <= lon1)
SELECT region_id, day, {S.ordinal_date('day')} AS date,
       arg_min(satellite, doc_id COLLATE "binary") AS satellite, arg_min(lat, doc_id COLLATE "binary") AS lat,
       arg_min(lon, doc_id COLLATE "binary") AS lon,
       arg_min(direction, (-speed, doc_id COLLATE "binary")) AS direction,
       max(speed) AS max_speed, {S.exact_avg('speed')} AS avg_speed, count(*) AS n
FROM a GROUP BY region_id, day"""

WIND_CSV_ANALYSIS_SQL = W._multi_sql(
    "pair",
    f"SELECT day, satellite, lat, lon, speed, direction, avg_speed, max_speed FROM ({W.DAILY_ENRICH_SQL})",
    "day, satellite, lat, lon, speed, direction, avg_speed, max_speed")

_DOCS_ENRICHED_SQL = f"""WITH {S.TYPED_DOCS},
st AS (SELECT day, {S.exact_avg('speed')} AS avg_speed, max(speed) AS max_speed FROM docs
       WHERE day IS NOT NULL GROUP BY day)
SELECT day, satellite, doc_id, lat, lon, speed, direction, avg_speed, max_speed FROM docs JOIN st USING (day)"""

WIND_DOCUMENT_ANALYSIS_SQL = W._multi_sql(
    "pair", _DOCS_ENRICHED_SQL,
    "day, satellite, doc_id, lat, lon, speed, direction, avg_speed, max_speed")

WIND_EXTRACT_ANALYSIS_SQL = f"""WITH pooled AS (SELECT day, lat, lon, speed, direction FROM ({W.BOX_DAYS_OPEN_SQL})),
st AS (SELECT day, {S.exact_avg('speed')} AS avg_speed, max(speed) AS max_speed FROM pooled
       WHERE day IS NOT NULL GROUP BY day)
SELECT day, lat, lon, speed, direction, avg_speed, max_speed FROM pooled JOIN st USING (day)"""
