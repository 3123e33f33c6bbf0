"""Daily series, lag features and one-step linear forecasts per series.

A series is one row per key and calendar date. Gaps between present dates
are filled by linear interpolation, lags come from window functions over
each key's dates (a series is bounded by the calendar, not by the data
volume), and every series' linear model is fitted from grouped moments, found
in one aggregation for all series at once. Forecasts of several days use their
own results as lags, so they go series by series.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

RIDGE = 1e-8


def lag_features(series: DataFrame, key: str, date: str = "date", target: str = "max_speed",
                 lags: int = 2) -> DataFrame:
    """Per key and calendar date from the key's first to last date:
    ``filled`` (interpolated), ``t`` (days since the first date), the
    target (interpolated where missing) and its lags ``lag1`` to ``lag<n>``."""
    present = series.select(key, date, F.col(target).alias("_y"))
    bounds = present.groupBy(key).agg(F.min(date).alias("_first"), F.max(date).alias("_last"))
    axis = bounds.select(key, "_first", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY")))
                         .alias(date))
    full = axis.join(present, [key, date], "left")
    w_before = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    w_after = Window.partitionBy(key).orderBy(date).rowsBetween(0, Window.unboundedFollowing)
    known = F.when(F.col("_y").isNotNull(), F.struct(F.col(date).alias("d"), F.col("_y").alias("y")))
    full = (full.withColumn("_prev", F.last(known, ignorenulls=True).over(w_before))
                .withColumn("_next", F.first(known, ignorenulls=True).over(w_after)))
    span = F.datediff(F.col("_next.d"), F.col("_prev.d"))
    frac = F.datediff(F.col(date), F.col("_prev.d")) / span
    interp = F.col("_prev.y") + (F.col("_next.y") - F.col("_prev.y")) * frac
    value = F.when(F.col("_y").isNotNull(), F.col("_y")).otherwise(interp)
    w = Window.partitionBy(key).orderBy(date)
    out = full.select(key, date, F.col("_y").isNull().alias("filled"),
                      F.datediff(F.col(date), F.col("_first")).cast("int").alias("t"),
                      value.alias(target))
    return out.select(key, date, "filled", "t", target,
                      *[F.lag(target, i).over(w).alias(f"lag{i}") for i in range(1, lags + 1)])


def solve_slopes(n: pd.Series, scatter: pd.Series, shared: pd.Series, ridge: float = RIDGE) -> pd.Series:
    """Slopes of many series at once from their normal equations: ``n`` fitted
    dates, covariances between the lags (row by row) and with the target."""
    target = np.stack(shared) * n.to_numpy()[:, None]
    lags = target.shape[1]
    matrix = np.stack(scatter).reshape(-1, lags, lags) * n.to_numpy()[:, None, None] + ridge * np.eye(lags)
    return pd.Series(list(np.linalg.solve(matrix, target[:, :, None])[:, :, 0]))


def fit_and_forecast(features: DataFrame, key: str, date: str = "date", target: str = "max_speed",
                     ridge: float = RIDGE, lags: int = 2) -> DataFrame:
    """Per key: least squares of the target on its lags with intercept and
    a ridge on the slopes (not the intercept), over dates with all lags; then
    the one-step forecast for the day after the last date. It is null where
    there are fewer fitted dates than coefficients.

    One aggregate sums every series' normal equations on centred data, so no
    series is gathered. Only these sums, one row per series, are solved in
    Python.
    """
    names = [f"lag{i}" for i in range(1, lags + 1)]
    fit = features.dropna(subset=names)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = fit.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_fit"), F.avg(target).alias("mean"), F.array(*[F.avg(a) for a in names]).alias("means"),
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
        F.array(*[F.covar_pop(a, target) for a in names]).alias("shared"))
    scatter = F.array(*[F.col("_".join((a, b) if (a, b) in pairs else (b, a))) for a in names for b in names])
    solve = F.pandas_udf(lambda n, s, y: solve_slopes(n, s, y, ridge), "array<double>")
    slopes = sums.where(F.col("n_fit") > lags).select(
        F.col(key).alias("_key"), solve(F.col("n_fit").cast("double"), scatter, "shared").alias("slopes"))

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)

    recent = F.array(target, *names[:-1])
    last = features.groupBy(key).agg(F.max_by(recent, F.col(date)).alias("recent"), F.max(date).alias("last_date"))
    out = last.join(sums.select(key, "n_fit", "mean", "means"), key, "left").join(slopes, F.col(key) == F.col("_key"), "left")
    forecast = F.col("mean") - dot("slopes", "means") + dot("slopes", "recent")
    return out.select(key, F.coalesce("n_fit", F.lit(0)).cast("int").alias("n_fit"),
                      F.date_add("last_date", 1).alias("next_date"), F.round(forecast, 4).alias("forecast"))


def walk_forward_errors(lags: DataFrame, key: str, date: str = "date", target: str = "max_speed",
                        ridge: float = RIDGE, min_fit: int = 3) -> DataFrame:
    """Out-of-sample errors of the two-lag model, per key.

    Only dates whose value and both lags were observed take part; filled
    gaps are interpolated from later values. The model is fitted on the
    key's earlier dates only (running sums over a window ending the row
    before) and predicts that date. Returns key, n_eval (dates predicted),
    mae and rmse. Each window spans one key's calendar series.
    """
    days = Window.partitionBy(key).orderBy(date)
    observed = ~F.col("filled") & ~F.lag("filled", 1, True).over(days) & ~F.lag("filled", 2, True).over(days)
    fit = lags.withColumn("_observed", observed).where("_observed")
    w = days.rowsBetween(Window.unboundedPreceding, -1)
    y, a, b = F.col(target), F.col("lag1"), F.col("lag2")
    sums = {"n": F.lit(1.0), "sa": a, "sb": b, "sy": y, "saa": a * a, "sbb": b * b, "sab": a * b,
            "say": a * y, "sby": b * y}
    run = fit.select(key, date, "filled", target, "lag1", "lag2",
                     *[F.sum(e).over(w).alias(k) for k, e in sums.items()])
    n = F.col("n")
    s11 = F.col("saa") - F.col("sa") * F.col("sa") / n + F.lit(ridge)
    s22 = F.col("sbb") - F.col("sb") * F.col("sb") / n + F.lit(ridge)
    s12 = F.col("sab") - F.col("sa") * F.col("sb") / n
    s1y = F.col("say") - F.col("sa") * F.col("sy") / n
    s2y = F.col("sby") - F.col("sb") * F.col("sy") / n
    det = s11 * s22 - s12 * s12
    b1 = (s22 * s1y - s12 * s2y) / det
    b2 = (s11 * s2y - s12 * s1y) / det
    b0 = (F.col("sy") - b1 * F.col("sa") - b2 * F.col("sb")) / n
    pred = b0 + b1 * a + b2 * b
    err = run.where(n >= min_fit).select(key, (y - pred).alias("e"))
    return err.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n_eval"),
                                F.avg(F.abs("e")).alias("mae"),
                                F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def coming_days(series: pd.DataFrame, key: str, horizon: int, lags: int, ridge: float = RIDGE) -> pd.DataFrame:
    """Forecasts for the days after one key's series, by a model of its lags
    and by one that also has a cubic trend and lags changing with time."""
    series = series.sort_values("date")
    y = series["max_speed"].to_numpy(float)
    span = max(1, len(y) - 1)

    def terms(past: np.ndarray, t: float, model: str) -> np.ndarray:
        recent = past[::-1][:lags]
        trend = [t, t ** 2, t ** 3, *(t * recent)] if model == "trend" else []
        return np.array([*recent, *trend, 1.0])

    rows = []
    for model in ("lags", "trend"):
        x = [terms(y[:i], i / span, model) for i in range(lags, len(y))]
        weights = None
        if x and len(x) >= len(x[0]):
            # the ridge as extra rows, one for each slope
            penalty = np.sqrt(ridge) * np.eye(len(x[0]))[:-1]
            weights = np.linalg.lstsq(np.vstack([x, penalty]), np.r_[y[lags:], np.zeros(len(penalty))], rcond=None)[0]
        past = y
        for step in range(1, horizon + 1):
            value = None
            if weights is not None:
                value = float(terms(past, (len(y) - 1 + step) / span, model) @ weights)
                past = np.r_[past, value]
            rows.append((series[key].iloc[0], model, step, series["date"].iloc[-1] + timedelta(days=step), value))
    return pd.DataFrame(rows, columns=[key, "model", "step", "date", "forecast"])


def forecast_days(series: DataFrame, key: str, horizon: int = 7, lags: int = 2) -> DataFrame:
    """Forecasts of several days for every key of a :func:`lag_features`
    frame; null where a series has fewer fitted dates than coefficients. A
    key's series has one row per calendar date, so it fits in one task."""
    return series.select(F.col(key).cast("int"), "date", "max_speed").groupBy(key).applyInPandas(
        lambda rows: coming_days(rows, key, horizon, lags),
        f"{key} int, model string, step int, date date, forecast double")
