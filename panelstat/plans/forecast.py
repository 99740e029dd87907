"""Forecast backtests for every hotel series (region x market).

A series is at most one row per month, so a group never grows with the number
of regions: the work is spread over series, and each series' fit is a small
vectorised NumPy computation inside a grouped pandas UDF (Arrow batches).
Everything else is native DataFrame code.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstat.config import Params
from panelstat.functions.numeric import safe_div

P = Params()
SERIES = ["region", "market"]


def regularize_monthly(hotel: DataFrame) -> DataFrame:
    """Every series on a regular monthly grid from its first to its last month;
    absent months get a NULL value and ``present`` false."""
    spans = hotel.groupBy(*SERIES).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    grid = spans.select(*SERIES, F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("date"))
    rows = hotel.select(*SERIES, "date", F.col("overnight_stays").alias("value"), F.lit(True).alias("present"))
    out = grid.join(rows, [*SERIES, "date"], "left")
    return out.select(*SERIES, "date", "value", F.coalesce("present", F.lit(False)).alias("present"))


def holdout_split(regular: DataFrame, params: Params = P) -> DataFrame:
    """Rows from the training start: the latest ``test_months`` per series are
    the test rows, the rest train; ``log_value`` is ln(value) for positive values."""
    kept = regular.where(F.col("date") >= F.lit(params.forecast_start).cast("date"))
    newest = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("date").desc()))
    role = F.when(newest <= params.test_months, F.lit("test")).otherwise(F.lit("train"))
    log_value = F.when(F.col("value") > 0, F.log(F.col("value")))
    return kept.select(*SERIES, "date", "value", log_value.alias("log_value"), role.alias("role"))


def seasonal_naive(split: DataFrame, params: Params = P) -> DataFrame:
    """Each test month gets the value of the same month one season earlier,
    when that month is a train row with a positive value."""
    test = split.where(F.col("role") == "test").select(*SERIES, "date", F.col("value").alias("actual"))
    train = split.where((F.col("role") == "train") & F.col("log_value").isNotNull()).select(
        *SERIES, F.add_months("date", params.season_length).alias("date"), F.exp("log_value").alias("forecast")
    )
    return test.join(train, [*SERIES, "date"], "left").select(*SERIES, "date", "actual", "forecast")


# Holt-Winters ---------------------------------------------------------------

# Smoothing parameter grid searched per series (level, trend, season, damping).
ALPHAS = np.array([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
BETAS = np.array([0.01, 0.05, 0.1, 0.2, 0.3, 0.5])
GAMMAS = np.array([0.01, 0.05, 0.1, 0.2, 0.3, 0.5])
PHIS = np.array([0.8, 0.85, 0.9, 0.95, 0.98])


def fit_damped_additive(y: np.ndarray, m: int, horizon: int) -> np.ndarray:
    """Damped additive trend with additive season of length ``m`` on ``y``;
    parameters are chosen from the grid by least in-sample squared one-step
    error (ties to the earlier grid point). Returns ``horizon`` forecasts."""
    a, b, g, p = (v.ravel() for v in np.meshgrid(ALPHAS, BETAS, GAMMAS, PHIS, indexing="ij"))
    level = np.full(a.shape, y[:m].mean())
    trend = np.full(a.shape, (y[m:2 * m].mean() - y[:m].mean()) / m)
    season = np.tile(y[:m] - y[:m].mean(), (a.size, 1))
    sse = np.zeros(a.shape)
    for t, obs in enumerate(y):
        s = season[:, t % m]
        fitted = level + p * trend + s
        sse += (obs - fitted) ** 2
        new_level = a * (obs - s) + (1 - a) * (level + p * trend)
        trend = b * (new_level - level) + (1 - b) * p * trend
        season[:, t % m] = g * (obs - level - p * trend) + (1 - g) * s
        level = new_level
    best = int(np.argmin(sse))
    n = len(y)
    damp = np.cumsum(p[best] ** np.arange(1, horizon + 1))
    return np.array([
        level[best] + damp[h - 1] * trend[best] + season[best, (n + h - 1) % m]
        for h in range(1, horizon + 1)
    ])


def _hw_group(pdf: pd.DataFrame, m: int, min_train: int) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    train = pdf[pdf["role"] == "train"]
    test = pdf[pdf["role"] == "test"]
    out = test[["region", "market", "date", "value"]].rename(columns={"value": "actual"}).copy()
    y = train["log_value"].to_numpy(dtype=float)
    usable = (
        len(train) >= max(min_train, 2 * m)
        and not np.isnan(y).any()
        and not pdf["value"].isna().any()
        and (pdf["value"] > 0).all()
    )
    if usable and len(test) > 0:
        out["forecast"] = np.exp(fit_damped_additive(y, m, len(test)))
    else:
        out["forecast"] = np.nan
    return out


def holt_winters(split: DataFrame, params: Params = P) -> DataFrame:
    """Holt-Winters forecasts (damped additive trend, additive season, fitted
    on log values, back-transformed without bias correction) for the test
    months of every usable series; NULL forecasts for unusable series."""
    m, min_train = params.season_length, params.min_train_months
    schema = "region string, market string, date date, actual double, forecast double"
    # Ship the fitting code with the task, so Python workers need no copy
    # of this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = split.select(*SERIES, "date", "value", "log_value", "role")
    return rows.groupBy(*SERIES).applyInPandas(lambda pdf: _hw_group(pdf, m, min_train), schema)


def _mape(df: DataFrame, n_test: int) -> DataFrame:
    ok = (F.col("actual") > 0) & F.col("forecast").isNotNull()
    agg = df.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("n_ok"),
        F.avg(safe_div(F.abs(F.col("forecast") - F.col("actual")), F.col("actual"))).alias("err"),
    )
    mape = F.when((F.col("n") == n_test) & (F.col("n_ok") == n_test), F.col("err") * 100)
    return agg.select(*SERIES, mape.alias("mape"))


def backtest(split: DataFrame, naive: DataFrame, hw: DataFrame, params: Params = P) -> DataFrame:
    """One row per series: training months, a usability status, MAPE of the
    seasonal-naive baseline and of Holt-Winters, and the model to keep (the
    baseline unless Holt-Winters is strictly better)."""
    stats = split.groupBy(*SERIES).agg(
        F.count_if(F.col("role") == "train").alias("train_months"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") <= 0).alias("nonpos"),
    )
    status = (
        F.when(F.col("nulls") > 0, F.lit("gap"))
        .when(F.col("nonpos") > 0, F.lit("nonpositive"))
        .when(F.col("train_months") < params.min_train_months, F.lit("short_history"))
        .otherwise(F.lit("ok"))
    )
    stats = stats.withColumn("status", status)
    n = _mape(naive, params.test_months).withColumnRenamed("mape", "naive_mape")
    h = _mape(hw, params.test_months).withColumnRenamed("mape", "hw_mape")
    out = stats.join(n, SERIES, "left").join(h, SERIES, "left")
    hw_mape = F.when(F.col("status") == "ok", F.col("hw_mape"))
    best = F.when(F.col("naive_mape").isNull(), F.lit(None).cast("string")).when(
        F.coalesce(F.col("hw_mape") < F.col("naive_mape"), F.lit(False)), F.lit("holt_winters")
    ).otherwise(F.lit("seasonal_naive"))
    out = out.withColumn("hw_mape", hw_mape)
    return out.select(*SERIES, F.col("train_months").cast("bigint"), "status", "naive_mape",
                      "hw_mape", best.alias("best_model"))


def _refit(pdf: pd.DataFrame, m: int) -> pd.DataFrame:
    """Forecasts of one series for the season after its last month."""
    pdf = pdf.sort_values("date")
    after = pd.date_range(pdf["date"].iloc[-1], periods=m + 1, freq="MS")[1:]
    values = np.exp(fit_damped_additive(np.log(pdf["value"].to_numpy(dtype=float)), m, m))
    return pd.DataFrame({"region": pdf["region"].iloc[0], "market": pdf["market"].iloc[0], "date": after.date, "smoothed": values})


def next_season(regular: DataFrame, scores: DataFrame, params: Params = P) -> DataFrame:
    """Forecasts of the months after each series ends, by the model that its backtest (see
    ``backtest``) keeps: the value a season earlier, or Holt-Winters fitted to all months."""
    m = params.season_length
    last = regular.groupBy(*SERIES).agg(F.max("date").alias("last"))
    ahead = F.sequence(F.add_months("last", 1), F.add_months("last", m), F.expr("interval 1 month"))
    months = last.select(*SERIES, F.explode(ahead).alias("date"))
    before = regular.where(F.col("value") > 0).select(*SERIES, F.add_months("date", m).alias("date"), F.col("value").alias("baseline"))
    method = scores.select(*SERIES, F.coalesce("best_model", F.lit("seasonal_naive")).alias("method"))
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fitted = (
        regular.where(F.col("date") >= F.lit(params.forecast_start).cast("date"))
        .join(method.where(F.col("method") == "holt_winters"), SERIES, "left_semi")
        .groupBy(*SERIES).applyInPandas(lambda pdf: _refit(pdf, m), "region string, market string, date date, smoothed double")
    )
    out = months.join(before, [*SERIES, "date"], "left").join(method, SERIES, "left").join(fitted, [*SERIES, "date"], "left")
    chosen = F.coalesce("method", F.lit("seasonal_naive"))
    forecast = F.when(chosen == "holt_winters", F.col("smoothed")).otherwise(F.col("baseline"))
    return out.select(*SERIES, "date", "baseline", chosen.alias("method"), forecast.alias("forecast"))
