"""Monthly default-rate forecasts with additive Holt-Winters, one model per segment.

Spark builds the monthly cohort series for every segment (region, and
'overall') from the application fact table. Each series is one short array of
monthly rates (a few dozen points), so fitting is a grouped ``applyInPandas``:
one small NumPy grid search per segment, run in parallel across segments.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from riskline.session import ship_package

PERIOD = 12
SEASONAL_MIN_POINTS = 24
GRID = [round(0.05 + 0.1 * i, 2) for i in range(10)]

SERIES_SCHEMA = "segment string, month date, n_apps long, default_rate double"
FORECAST_SCHEMA = ("segment string, month date, forecast double, model string, "
                   "alpha double, beta double, gamma double, n_train long")
BACKTEST_SCHEMA = "segment string, n_train long, n_holdout long, mape double"


def cohort_series(apps: DataFrame, by: list[str]) -> DataFrame:
    """Monthly labelled cohorts per segment (each ``by`` column's value) and overall."""
    labelled = apps.filter(F.col("has_default_12m").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("applied_at"), "month"))
    parts = [labelled.withColumn("segment", F.lit("overall"))]
    for col in by:
        parts.append(labelled.withColumn("segment", F.concat(F.lit(f"{col}="), F.col(col).cast("string")))
                     .filter(F.col(col).isNotNull()))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("segment", "month").agg(
        F.count("*").alias("n_apps"), F.avg(F.col("has_default_12m").cast("double")).alias("default_rate"))


def _fill_months(pdf: pd.DataFrame) -> tuple[pd.DatetimeIndex, np.ndarray]:
    s = pdf.assign(month=pd.to_datetime(pdf["month"])).set_index("month")["default_rate"].astype(float).sort_index()
    full = pd.date_range(s.index.min(), s.index.max(), freq="MS")
    return full, s.reindex(full).interpolate(method="linear").to_numpy()


def _holt_winters(y: np.ndarray, a: float, b: float, g: float, seasonal: bool, horizon: int):
    """One-step-ahead squared error and the ``horizon`` forecasts for fixed parameters."""
    if seasonal:
        level = y[:PERIOD].mean()
        trend = (y[PERIOD:2 * PERIOD].mean() - level) / PERIOD
        season = list(y[:PERIOD] - level)
        start = PERIOD
    else:
        level, trend, season, start = y[0], y[1] - y[0], None, 1
    sse = 0.0
    for t in range(start, len(y)):
        s_prev = season[t - PERIOD] if seasonal else 0.0
        fitted = level + trend + s_prev
        sse += (y[t] - fitted) ** 2
        if seasonal:  # the season is what remains beyond the level and trend known before this month
            season.append(g * (y[t] - level - trend) + (1 - g) * s_prev)
        new_level = a * (y[t] - s_prev) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
    n = len(y)
    out = []
    for h in range(1, horizon + 1):
        s_h = season[n + h - 1 - PERIOD * ((h - 1) // PERIOD + 1)] if seasonal else 0.0
        out.append(level + h * trend + s_h)
    return sse, out


def fit_series(y: np.ndarray, horizon: int):
    """Grid-search smoothing parameters by one-step squared error; seasonal from 24 points."""
    seasonal = len(y) >= SEASONAL_MIN_POINTS
    if len(y) < 2:
        return None
    best = None
    gammas = GRID if seasonal else [0.0]
    for a, b, g in itertools.product(GRID, GRID, gammas):
        sse, fc = _holt_winters(y, a, b, g, seasonal, horizon)
        if best is None or sse < best[0]:
            best = (sse, fc, a, b, g)
    _, fc, a, b, g = best
    return fc, ("holt_winters" if seasonal else "holt"), a, b, (g if seasonal else None)


def _forecast_group(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        months, y = _fill_months(pdf)
        fitted = fit_series(y, horizon)
        if fitted is None:
            return pd.DataFrame(columns=["segment", "month", "forecast", "model", "alpha", "beta", "gamma",
                                         "n_train"])
        fc, model, a, b, g = fitted
        future = pd.date_range(months.max() + pd.offsets.MonthBegin(1), periods=horizon, freq="MS")
        return pd.DataFrame({"segment": pdf["segment"].iloc[0], "month": future.date, "forecast": fc,
                             "model": model, "alpha": a, "beta": b, "gamma": g, "n_train": len(y)})
    return run


def forecast_default_rate(series: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast each segment's monthly default rate ``horizon`` months past its last month."""
    ship_package(series.sparkSession)
    return series.groupBy("segment").applyInPandas(_forecast_group(horizon), FORECAST_SCHEMA)


def _backtest_group(holdout: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        months, y = _fill_months(pdf)
        train, test = y[:-holdout], y[-holdout:]
        seg = pdf["segment"].iloc[0]
        fitted = fit_series(train, holdout) if len(train) >= 2 and len(y) > holdout else None
        if fitted is None:
            return pd.DataFrame({"segment": [seg], "n_train": [max(len(train), 0)], "n_holdout": [len(test)],
                                 "mape": [None]})
        fc = np.asarray(fitted[0])
        mask = test != 0
        mape = float(np.mean(np.abs((test[mask] - fc[mask]) / test[mask]))) if mask.any() else None
        return pd.DataFrame({"segment": [seg], "n_train": [len(train)], "n_holdout": [holdout], "mape": [mape]})
    return run


def forecast_backtest(series: DataFrame, holdout: int = 6) -> DataFrame:
    """Refit without the last ``holdout`` months; mean absolute percentage error against them."""
    ship_package(series.sparkSession)
    return series.groupBy("segment").applyInPandas(_backtest_group(holdout), BACKTEST_SCHEMA)
