"""Holt-Winters recovers a known trend and season."""

import math

import numpy as np
import pandas as pd

from riskline.operators import forecast as fc


def test_recovers_seasonal_series(spark):
    months = pd.date_range("2021-01-01", periods=48, freq="MS")
    y = [0.1 + 0.02 * math.sin(2 * math.pi * t / 12) + 0.0005 * t for t in range(60)]
    series = spark.createDataFrame(pd.DataFrame({"segment": "overall", "month": months.date, "n_apps": 100,
                                                 "default_rate": y[:48]}))
    out = fc.forecast_default_rate(series, 6).orderBy("month").toPandas()
    assert list(out["model"].unique()) == ["holt_winters"]
    assert out["month"].iloc[0] == pd.Timestamp("2025-01-01").date()
    assert np.max(np.abs(out["forecast"].to_numpy() - np.array(y[48:54]))) < 0.01


def test_short_series_uses_trend_only_and_backtest(spark):
    months = pd.date_range("2024-01-01", periods=10, freq="MS")
    series = spark.createDataFrame(pd.DataFrame({"segment": "overall", "month": months.date, "n_apps": 10,
                                                 "default_rate": [0.1 + 0.01 * t for t in range(10)]}))
    out = fc.forecast_default_rate(series, 3).toPandas()
    assert set(out["model"]) == {"holt"} and len(out) == 3
    bt = fc.forecast_backtest(series, 3).first()
    assert bt["n_train"] == 7 and bt["mape"] < 0.05


def test_order_of_rows_does_not_matter(spark):
    months = pd.date_range("2021-01-01", periods=40, freq="MS")
    frame = pd.DataFrame({"segment": "overall", "month": months.date, "n_apps": 9,
                          "default_rate": [0.1 + 0.03 * (t % 12 == 5) + 0.001 * t for t in range(40)]})
    sorted_rows, shuffled = ([tuple(r) for r in fc.forecast_default_rate(spark.createDataFrame(f), 3).orderBy("month").collect()]
                             for f in (frame, frame.sample(frac=1, random_state=4)))
    assert sorted_rows == shuffled


def test_seasonal_steps_by_hand():
    y = np.array([0.0] * 11 + [12.0] + [12.0] + [0.0] * 11)
    # Both years have the mean 1, so the level is 1 without a trend; only the season learns, by half.
    # The first month's season of -1 meets 12: error 12, new season (11 - 1) / 2. The last month's 11 meets 0: error 12.
    sse, ahead = fc._holt_winters(y, 0.0, 0.0, 0.5, True, 1)
    assert (sse, ahead) == (288.0, [6.0])
