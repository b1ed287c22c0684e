"""Forecast jobs: monthly default-rate forecasts per region and overall, and their back-test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.operators import forecast as fc
from riskline.sources import tables as tb


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = tb.applications(spark, tables_dir).join(
        tb.borrowers(spark, tables_dir).select("client_id", "region"), "client_id", "left")
    return fc.cohort_series(apps, ["region"])


def forecast_default_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-month additive Holt-Winters forecast of the default rate, per region and overall."""
    return fc.forecast_default_rate(_series(spark, tables_dir), 6)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE of the forecast refitted without the last six months."""
    return fc.forecast_backtest(_series(spark, tables_dir), 6)
