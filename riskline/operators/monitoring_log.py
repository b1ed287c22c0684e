"""Readers of the monitoring log: latest report per batch, history and the retrain gate.

Reruns append rows with a higher event_id, so "latest" is the highest id. It is
computed with ``max_by`` over a struct, which aggregates map-side, rather than
a sorted window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.json_schemas import DRIFT_METRICS, QUALITY_METRICS

LOG_COLUMNS = ["event_id", "batch_name", "report_type", "drift_detected", "metrics", "created_at"]


def latest_per_key(df: DataFrame, keys: list[str], order: str = "event_id") -> DataFrame:
    """The row with the highest ``order`` value per key, all columns unchanged."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def compact_events(events: DataFrame) -> DataFrame:
    """Keep only the latest report per (batch_name, report_type)."""
    return latest_per_key(events, ["batch_name", "report_type"])


def _drift_rows(events: DataFrame) -> DataFrame:
    return events.filter(F.col("report_type") == "data_drift")


def _drift_metrics() -> Column:
    return F.from_json(F.col("metrics"), DRIFT_METRICS)


def top_drifted_pairs(pairs: Column) -> Column:
    """Stored ``[name, value]`` pairs as an array of (name, value) structs."""
    return F.transform(pairs, lambda p: F.struct(p[0].alias("name"), p[1].cast("double").alias("value")))


def drift_by_month(events: DataFrame) -> DataFrame:
    latest = latest_per_key(_drift_rows(events), ["batch_name"])
    m = _drift_metrics()
    return latest.select("batch_name", "event_id", m["share_drifted"].alias("share_drifted"),
                         top_drifted_pairs(m["top_drifted"]).alias("top_drifted"))


def mean_score_by_month(events: DataFrame) -> DataFrame:
    latest = latest_per_key(_drift_rows(events), ["batch_name"])
    monthly = latest.filter(F.col("batch_name").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"))
    start = F.to_date(F.concat(F.col("batch_name"), F.lit("-01")), "yyyy-MM-dd")
    return monthly.select(start.alias("month_start"), _drift_metrics()["score"]["mean"].alias("mean_score"))


def quality_by_month(events: DataFrame) -> DataFrame:
    latest = latest_per_key(events.filter(F.col("report_type") == "data_quality"), ["batch_name"])
    m = F.from_json(F.col("metrics"), QUALITY_METRICS)
    return latest.select(
        "batch_name", m["n_rows"].alias("n_rows"),
        F.round(m["missing_income"], 3).cast("double").alias("missing_income"),
        F.round(m["missing_employment_status"], 3).cast("double").alias("missing_employment_status"))


def latest_drift_status(events: DataFrame) -> DataFrame:
    """One row: share of the highest event id; flag of the greatest batch's latest report."""
    d = _drift_rows(events)
    flag = F.max_by(F.col("drift_detected"), F.struct(F.col("batch_name"), F.col("event_id")))
    return d.agg(
        F.max_by(_drift_metrics()["share_drifted"], F.col("event_id")).alias("latest_share"),
        F.max("batch_name").alias("latest_batch"),
        flag.cast("int").alias("drift_flag"))


def monitoring_history(events: DataFrame) -> DataFrame:
    """Every drift report with share, mean score and a readable 'name:0.00' list."""
    m = _drift_metrics()
    pairs = m["top_drifted"]
    # Values are rounded half up as exact decimals, then printed with two places.
    text = F.array_join(F.transform(pairs, lambda p: F.concat(
        p[0], F.lit(":"), F.round(p[1].cast("decimal(38,18)"), 2).cast("decimal(38,2)").cast("string"))), ", ")
    return _drift_rows(events).select(
        "event_id", "batch_name", m["share_drifted"].alias("share_drifted"),
        m["score"]["mean"].alias("mean_score"),
        F.when(F.size(pairs) > 0, text).alias("top_drifted"), "created_at")


def events_per_batch(events: DataFrame) -> DataFrame:
    return _drift_rows(events).groupBy("batch_name").agg(F.count("*").alias("n_events"))


def retrain_signal(events: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Retrain when the latest drift report's share reaches the threshold (no report: share 0)."""
    share = F.coalesce(F.max_by(_drift_metrics()["share_drifted"], F.col("event_id")), F.lit(0.0))
    return _drift_rows(events).agg(share.alias("latest_share")).select(
        "latest_share", (F.col("latest_share") >= F.lit(threshold)).alias("retrain"))
