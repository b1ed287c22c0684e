"""Alerts on the error share of a request-log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.alerting import evaluate_rules
from riskline.streaming.metrics import error_rate


def error_rate_alerts(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """HighErrorRate firing and resolved events of all requests that have arrived.

    Each micro-batch adds its counts per window, and the rule is judged on their
    sums. A request counts in its own minute however late it arrives, and may then
    change the events of that time. Called again with the same ``root``, the stream
    goes on where it stopped.
    """
    points = error_rate(spark, tables_dir, root).select(
        F.lit("HighErrorRate").alias("rule"), F.lit("all").alias("series"), F.col("window_end").alias("t"),
        F.col("error_share").alias("value"), F.lit(60).cast("long").alias("step_seconds"))
    event = F.explode(F.array(
        F.struct(F.lit("firing").alias("event"), F.col("firing_at").alias("at"), F.lit(None).cast("string").alias("end_state")),
        F.struct(F.lit("resolved").alias("event"), F.col("resolved_at").alias("at"), F.col("end_state").alias("end_state"))))
    return evaluate_rules(points).where("firing_at IS NOT NULL").select("rule", "series", "pending_at", event.alias("e")).where(
        "e.at IS NOT NULL").select("rule", "series", "e.event", "e.at", "pending_at", "e.end_state")
