"""Alert jobs: rule evaluation over the service and monitoring metrics, and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.functions.expressions import ntz_as_utc
from riskline.functions.json_schemas import DRIFT_METRICS
from riskline.operators import alerting as al
from riskline.session import materialize
from riskline.sources import tables as tb
from riskline.streaming import metrics as mt


def _sampled_metrics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Metric points per minute with data (rule, series, t, value), and the span in which each rule is evaluated.

    Requests are judged from the first to the last minute with any, probes from the first to the last of any target.
    """
    requests = tb.read_table(spark, tables_dir, "api_requests")
    counts = materialize(mt.request_counts(requests).select(F.col("w.end").alias("t"), "n_requests", "n_5xx"))
    point = lambda rule, series, value: [F.lit(rule).alias("rule"), series.alias("series"), "t", value.alias("value")]
    everything = F.lit("all")
    err = counts.select(*point("HighErrorRate", everything, F.col("n_5xx") / F.col("n_requests")))
    lat = mt.latency_buckets(requests, "5 minutes", "1 minute").withColumn("t", F.col("w.end")).select(
        *point("HighLatencyP95", everything, mt.bucket_quantile(F.col("cum"), F.col("n"), 0.95)))
    probes = tb.read_table(spark, tables_dir, "health_probes").groupBy(
        "target", F.window("probed_at", "1 minute").alias("w")).agg(F.avg("up").alias("up")).withColumn("t", F.col("w.end")).select(
        *point("ProbeDown", F.col("target"), F.col("up")))
    # A minute without requests has a request rate of 0.
    after = F.lead("t").over(Window.orderBy("t"))
    quiet = counts.select("t", after.alias("next")).where("next > t + INTERVAL 1 MINUTE").select(F.explode(F.expr(
        "sequence(t + INTERVAL 1 MINUTE, next - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)")).alias("t"), F.lit(0).cast("long").alias("n_requests"))
    rate = counts.select("t", "n_requests").unionByName(quiet).select(
        *point("LowRequestRate", everything, F.col("n_requests") / F.lit(300.0)))
    span = lambda df: df.agg(F.min("t").alias("first"), F.max("t").alias("last")).where("first IS NOT NULL")
    requested = span(counts).select(F.explode(F.array(F.lit("HighErrorRate"), F.lit("HighLatencyP95"))).alias("rule"),
                                    everything.alias("series"), "first", "last")
    probed = span(probes).select(F.lit("ProbeDown").alias("rule"), F.lit(None).cast("string").alias("series"), "first", "last")
    return err.unionByName(lat).unionByName(probes).unionByName(rate), requested.unionByName(probed)


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric points (rule, series, t, value, step_seconds) of all rules from the logs."""
    minute = _sampled_metrics(spark, tables_dir)[0].withColumn("step_seconds", F.lit(60).cast("long"))
    drift = tb.read_table(spark, tables_dir, "monitoring_log").filter(F.col("report_type") == "data_drift").select(
        F.lit("DataDriftHigh").alias("rule"), F.lit("all").alias("series"),
        ntz_as_utc(F.col("created_at")).alias("t"),
        F.from_json("metrics", DRIFT_METRICS)["share_drifted"].alias("value"),
        F.lit(None).cast("long").alias("step_seconds"))
    return minute.unionByName(drift)


def no_data_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for rules that have had no data to judge for as long as a breach would have to last.

    The drift rule keeps its last report and the request rate is 0 without requests, so these always have data.
    """
    points, spans = _sampled_metrics(spark, tables_dir)
    return al.no_data_runs(points.where("rule != 'LowRequestRate'"), spans)


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach intervals per rule and series, with when each alert fired and how it ended."""
    return al.evaluate_rules(metric_series(spark, tables_dir))


def alert_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications grouped by alert name under the wait / group / repeat policy of its severity."""
    series = materialize(metric_series(spark, tables_dir))
    until = series.groupBy("rule").agg(F.max("t").alias("evaluated_until"))
    return al.alert_notifications(al.evaluate_rules(series), until)


def error_rate_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HighErrorRate firing and resolved events from the request log read as a stream."""
    from riskline.session import work_dir
    from riskline.streaming.alerts import error_rate_alerts

    return error_rate_alerts(spark, tables_dir, work_dir(spark, "alert_stream"))
