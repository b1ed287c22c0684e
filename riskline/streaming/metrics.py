"""Service metrics from the request log and liveness probes, as streaming aggregations.

Windows follow event time. Each micro-batch writes its own counts per window
through a replay-safe sink, and reading sums them, so that rows count in their
own windows however late they arrive.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.expressions import ntz_as_utc, utc_date
from riskline.streaming.sources import counts_by_batch, read_stream, read_summed, run_to_end

LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]
WATERMARK = "2 hours"


def status_class(status: Column) -> Column:
    return F.concat((F.floor(status / 100)).cast("string"), F.lit("xx"))


def request_counts(requests: DataFrame, size: str = "5 minutes", slide: str = "1 minute",
                   by: list[Column] | None = None, watermark: str = WATERMARK) -> DataFrame:
    """Requests and 5xx responses per sliding window (and optional grouping columns)."""
    w = F.window("ts", size, slide)
    return (requests.withWatermark("ts", watermark)
            .groupBy(w.alias("w"), *(by or []))
            .agg(F.count("*").alias("n_requests"),
                 F.count_if((F.col("status") >= 500) & (F.col("status") <= 599)).alias("n_5xx")))


def latency_buckets(requests: DataFrame, size: str = "5 minutes", slide: str | None = None,
                    watermark: str = WATERMARK, bounds: list[float] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative bucket counts of latency per window (a row counts in every bucket at or above it)."""
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    timed = requests.filter(F.col("latency_s").isNotNull())
    return (timed.withWatermark("ts", watermark).groupBy(w.alias("w"))
            .agg(F.count("*").alias("n"),
                 F.array(*[F.count_if(F.col("latency_s") <= F.lit(b)) for b in bounds]).alias("cum")))


def bucket_quantile(cum: Column, n: Column, q: float, bounds: list[float] = LATENCY_BOUNDS) -> Column:
    """Quantile from cumulative bucket counts, linear within the bucket; the open bucket gives the top bound."""
    rank = F.lit(q) * n.cast("double")
    idx = F.size(F.filter(cum, lambda c: c.cast("double") < rank))  # 0-based first bucket with cum >= rank
    edges = F.array(*[F.lit(b) for b in bounds])
    upper = F.element_at(edges, idx + 1)
    lower = F.when(idx == 0, F.lit(0.0)).otherwise(F.element_at(edges, idx))
    below = F.when(idx == 0, F.lit(0)).otherwise(F.element_at(cum, idx)).cast("double")
    in_bucket = F.element_at(cum, idx + 1).cast("double") - below
    frac = F.when(in_bucket > 0, (rank - below) / in_bucket).otherwise(F.lit(0.0))
    return F.when(idx >= len(bounds), F.lit(bounds[-1])).otherwise(lower + (upper - lower) * frac)


def _run(spark: SparkSession, stream: DataFrame, count: Callable[[DataFrame], DataFrame], root: str,
         keys: list[str]) -> DataFrame:
    table = os.path.join(root, "table")
    run_to_end(stream.writeStream.foreachBatch(counts_by_batch(table, count)), os.path.join(root, "checkpoint"))
    return read_summed(spark, table, keys)


def _window_columns() -> list[Column]:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def request_rate(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Requests per second over sliding five-minute windows, per handler and status class."""
    def count(rows: DataFrame) -> DataFrame:
        by = [F.col("handler"), status_class(F.col("status")).alias("status_class")]
        return request_counts(rows, by=by).select(*_window_columns(), "handler", "status_class", "n_requests")

    table = _run(spark, read_stream(spark, tables_dir, "api_requests"), count, root,
                 ["window_start", "window_end", "handler", "status_class"])
    return table.withColumn("rate_per_s", F.col("n_requests") / F.lit(300.0))


def error_rate(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Share of 5xx responses over sliding five-minute windows."""
    def count(rows: DataFrame) -> DataFrame:
        return request_counts(rows).select(*_window_columns(), "n_requests", "n_5xx")

    table = _run(spark, read_stream(spark, tables_dir, "api_requests"), count, root, ["window_start", "window_end"])
    return table.withColumn("error_share", F.col("n_5xx") / F.col("n_requests"))


def latency_quantiles(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Median and 95th percentile per tumbling five-minute window from cumulative bucket counts."""
    bounds = range(len(LATENCY_BOUNDS))

    def count(rows: DataFrame) -> DataFrame:
        return latency_buckets(rows).select(*_window_columns(), "n", *[F.col("cum")[i].alias(f"within_{i}") for i in bounds])

    table = _run(spark, read_stream(spark, tables_dir, "api_requests"), count, root, ["window_start", "window_end"])
    cum = F.array(*[F.col(f"within_{i}") for i in bounds])
    return table.select("window_start", "window_end", "n", bucket_quantile(cum, F.col("n"), 0.5).alias("p50"),
                        bucket_quantile(cum, F.col("n"), 0.95).alias("p95"))


def uptime(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Daily availability per service instance: number of probes and mean of the 0/1 probe."""
    def count(rows: DataFrame) -> DataFrame:
        daily = rows.groupBy("target", F.window("probed_at", "1 day").alias("w")).agg(
            F.count("*").alias("n_probes"), F.sum("up").alias("n_up"))
        return daily.select("target", utc_date(F.col("w.start")).alias("day"), "n_probes", "n_up")

    table = _run(spark, read_stream(spark, tables_dir, "health_probes"), count, root, ["target", "day"])
    return table.select("target", "day", "n_probes", (F.col("n_up") / F.col("n_probes")).alias("uptime"))


def daily_decisions(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Running daily decision counts and approvals from the decision log read as a stream."""
    def count(rows: DataFrame) -> DataFrame:
        daily = rows.groupBy(F.window(ntz_as_utc(F.col("decided_at")), "1 day").alias("w")).agg(
            F.count("*").alias("n_decisions"), F.count_if(F.col("decision") == "approve").alias("n_approved"))
        return daily.select(utc_date(F.col("w.start")).alias("day"), "n_decisions", "n_approved")

    table = _run(spark, read_stream(spark, tables_dir, "decision_log"), count, root, ["day"])
    return table.withColumn("approval_rate", F.col("n_approved") / F.col("n_decisions"))
