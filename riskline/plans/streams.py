"""Streaming jobs: each reads its table as a stream to the end, then returns the sink's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.session import work_dir
from riskline.streaming import ingest, metrics


def request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.request_rate(spark, tables_dir, work_dir(spark, "request_rate"))


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.error_rate(spark, tables_dir, work_dir(spark, "error_rate"))


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latency_quantiles(spark, tables_dir, work_dir(spark, "latency"))


def uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.uptime(spark, tables_dir, work_dir(spark, "uptime"))


def stream_daily_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_decisions(spark, tables_dir, work_dir(spark, "daily_decisions"))


def stream_alert_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.alert_ingest(spark, tables_dir, work_dir(spark, "alert_ingest"))


# Oracle SQL (DuckDB dialect) over the whole tables, stating what the streams
# return once every row has arrived; tests compare the stream results with it.
REQUEST_RATE_SQL = """
WITH w AS (SELECT date_trunc('minute', ts) - to_minutes(k) AS window_start, handler,
             (status // 100)::VARCHAR || 'xx' AS status_class
           FROM api_requests, range(5) r(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, handler, status_class,
  count(*) AS n_requests, count(*) / 300.0 AS rate_per_s
FROM w GROUP BY ALL
"""

ERROR_RATE_SQL = """
WITH w AS (SELECT date_trunc('minute', ts) - to_minutes(k) AS window_start, status
           FROM api_requests, range(5) r(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS n_requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
  (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_share
FROM w GROUP BY ALL
"""

UPTIME_SQL = """
SELECT target, probed_at::DATE AS day, count(*) AS n_probes, avg(up) AS uptime
FROM health_probes GROUP BY ALL
"""

STREAM_DAILY_DECISIONS_SQL = """
SELECT decided_at::DATE AS day, count(*) AS n_decisions,
  count(*) FILTER (WHERE decision = 'approve') AS n_approved,
  (count(*) FILTER (WHERE decision = 'approve')) / count(*) AS approval_rate
FROM decision_log GROUP BY ALL
"""

LATENCY_QUANTILES_SQL = """
WITH b AS (SELECT [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0] AS edges),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, latency_s FROM api_requests
      WHERE latency_s IS NOT NULL),
c AS (SELECT window_start, count(*) AS n, [{cum}] AS cum FROM w GROUP BY 1),
q AS (SELECT c.*, p, p * n AS rnk, len(list_filter(cum, lambda x: x < p * n)) AS idx
      FROM c, (VALUES (0.5), (0.95)) v(p)),
v AS (SELECT window_start, n, p,
        CASE WHEN idx >= 11 THEN 10.0 ELSE
          (CASE WHEN idx = 0 THEN 0.0 ELSE b.edges[idx] END)
          + (b.edges[idx + 1] - CASE WHEN idx = 0 THEN 0.0 ELSE b.edges[idx] END)
          * CASE WHEN cum[idx + 1] - CASE WHEN idx = 0 THEN 0 ELSE cum[idx] END > 0
              THEN (rnk - CASE WHEN idx = 0 THEN 0 ELSE cum[idx] END)
                   / (cum[idx + 1] - CASE WHEN idx = 0 THEN 0 ELSE cum[idx] END) ELSE 0 END END AS val
      FROM q, b)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, n,
  max(val) FILTER (WHERE p = 0.5) AS p50, max(val) FILTER (WHERE p = 0.95) AS p95
FROM v GROUP BY window_start, n
""".replace("{cum}", ", ".join(f"count(*) FILTER (WHERE latency_s <= {b})" for b in metrics.LATENCY_BOUNDS))
