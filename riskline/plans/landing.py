"""Loading, reload, interchange and log-append jobs.

Jobs that write take their output location under the shared checkpoint folder
the cluster names (``spark.checkpoint.dir``); each run uses a new folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.contract import SCORING_FROM
from riskline.operators import monitoring_log as ml
from riskline.operators import quality
from riskline.operators import scoring as sc
from riskline.plans.features import production_features
from riskline.session import materialize, work_dir
from riskline.sources import landing as ld
from riskline.sources import tables as tb


def load_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and load the three base tables into a month-partitioned snapshot; per-table counts."""
    landing = {t: tb.read_table(spark, tables_dir, t) for t in ld.LOAD_ORDER}
    return ld.load_portfolio(spark, landing, work_dir(spark, "portfolio"))


def reload_production_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the production id range of the base tables with a new batch, twice, to show idempotence.

    The batch is the landing tables' own production-range rows. Returns rows
    per table and id range after the reloads.
    """
    root = work_dir(spark, "reload")
    parts = []
    for table in ld.LOAD_ORDER:
        rows = tb.distinct_rows(tb.read_table(spark, tables_dir, table), tb.ROW_KEYS[table])
        path = os.path.join(root, table)
        ld.write_ranged(rows, path)
        ld.replace_production_range(rows, path)
        ld.replace_production_range(rows, path)
        reloaded = spark.read.parquet(path)
        parts.append(reloaded.groupBy("id_range").agg(F.count("*").alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), "id_range", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def remove_redelivered_txns(spark: SparkSession, tables_dir: str, cleaned_path: str | None = None) -> DataFrame:
    """List payments delivered again under new ids, and write the transactions without them."""
    txns = tb.raw_transactions(spark, tables_dir)
    again = materialize(quality.redelivered_rows(txns, "txn_id", long_text="details"))
    quality.without_copies(txns.join(quality.short_list(again.select("txn_id")), "txn_id", "left_anti"), "txn_id").write.parquet(
        cleaned_path or os.path.join(work_dir(spark, "transactions"), "account_txns"))
    return again.select("txn_id", "original_txn_id", "client_id", "txn_ts", "amount")


def csv_interchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications written as headerless CSV and read back with the declared schema."""
    path = os.path.join(work_dir(spark, "csv"), "loan_applications")
    ld.write_csv(tb.applications(spark, tables_dir), path)
    return ld.read_csv(spark, path, tb.SCHEMAS["loan_applications"])


def read_evolved_decision_log(spark: SparkSession, tables_dir: str, added_on: str = "2025-10-15 00:00:00"):
    """A log folder whose older files lack challenger_score, read as one table."""
    path = os.path.join(work_dir(spark, "evolved"), "decision_log")
    log = tb.decision_log(spark, tables_dir)
    cut = F.col("decided_at") < F.lit(added_on).cast("timestamp_ntz")
    log.filter(cut).drop("challenger_score").write.mode("overwrite").parquet(os.path.join(path, "part-old"))
    log.filter(~cut).write.mode("overwrite").parquet(os.path.join(path, "part-new"))
    return ld.read_log_folder(spark, path, "decision_log")


def compact_monitoring_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest report per batch and type, written to a new location and read back."""
    path = os.path.join(work_dir(spark, "monitoring"), "compacted")
    ml.compact_events(tb.read_table(spark, tables_dir, "monitoring_log")).write.mode("errorifexists").parquet(path)
    return spark.read.schema(tb.SCHEMAS["monitoring_log"]).parquet(path)


def log_fallback_decisions(spark: SparkSession, tables_dir: str, run_time: str = "2026-08-01 00:00:00"):
    """Append fallback-rule decisions for production applications to a decision log; the appended rows."""
    scored = sc.fallback_scoring(production_features(spark, tables_dir, SCORING_FROM))
    log_path = os.path.join(work_dir(spark, "decisions"), "decision_log")
    return ld.append_decisions(tb.decision_log(spark, tables_dir), scored, log_path, run_time)


def ingest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert log rows from raw webhook deliveries; rejected deliveries are quarantined."""
    root = work_dir(spark, "alerts")
    ld.write_alert_batch(tb.read_table(spark, tables_dir, "alert_webhooks"), os.path.join(root, "log"),
                         os.path.join(root, "quarantine"), 0)
    return spark.read.parquet(os.path.join(root, "log")).select(*ld.ALERT_COLUMNS)


def recent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest ingested alerts."""
    alerts = ld.ingest_alerts(tb.read_table(spark, tables_dir, "alert_webhooks"))
    return alerts.orderBy(F.desc("received_at")).limit(10)


# Oracle SQL (DuckDB dialect) for the jobs whose result is a plain read of the input.
CSV_INTERCHANGE_SQL = "SELECT DISTINCT * FROM loan_applications"
READ_EVOLVED_DECISION_LOG_SQL = "SELECT * FROM decision_log"

COMPACT_MONITORING_LOG_SQL = """
SELECT event_id, batch_name, report_type, drift_detected, metrics, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_name, report_type ORDER BY event_id DESC) AS rn
  FROM monitoring_log) WHERE rn = 1
"""

LOAD_PORTFOLIO_SQL = """
WITH b AS (SELECT DISTINCT * FROM borrowers),
a AS (SELECT DISTINCT * FROM loan_applications),
t AS (SELECT DISTINCT * FROM account_txns),
ar AS (SELECT count(*) AS n FROM a WHERE NOT (coalesce(amount > 0, false)
         AND coalesce(term_months IN (6, 12, 24, 36, 48, 60), false)
         AND client_id IN (SELECT client_id FROM borrowers))),
tr AS (SELECT count(*) AS n FROM t WHERE NOT (coalesce(direction IN ('in', 'out'), false)
         AND client_id IN (SELECT client_id FROM borrowers)))
SELECT 'borrowers' AS table_name, (SELECT count(*) FROM borrowers) AS rows_read,
  (SELECT count(*) FROM borrowers) - (SELECT count(*) FROM b) AS copies_dropped, 0 AS rows_rejected,
  (SELECT count(*) FROM b) AS rows_loaded
UNION ALL
SELECT 'loan_applications', (SELECT count(*) FROM loan_applications),
  (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM a), (SELECT n FROM ar),
  (SELECT count(*) FROM a) - (SELECT n FROM ar)
UNION ALL
SELECT 'account_txns', (SELECT count(*) FROM account_txns),
  (SELECT count(*) FROM account_txns) - (SELECT count(*) FROM t), (SELECT n FROM tr),
  (SELECT count(*) FROM t) - (SELECT n FROM tr)
"""

INGEST_ALERTS_SQL = """
SELECT received_at, json_extract_string(body, '$.title') AS title,
  coalesce(json_extract_string(body, '$.message'), '') AS message,
  coalesce(json_extract_string(body, '$.state'), 'firing') AS state,
  coalesce(TRY_CAST(json_extract(body, '$.labels') AS MAP(VARCHAR, VARCHAR)), MAP {}) AS labels
FROM alert_webhooks
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.title') = 'VARCHAR'
"""

REMOVE_REDELIVERED_TXNS_SQL = """
WITH p AS (SELECT DISTINCT * FROM account_txns),
o AS (SELECT *, min(txn_id) OVER (PARTITION BY client_id, txn_ts, amount, direction, category, details) AS original_txn_id FROM p)
SELECT txn_id, original_txn_id, client_id, txn_ts, amount FROM o WHERE txn_id > original_txn_id
"""
