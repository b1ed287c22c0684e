"""Report jobs over the decision log, applications, borrowers, registry and monitoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.operators import monitoring_log as ml
from riskline.operators import quality as qa
from riskline.operators import registry as reg
from riskline.operators import reports as rp
from riskline.sources import tables as tb


def approval_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rate and decision count per borrower region, highest rate first."""
    enriched = rp.enrich_decisions(tb.decision_log(spark, tables_dir), tb.applications(spark, tables_dir),
                                   tb.borrowers(spark, tables_dir))
    return rp.approval_by(enriched, "region")


def approval_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rate and decision count per stored purpose value (NULL is a group)."""
    enriched = rp.enrich_decisions(tb.decision_log(spark, tables_dir), tb.applications(spark, tables_dir))
    return rp.approval_by(enriched, "purpose")


def decision_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.decision_mix(tb.decision_log(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.score_distribution(tb.decision_log(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.score_histogram(tb.decision_log(spark, tables_dir))


def shadow_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.shadow_summary(tb.decision_log(spark, tables_dir))


def recent_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.recent_decisions(tb.decision_log(spark, tables_dir), 50)


def recent_shadow_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.recent_decisions(tb.decision_log(spark, tables_dir), 10, shadow_only=True)


def score_summary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.score_summary_by_month(tb.decision_log(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_score_quantiles(tb.decision_log(spark, tables_dir))


def review_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.review_band(tb.decision_log(spark, tables_dir))


def cohort_default_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.cohort_default_rate(tb.applications(spark, tables_dir))


def first_production_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.first_production_ids(tb.read_table(spark, tables_dir, "loan_applications"))


def decision_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.decision_kpis(tb.decision_log(spark, tables_dir), "2026-05-03 00:00:00", "2026-08-01 00:00:00")


def daily_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.daily_decisions(tb.decision_log(spark, tables_dir))


def daily_approved_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = rp.enrich_decisions(tb.decision_log(spark, tables_dir), tb.applications(spark, tables_dir))
    return rp.daily_approved_volume(enriched)


def latest_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.latest_model_version(tb.read_table(spark, tables_dir, "model_versions"))


def alias_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.alias_resolution(tb.read_table(spark, tables_dir, "model_versions"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.read_table(spark, tables_dir, "monitoring_log")


def drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.drift_by_month(_events(spark, tables_dir))


def mean_score_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.mean_score_by_month(_events(spark, tables_dir))


def quality_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.quality_by_month(_events(spark, tables_dir))


def latest_drift_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.latest_drift_status(_events(spark, tables_dir))


def monitoring_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.monitoring_history(_events(spark, tables_dir))


def events_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.events_per_batch(_events(spark, tables_dir))


def retrain_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.retrain_signal(_events(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_constraints(tb.applications(spark, tables_dir), tb.raw_transactions(spark, tables_dir))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.orphan_rows(tb.applications(spark, tables_dir), tb.raw_transactions(spark, tables_dir),
                          tb.borrowers(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: (tb.read_table(spark, tables_dir, name), tb.ROW_KEYS[name])
              for name in ["borrowers", "loan_applications", "account_txns", "decision_log"]}
    return qa.duplicate_keys(tables)


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.load_summary(tb.read_table(spark, tables_dir, "borrowers"),
                           tb.read_table(spark, tables_dir, "loan_applications"),
                           tb.read_table(spark, tables_dir, "account_txns"))


# Oracle SQL (DuckDB dialect) for the report jobs; tests compare the Spark
# jobs with these. Rounding half up is written as floor(x * 10^k + 0.5) on
# exact integer ratios.
APPROVAL_BY_REGION_SQL = """
WITH j AS (SELECT d.decision, b.region FROM decision_log d
           JOIN (SELECT DISTINCT * FROM loan_applications) a USING (application_id)
           JOIN borrowers b ON b.client_id = a.client_id)
SELECT region, floor((count(*) FILTER (WHERE decision = 'approve')) * 1000.0 / count(*) + 0.5) / 1000 AS approval_rate,
       count(*) AS n_decisions
FROM j GROUP BY region ORDER BY approval_rate DESC
"""

APPROVAL_BY_PURPOSE_SQL = """
WITH j AS (SELECT d.decision, a.purpose FROM decision_log d
           JOIN (SELECT DISTINCT * FROM loan_applications) a USING (application_id))
SELECT purpose, floor((count(*) FILTER (WHERE decision = 'approve')) * 1000.0 / count(*) + 0.5) / 1000 AS approval_rate,
       count(*) AS n_decisions
FROM j GROUP BY purpose ORDER BY approval_rate DESC
"""

DECISION_MIX_SQL = """
SELECT model_version, decision, count(*) AS n_decisions FROM decision_log GROUP BY 1, 2
"""

SCORE_DISTRIBUTION_SQL = """
SELECT round(score, 2)::DECIMAL(5,2) AS score_bucket, decision, count(*) AS n_decisions
FROM decision_log GROUP BY 1, 2
"""

SCORE_HISTOGRAM_SQL = """
WITH m AS (SELECT (min(score) * 1000000)::BIGINT AS lo, (max(score) * 1000000)::BIGINT AS hi FROM decision_log),
b AS (SELECT d.decision,
        CASE WHEN m.hi = m.lo THEN 0
             ELSE least((((d.score * 1000000)::BIGINT - m.lo) * 40) // (m.hi - m.lo), 39) END AS bin, m.lo, m.hi
      FROM decision_log d, m)
SELECT decision, bin::INT AS bin, (lo * 40 + bin * (hi - lo))::DOUBLE / 40000000.0 AS bin_low,
       (lo * 40 + (bin + 1) * (hi - lo))::DOUBLE / 40000000.0 AS bin_high, count(*) AS n_decisions
FROM b GROUP BY decision, bin, lo, hi
"""

SHADOW_SUMMARY_SQL = """
SELECT count(challenger_score) AS n_shadow,
  round(avg(abs(score - challenger_score)), 4)::DOUBLE AS mean_abs_gap FROM decision_log
"""

RECENT_DECISIONS_SQL = """
SELECT * FROM decision_log ORDER BY decision_id DESC LIMIT 50
"""

RECENT_SHADOW_DECISIONS_SQL = """
SELECT * FROM decision_log WHERE challenger_score IS NOT NULL ORDER BY decision_id DESC LIMIT 10
"""

SCORE_SUMMARY_BY_MONTH_SQL = """
SELECT strftime(decided_at, '%Y-%m') AS batch_name, count(*) AS n, avg(score::DOUBLE) AS mean,
  stddev_samp(score::DOUBLE) AS std, min(score::DOUBLE) AS min,
  quantile_cont(score::DOUBLE, 0.1) AS p10, quantile_cont(score::DOUBLE, 0.5) AS p50,
  quantile_cont(score::DOUBLE, 0.9) AS p90, max(score::DOUBLE) AS max
FROM decision_log GROUP BY 1
"""

REVIEW_BAND_SQL = """
SELECT decision_id, application_id, score::DOUBLE AS score, abs(score - 0.157) <= 0.05 AS in_band
FROM decision_log
"""

COHORT_DEFAULT_RATE_SQL = """
SELECT date_trunc('month', applied_at)::DATE AS cohort_month, count(*) AS n_apps,
  avg(has_default_12m::INT) AS default_rate
FROM (SELECT DISTINCT * FROM loan_applications) WHERE has_default_12m IS NOT NULL GROUP BY 1
"""

FIRST_PRODUCTION_IDS_SQL = """
SELECT DISTINCT application_id FROM loan_applications WHERE applied_at >= TIMESTAMP '2026-01-01'
ORDER BY application_id LIMIT 5
"""

DECISION_KPIS_SQL = """
SELECT 'range' AS "window", count(*) AS n_decisions, avg((decision = 'approve')::INT) AS approval_rate
FROM decision_log WHERE decided_at >= TIMESTAMP '2026-05-03' AND decided_at < TIMESTAMP '2026-08-01'
UNION ALL
SELECT 'latest', count(*), avg((decision = 'approve')::INT)
FROM (SELECT * FROM decision_log ORDER BY decision_id DESC LIMIT 20000)
"""

DAILY_DECISIONS_SQL = """
SELECT decided_at::DATE AS day, count(*) AS n_decisions, avg((decision = 'approve')::INT) AS approval_rate
FROM decision_log GROUP BY 1
"""

DAILY_APPROVED_VOLUME_SQL = """
SELECT d.decided_at::DATE AS day, count(*) AS n_decisions,
  sum(a.amount) FILTER (WHERE d.decision = 'approve') AS approved_amount
FROM decision_log d JOIN (SELECT DISTINCT * FROM loan_applications) a USING (application_id) GROUP BY 1
"""

LATEST_MODEL_VERSION_SQL = """
SELECT model_name, max(version) AS version FROM model_versions GROUP BY 1
"""

ALIAS_RESOLUTION_SQL = """
SELECT model_name, alias, version, coalesce(threshold, 0.35) AS threshold, test_auc FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, alias ORDER BY registered_at DESC, version DESC) AS rn
  FROM model_versions WHERE alias IS NOT NULL) WHERE rn = 1
"""

_LATEST_DRIFT = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_name ORDER BY event_id DESC) AS rn
               FROM monitoring_log WHERE report_type = 'data_drift') WHERE rn = 1
"""

MEAN_SCORE_BY_MONTH_SQL = f"""
SELECT strptime(batch_name || '-01', '%Y-%m-%d')::DATE AS month_start,
  json_extract(metrics, '$.score.mean')::DOUBLE AS mean_score
FROM ({_LATEST_DRIFT}) WHERE regexp_full_match(batch_name, '[0-9]{{4}}-(0[1-9]|1[0-2])')
"""

QUALITY_BY_MONTH_SQL = """
SELECT batch_name, json_extract(metrics, '$.n_rows')::BIGINT AS n_rows,
  round(json_extract_string(metrics, '$.missing_income')::DECIMAL(38,18), 3)::DOUBLE AS missing_income,
  round(json_extract_string(metrics, '$.missing_employment_status')::DECIMAL(38,18), 3)::DOUBLE
    AS missing_employment_status
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_name ORDER BY event_id DESC) AS rn
      FROM monitoring_log WHERE report_type = 'data_quality') WHERE rn = 1)
"""

LATEST_DRIFT_STATUS_SQL = """
WITH d AS (SELECT * FROM monitoring_log WHERE report_type = 'data_drift')
SELECT (SELECT json_extract(metrics, '$.share_drifted')::DOUBLE FROM d ORDER BY event_id DESC LIMIT 1) AS latest_share,
  (SELECT max(batch_name) FROM d) AS latest_batch,
  (SELECT drift_detected::INT FROM d WHERE batch_name = (SELECT max(batch_name) FROM d)
   ORDER BY event_id DESC LIMIT 1) AS drift_flag
"""

EVENTS_PER_BATCH_SQL = """
SELECT batch_name, count(*) AS n_events FROM monitoring_log WHERE report_type = 'data_drift' GROUP BY 1
"""

RETRAIN_SIGNAL_SQL = """
WITH l AS (SELECT coalesce((SELECT json_extract(metrics, '$.share_drifted')::DOUBLE FROM monitoring_log
                            WHERE report_type = 'data_drift' ORDER BY event_id DESC LIMIT 1), 0.0) AS s)
SELECT s AS latest_share, s >= 0.3 AS retrain FROM l
"""

ORPHAN_ROWS_SQL = """
SELECT 'loan_applications' AS table_name, application_id AS row_id, client_id
FROM (SELECT DISTINCT * FROM loan_applications) WHERE client_id NOT IN (SELECT client_id FROM borrowers)
UNION ALL
SELECT 'account_txns', txn_id, client_id
FROM (SELECT DISTINCT * FROM account_txns) WHERE client_id NOT IN (SELECT client_id FROM borrowers)
"""

DUPLICATE_KEYS_SQL = """
SELECT 'borrowers' AS table_name, client_id AS key_value, count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM borrowers b2 WHERE b2.client_id = b.client_id)) AS n_variants
FROM borrowers b GROUP BY client_id HAVING count(*) >= 2
UNION ALL
SELECT 'loan_applications', application_id, count(*), count(DISTINCT (client_id, applied_at, amount, term_months,
  purpose, income, employment_status, age, credit_history_months, num_open_loans, has_default_12m))
FROM loan_applications GROUP BY application_id HAVING count(*) >= 2
UNION ALL
SELECT 'account_txns', txn_id, count(*), count(DISTINCT (client_id, txn_ts, amount, direction, category, details))
FROM account_txns GROUP BY txn_id HAVING count(*) >= 2
UNION ALL
SELECT 'decision_log', decision_id, count(*), count(DISTINCT (application_id, model_version, score, decision,
  challenger_score, decided_at))
FROM decision_log GROUP BY decision_id HAVING count(*) >= 2
"""

LOAD_SUMMARY_SQL = """
SELECT 'borrowers' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM borrowers)) AS n_rows,
  NULL::DOUBLE AS default_rate
UNION ALL
SELECT 'loan_applications', (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)),
  (SELECT avg(has_default_12m::INT) FROM (SELECT DISTINCT * FROM loan_applications))
UNION ALL
SELECT 'account_txns', (SELECT count(*) FROM (SELECT DISTINCT * FROM account_txns)), NULL
"""

CHECK_CONSTRAINTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM loan_applications), t AS (SELECT DISTINCT * FROM account_txns),
v AS (
  SELECT 'loan_applications' AS table_name, application_id AS row_id, list_filter([
    CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
    CASE WHEN term_months NOT IN (6, 12, 24, 36, 48, 60) THEN 'term_not_allowed' END,
    CASE WHEN length(purpose) > 64 THEN 'purpose_too_long' END,
    CASE WHEN length(employment_status) > 32 THEN 'employment_status_too_long' END], lambda x: x IS NOT NULL)
    AS violations FROM a
  UNION ALL
  SELECT 'account_txns', txn_id, list_filter([
    CASE WHEN direction NOT IN ('in', 'out') THEN 'direction_not_allowed' END,
    CASE WHEN length(category) > 64 THEN 'category_too_long' END], lambda x: x IS NOT NULL) FROM t)
SELECT * FROM v WHERE len(violations) > 0
"""

DRIFT_BY_MONTH_SQL = f"""
SELECT batch_name, event_id, json_extract(metrics, '$.share_drifted')::DOUBLE AS share_drifted,
  list_transform(json_extract(metrics, '$.top_drifted')::JSON[],
                 lambda p: {{'name': json_extract_string(p, '$[0]'), 'value': json_extract(p, '$[1]')::DOUBLE}})
    AS top_drifted
FROM ({_LATEST_DRIFT})
"""

MONITORING_HISTORY_SQL = """
SELECT event_id, batch_name, json_extract(metrics, '$.share_drifted')::DOUBLE AS share_drifted,
  json_extract(metrics, '$.score.mean')::DOUBLE AS mean_score,
  CASE WHEN len(json_extract(metrics, '$.top_drifted')::JSON[]) > 0 THEN array_to_string(list_transform(
    json_extract(metrics, '$.top_drifted')::JSON[],
    lambda p: json_extract_string(p, '$[0]') || ':' ||
      round(json_extract_string(p, '$[1]')::DECIMAL(38,18), 2)::DECIMAL(38,2)::VARCHAR), ', ') END AS top_drifted,
  created_at
FROM monitoring_log WHERE report_type = 'data_drift'
"""
