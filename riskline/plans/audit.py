"""Audit jobs over the decision log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.contract import DEFAULT_STORED_THRESHOLD
from riskline.operators import audit
from riskline.operators.registry import alias_resolution
from riskline.plans.models import MODEL_NAME
from riskline.session import materialize, work_dir
from riskline.sources import landing as ld
from riskline.sources import tables as tb


def reconcile_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged decisions that the applications, the registry or their own score contradict."""
    return audit.reconcile_decisions(tb.decision_log(spark, tables_dir), tb.read_table(spark, tables_dir, "loan_applications"),
                                     tb.read_table(spark, tables_dir, "model_versions"), MODEL_NAME)


def fairness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disparate impact of logged decisions by region and age."""
    return audit.fairness_audit(tb.decision_log(spark, tables_dir), tb.applications(spark, tables_dir), tb.borrowers(spark, tables_dir))


def report_model_performance(spark: SparkSession, tables_dir: str, created_at: str = "2026-08-01 00:00:00",
                             log_path: str | None = None) -> DataFrame:
    """Performance of each month's logged decisions, also appended to the monitoring log as one event per month."""
    report = materialize(audit.monthly_performance(tb.decision_log(spark, tables_dir), tb.applications(spark, tables_dir)))
    events = report.select(
        "batch_name", F.lit("model_performance").alias("report_type"), F.lit(None).cast("boolean").alias("drift_detected"),
        F.to_json(F.struct(*[c for c in report.columns if c != "batch_name"])).alias("metrics"))
    ld.append_monitoring_events(tb.read_table(spark, tables_dir, "monitoring_log"), events,
                                log_path or os.path.join(work_dir(spark, "monitoring"), "monitoring_log"), created_at)
    return report


def swap_set_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who would be newly approved or declined if the candidate model replaced the production model."""
    named = alias_resolution(tb.read_table(spark, tables_dir, "model_versions")).where(F.col("model_name") == MODEL_NAME)
    thresholds = {r.alias: r.threshold for r in named.where(F.col("alias").isin("production", "candidate")).collect()}
    return audit.swap_sets(tb.decision_log(spark, tables_dir), tb.applications(spark, tables_dir),
                           *(thresholds.get(alias, DEFAULT_STORED_THRESHOLD) for alias in ("production", "candidate")))


# Reference SQL (DuckDB dialect), which tests compare the jobs with.
RECONCILE_DECISIONS_SQL = """
WITH v AS (SELECT DISTINCT version::VARCHAR AS model_version, coalesce(threshold, 0.35) AS t FROM model_versions WHERE model_name = 'credit_pd'),
r AS (SELECT d.*, CASE WHEN d.model_version = 'fallback-rule' THEN 0.157 ELSE v.t END::DOUBLE AS threshold,
        d.application_id IN (SELECT application_id FROM loan_applications) AS known
      FROM decision_log d LEFT JOIN v USING (model_version)),
f AS (SELECT *, list_filter([CASE WHEN NOT known THEN 'unknown_application' END, CASE WHEN threshold IS NULL THEN 'unknown_version' END,
        CASE WHEN threshold IS NOT NULL AND decision <> CASE WHEN score <= threshold::DECIMAL(8,6) THEN 'approve' ELSE 'decline' END
             THEN 'wrong_decision' END], lambda x: x IS NOT NULL) AS findings FROM r)
SELECT decision_id, application_id, model_version, threshold, findings FROM f WHERE len(findings) > 0
"""

FAIRNESS_AUDIT_SQL = """
WITH d AS (SELECT application_id, arg_max(decision, decision_id) = 'approve' AS ok FROM decision_log GROUP BY 1),
a AS (SELECT DISTINCT * FROM loan_applications),
g AS (SELECT 'region' AS attribute, region AS group_value, ok, has_default_12m AS bad FROM d JOIN a USING (application_id) JOIN borrowers USING (client_id)
      UNION ALL SELECT 'age', (age // 10 * 10)::VARCHAR, ok, has_default_12m FROM d JOIN a USING (application_id) WHERE age IS NOT NULL),
s AS (SELECT attribute, group_value, count(*) AS n, avg(ok::INT) AS approval_rate, avg(ok::INT) FILTER (NOT bad) AS good_approval_rate
      FROM g GROUP BY 1, 2),
r AS (SELECT *, approval_rate / nullif(max(approval_rate) OVER (PARTITION BY attribute), 0) AS impact_ratio FROM s)
SELECT *, coalesce(impact_ratio < 0.8, false) AS flagged FROM r
"""

REPORT_MODEL_PERFORMANCE_SQL = """
WITH m AS (SELECT strftime(decided_at, '%Y-%m') AS batch_name, application_id, arg_max(score::DOUBLE, decision_id) AS score
           FROM decision_log GROUP BY 1, 2),
a AS (SELECT DISTINCT application_id, has_default_12m::INT AS y FROM loan_applications),
s AS (SELECT batch_name, score, y FROM m JOIN a USING (application_id)),
p AS (SELECT batch_name, avg(CASE WHEN b.score > g.score THEN 1.0 WHEN b.score = g.score THEN 0.5 ELSE 0 END) AS auc
      FROM (SELECT * FROM s WHERE y = 1) b JOIN (SELECT * FROM s WHERE y = 0) g USING (batch_name) GROUP BY 1),
b AS (SELECT batch_name, least(greatest((SELECT count(*) FROM range(11) e(k) WHERE k * 0.1::DOUBLE <= score) - 1, 0), 9) AS bin,
        count(*) AS n, abs(avg(score) - avg(y)) AS gap FROM s WHERE y IS NOT NULL GROUP BY 1, 2),
e AS (SELECT batch_name, sum(n * gap) / sum(n) AS ece FROM b GROUP BY 1)
SELECT x.batch_name, count(s.score) AS n_decided, count(y) AS n_labelled, avg(y) AS default_rate, avg(score) FILTER (y IS NOT NULL) AS mean_score,
  any_value(auc) AS auc, avg((score - y) ** 2) AS brier, any_value(ece) AS ece
FROM (SELECT DISTINCT batch_name FROM m) x LEFT JOIN s USING (batch_name) LEFT JOIN p USING (batch_name) LEFT JOIN e USING (batch_name) GROUP BY 1
"""

SWAP_SET_ANALYSIS_SQL = """
WITH t AS (SELECT coalesce(max(CASE WHEN alias = 'production' THEN t END), 0.35)::DECIMAL(18,6) AS production,
             coalesce(max(CASE WHEN alias = 'candidate' THEN t END), 0.35)::DECIMAL(18,6) AS candidate
           FROM (SELECT alias, arg_max(coalesce(threshold, 0.35), (registered_at, version)) AS t FROM model_versions
                 WHERE model_name = 'credit_pd' GROUP BY 1)),
d AS (SELECT application_id, arg_max(score, decision_id) AS score, arg_max(challenger_score, decision_id) AS challenger_score
      FROM decision_log WHERE challenger_score IS NOT NULL GROUP BY 1),
s AS (SELECT CASE WHEN score <= production AND challenger_score <= candidate THEN 'both_approve' WHEN challenger_score <= candidate THEN 'swap_in'
               WHEN score <= production THEN 'swap_out' ELSE 'both_decline' END AS swap_set, amount, has_default_12m
      FROM d JOIN (SELECT DISTINCT * FROM loan_applications) USING (application_id), t)
SELECT n.swap_set, count(s.amount) AS n, coalesce(sum(amount), 0) AS total_amount, count(has_default_12m) AS n_labelled,
  avg(has_default_12m::INT) AS default_rate
FROM (VALUES ('both_approve'), ('swap_in'), ('swap_out'), ('both_decline')) n(swap_set) LEFT JOIN s USING (swap_set) GROUP BY 1
"""
