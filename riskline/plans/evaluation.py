"""Evaluation jobs over logged decisions once their outcomes are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import evaluation as ev
from riskline.operators.monitoring_log import latest_per_key
from riskline.sources import tables as tb


def scored_outcomes(decisions: DataFrame, apps: DataFrame) -> DataFrame:
    """Latest logged decision per application joined to its realised label.

    Columns: application_id, model_version, score (double), challenger_score
    (double), y (0/1), amount.
    """
    latest = latest_per_key(decisions, ["application_id"], "decision_id")
    labelled = apps.filter(F.col("has_default_12m").isNotNull()).select(
        "application_id", "amount", F.col("has_default_12m").cast("int").alias("y"))
    return latest.join(labelled, "application_id", "inner").select(
        "application_id", "model_version", F.col("score").cast("double").alias("score"),
        F.col("challenger_score").cast("double").alias("challenger_score"), "y", "amount")


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_outcomes(tb.decision_log(spark, tables_dir), tb.applications(spark, tables_dir))


def roc_auc_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and Gini of logged scores against realised defaults, per model version."""
    return ev.roc_auc_gini(_scored(spark, tables_dir), "y", "score", ["model_version"])


def ks_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.ks_statistic(_scored(spark, tables_dir), "y", "score", ["model_version"])


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.average_precision(_scored(spark, tables_dir), "y", "score", ["model_version"])


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.brier_score(_scored(spark, tables_dir), "y", "score", ["model_version"])


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.calibration_curve(_scored(spark, tables_dir), "y", "score", ["model_version"])


def calibration_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.calibration_error(_scored(spark, tables_dir), "y", "score", ["model_version"])


def optimal_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.optimal_threshold(_scored(spark, tables_dir), "y", "score")


def business_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.business_summary(_scored(spark, tables_dir), "y", "score", "amount").drop("mean_score")


def champion_challenger_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion and challenger scores compared on the same labelled applications."""
    shadowed = tb.decision_log(spark, tables_dir).filter(F.col("challenger_score").isNotNull())
    rows = scored_outcomes(shadowed, tb.applications(spark, tables_dir))
    long = rows.select("y", F.explode(F.array(
        F.struct(F.lit("champion").alias("role"), F.col("score").alias("s")),
        F.struct(F.lit("challenger").alias("role"), F.col("challenger_score").alias("s")))).alias("r")
    ).select("y", "r.role", "r.s")
    auc = ev.roc_auc_gini(long, "y", "s", ["role"]).select("role", "auc")
    brier = ev.brier_score(long, "y", "s", ["role"])
    ece = ev.calibration_error(long, "y", "s", ["role"])
    return brier.join(auc, "role", "left").join(ece, "role", "left").select("role", "n", "auc", "brier", "ece")


def rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman agreement between champion and challenger scores in the log."""
    shadowed = tb.decision_log(spark, tables_dir).filter(F.col("challenger_score").isNotNull()).select(
        F.col("score").cast("double").alias("score"),
        F.col("challenger_score").cast("double").alias("challenger_score"))
    return ev.spearman(shadowed, "score", "challenger_score")


# Oracle SQL (DuckDB dialect) for the evaluation jobs, stated with plain
# window functions over the scored rows; tests compare the Spark jobs with it.
SCORED_OUTCOMES_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY decision_id DESC) AS rn
                 FROM decision_log) WHERE rn = 1),
apps AS (SELECT DISTINCT application_id, amount, has_default_12m FROM loan_applications)
SELECT l.application_id, l.model_version, l.score::DOUBLE AS score,
       l.challenger_score::DOUBLE AS challenger_score, a.has_default_12m::INT AS y, a.amount
FROM latest l JOIN apps a USING (application_id) WHERE a.has_default_12m IS NOT NULL
"""

ROC_AUC_GINI_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL}),
pairs AS (
  SELECT p.model_version, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
  FROM s p JOIN s n ON p.model_version = n.model_version AND p.y = 1 AND n.y = 0 GROUP BY 1),
c AS (SELECT model_version, sum(y)::BIGINT AS n_pos, sum(1 - y)::BIGINT AS n_neg FROM s GROUP BY 1)
SELECT c.model_version, n_pos, n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN 2 * u / (n_pos * n_neg) - 1 END AS gini
FROM c LEFT JOIN pairs USING (model_version)
"""

KS_STATISTIC_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL}),
c AS (SELECT model_version, sum(y) AS P, sum(1 - y) AS N FROM s GROUP BY 1),
t AS (SELECT DISTINCT model_version, score AS t FROM s),
r AS (SELECT t.model_version, t.t,
        (SELECT count(*) FROM s WHERE s.model_version = t.model_version AND s.y = 1 AND s.score >= t.t) AS tp,
        (SELECT count(*) FROM s WHERE s.model_version = t.model_version AND s.y = 0 AND s.score >= t.t) AS fp
      FROM t)
SELECT c.model_version,
  CASE WHEN P > 0 AND N > 0 THEN greatest(max(tp / P - fp / N), 0) END AS ks
FROM c JOIN r USING (model_version) GROUP BY c.model_version, P, N
"""

AVERAGE_PRECISION_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL}),
c AS (SELECT model_version, sum(y) AS P FROM s GROUP BY 1),
d AS (SELECT model_version, score, sum(y) AS pos, count(*) AS cnt FROM s GROUP BY 1, 2),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(cnt) OVER w AS k FROM d
      WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
SELECT c.model_version, CASE WHEN P > 0 THEN sum(pos / P * tp / k) END AS pr_auc
FROM c JOIN r USING (model_version) GROUP BY c.model_version, P
"""

BRIER_SCORE_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL})
SELECT model_version, count(*) AS n, avg((score - y) * (score - y)) AS brier FROM s GROUP BY 1
"""

CALIBRATION_CURVE_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL}),
b AS (SELECT *, least(greatest(
        (SELECT count(*) FROM range(11) e(k) WHERE k * 0.1::DOUBLE <= score) - 1, 0), 9)::INT AS bin FROM s)
SELECT model_version, bin, count(*) AS n, avg(score) AS mean_predicted, avg(y) AS observed_rate
FROM b GROUP BY 1, 2
"""

CALIBRATION_ERROR_SQL = f"""
WITH c AS ({CALIBRATION_CURVE_SQL})
SELECT model_version, sum(n * abs(mean_predicted - observed_rate)) / sum(n) AS ece FROM c GROUP BY 1
"""

OPTIMAL_THRESHOLD_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL}),
g AS (SELECT 0.01 + i * ((0.99 - 0.01) / 400) AS t FROM range(401) r(i)),
c AS (SELECT g.t,
        count(*) FILTER (WHERE s.score <= g.t AND s.y = 1) AS fp,
        count(*) FILTER (WHERE s.score > g.t AND s.y = 0) AS fn
      FROM g CROSS JOIN s GROUP BY g.t)
SELECT t AS threshold, 1.0 * fp + 0.2 * fn AS cost, fp AS n_false_positive, fn AS n_false_negative
FROM c ORDER BY cost, t LIMIT 1
"""

BUSINESS_SUMMARY_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL}),
f AS (SELECT *, amount::DOUBLE AS a, score <= 0.157 AS ap FROM s)
SELECT count(*) AS n, avg(ap::INT) AS approval_rate, sum(ap::INT) AS n_approved,
  count(*) FILTER (WHERE ap AND y = 1) AS n_false_positive,
  count(*) FILTER (WHERE NOT ap AND y = 0) AS n_false_negative,
  (count(*) FILTER (WHERE ap AND y = 1)) / greatest(sum(ap::INT), 1) AS bad_rate_among_approved,
  coalesce(sum(a * score) FILTER (WHERE ap AND y = 1), 0) AS expected_loss,
  coalesce(sum(a * (1 - score)) FILTER (WHERE NOT ap AND y = 0), 0) AS opportunity_cost,
  coalesce(sum(a) FILTER (WHERE ap AND y = 1), 0) + 0.2 * coalesce(sum(a) FILTER (WHERE NOT ap AND y = 0), 0)
    AS total_cost,
  (coalesce(sum(a) FILTER (WHERE ap AND y = 1), 0) + 0.2 * coalesce(sum(a) FILTER (WHERE NOT ap AND y = 0), 0))
    / greatest(count(*), 1) AS cost_per_applicant
FROM f
"""

RANK_CORRELATION_SQL = """
WITH s AS (SELECT score::DOUBLE AS a, challenger_score::DOUBLE AS b FROM decision_log
           WHERE challenger_score IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2.0 AS rb FROM s)
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0 THEN corr(ra, rb) END AS spearman
FROM r
"""
