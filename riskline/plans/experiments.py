"""Experiment jobs: offer trial gain curves, segment sizing and A/B arm read-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import experiments as ex
from riskline.operators import scoring as sc
from riskline.plans.evaluation import scored_outcomes
from riskline.plans.scoring import SCORECARD_SCORES_SQL
from riskline.session import materialize
from riskline.sources import tables as tb


def _experiment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    risk = sc.scorecard_scores(tb.applications(spark, tables_dir))
    return ex.experiment_rows(tb.read_table(spark, tables_dir, "offer_trial"), risk)


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, conversion, treated share and risk AUC of the offer experiment."""
    return ex.experiment_summary(_experiment_rows(spark, tables_dir))


def cumulative_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.cumulative_gain(_experiment_rows(spark, tables_dir))


def gain_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.gain_metrics(ex.cumulative_gain(_experiment_rows(spark, tables_dir)))


def _labelled_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = tb.applications(spark, tables_dir).filter(F.col("has_default_12m").isNotNull())
    return apps.join(tb.borrowers(spark, tables_dir).select("client_id", "region"), "client_id", "inner")


def segment_sample_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, applicants needed per arm to detect a one-point change in default rate."""
    return ex.segment_sample_size(_labelled_by_region(spark, tables_dir), ["region"])


def segment_test_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    sizes = ex.segment_sample_size(_labelled_by_region(spark, tables_dir), ["region"])
    apps = tb.applications(spark, tables_dir).join(
        tb.borrowers(spark, tables_dir).select("client_id", "region"), "client_id", "inner")
    return ex.segment_test_duration(apps, sizes, ["region"])


def arm_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment arm: approval, bad rate, mean score, cost, and a test of A against B."""
    apps = tb.applications(spark, tables_dir)
    rows = scored_outcomes(tb.decision_log(spark, tables_dir), apps)
    arms = sc.assign_arms(apps).filter(F.col("arm").isin("A", "B"))
    return ex.arm_readout(rows.join(arms, "application_id", "inner"))


# Oracle SQL (DuckDB dialect) for the experiment jobs; tests compare with it.
_EXPERIMENT_ROWS = """
SELECT t.application_id, t.treatment, t.converted, s.score AS risk
FROM offer_trial t JOIN ({scorecard}) s USING (application_id)
WHERE t.converted IS NOT NULL AND s.score IS NOT NULL
"""

_ROWS = _EXPERIMENT_ROWS.replace("{scorecard}", SCORECARD_SCORES_SQL)

CUMULATIVE_GAIN_SQL = """
WITH r AS ({rows}),
k AS (SELECT application_id, row_number() OVER (ORDER BY risk DESC, application_id) AS rank,
        sum(converted) OVER (ORDER BY risk DESC, application_id ROWS UNBOUNDED PRECEDING) AS cum,
        count(*) OVER () AS n, sum(converted) OVER () AS total FROM r)
SELECT application_id, rank, rank / n AS cum_share, CASE WHEN total > 0 THEN cum / total END AS cum_outcome FROM k
""".replace("{rows}", _ROWS)

GAIN_METRICS_SQL = """
WITH c AS ({curve}), n AS (SELECT max(rank) AS n FROM c),
d AS (SELECT ceil(10 * rank / n) AS decile, arg_max(cum_outcome, rank) AS g FROM c, n GROUP BY 1)
SELECT (SELECT max(cum_outcome) FROM c WHERE cum_share <= 0.2) AS uplift_at_20pct,
       (SELECT max(cum_outcome) FROM c WHERE cum_share <= 0.2) / 0.2 AS top20_lift,
       (SELECT avg(g) - 0.5 FROM d) AS auuc_approx
""".replace("{curve}", CUMULATIVE_GAIN_SQL)

EXPERIMENT_SUMMARY_SQL = """
WITH r AS ({rows}),
u AS (SELECT sum(CASE WHEN p.risk > q.risk THEN 1.0 WHEN p.risk = q.risk THEN 0.5 ELSE 0 END) AS u
      FROM r p JOIN r q ON p.converted = 1 AND q.converted = 0),
c AS (SELECT count(*) AS n, avg(converted) AS conversion_rate, avg(treatment) AS treated_share,
        sum(converted) AS pos, sum(1 - converted) AS neg FROM r)
SELECT n, conversion_rate, treated_share, CASE WHEN pos > 0 AND neg > 0 THEN u / (pos * neg) END AS risk_auc
FROM c, u
""".replace("{rows}", _ROWS)

SEGMENT_SAMPLE_SIZE_SQL = """
WITH r AS (SELECT b.region, avg(a.has_default_12m::INT) AS p
           FROM (SELECT DISTINCT * FROM loan_applications) a JOIN borrowers b USING (client_id)
           WHERE a.has_default_12m IS NOT NULL GROUP BY 1),
m AS (SELECT region, p, p + 0.01 AS q, (p + p + 0.01) / 2 AS m FROM r)
SELECT region, p AS baseline_rate,
  greatest(2, ceil(pow(1.96 * sqrt(2 * m * (1 - m)) + 0.8416212335729143 * sqrt(p * (1 - p) + q * (1 - q)), 2)
    / (0.01 * 0.01)))::BIGINT AS n_per_arm
FROM m
"""

SEGMENT_TEST_DURATION_SQL = """
WITH s AS ({sizes}),
v AS (SELECT b.region, count(DISTINCT a.application_id)
        / (date_diff('day', min(a.applied_at::DATE), max(a.applied_at::DATE)) + 1) AS daily_volume
      FROM (SELECT DISTINCT * FROM loan_applications) a JOIN borrowers b USING (client_id) GROUP BY 1)
SELECT region, daily_volume, n_per_arm,
  ceil(n_per_arm / greatest(daily_volume * 0.1 / 2, 1))::BIGINT AS days
FROM s JOIN v USING (region)
""".replace("{sizes}", SEGMENT_SAMPLE_SIZE_SQL)



def two_model_uplift(spark: SparkSession, tables_dir: str, rounds: int = 200) -> DataFrame:
    """Per arm, out-of-fold boosted conversion models; treated and control probabilities and uplift."""
    apps = tb.applications(spark, tables_dir)
    rows = _experiment_rows(spark, tables_dir).join(
        apps.select("application_id", "amount", "income", "term_months", "age", "credit_history_months",
                    "num_open_loans"), "application_id", "inner")
    return ex.two_model_uplift(materialize(rows), rounds=rounds)

# Everything but the p-value (which needs the normal tail function).
ARM_READOUT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY decision_id DESC) AS rn
                 FROM decision_log) WHERE rn = 1),
r AS (SELECT CASE WHEN l.application_id % 100 < 5 THEN 'A' ELSE 'B' END AS arm, l.score::DOUBLE AS s,
        a.has_default_12m::INT AS y, a.amount::DOUBLE AS amt
      FROM latest l JOIN (SELECT DISTINCT * FROM loan_applications) a USING (application_id)
      WHERE a.has_default_12m IS NOT NULL AND l.application_id % 100 < 10),
g AS (SELECT arm, count(*) AS n, avg((s <= 0.157)::INT) AS approval_rate, sum((s <= 0.157)::INT) AS k,
        (count(*) FILTER (WHERE s <= 0.157 AND y = 1)) / greatest(sum((s <= 0.157)::INT), 1) AS bad_rate_among_approved,
        avg(s) AS mean_score,
        (coalesce(sum(amt) FILTER (WHERE s <= 0.157 AND y = 1), 0)
          + 0.2 * coalesce(sum(amt) FILTER (WHERE s > 0.157 AND y = 0), 0)) / greatest(count(*), 1)
          AS cost_per_applicant
      FROM r GROUP BY arm),
t AS (SELECT (SELECT n FROM g WHERE arm = 'A') AS na, (SELECT n FROM g WHERE arm = 'B') AS nb,
             (SELECT k FROM g WHERE arm = 'A') AS ka, (SELECT k FROM g WHERE arm = 'B') AS kb),
z AS (SELECT CASE WHEN na > 0 AND nb > 0 AND (ka + kb) / (na + nb) > 0 AND (ka + kb) / (na + nb) < 1 THEN
        (ka / na - kb / nb) / sqrt((ka + kb) / (na + nb) * (1 - (ka + kb) / (na + nb)) * (1 / na + 1 / nb)) END AS z
      FROM t)
SELECT arm, n, approval_rate, bad_rate_among_approved, mean_score, cost_per_applicant, z FROM g, z
"""
