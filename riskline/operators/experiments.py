"""Experiment analysis: gain curves, sizing per segment, arm read-outs and uplift models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.contract import APPROVAL_THRESHOLD
from riskline.functions.stats import normal_two_sided_p
from riskline.operators import boosting
from riskline.operators.evaluation import business_summary, roc_auc_gini, with_scalars
from riskline.operators.ordered import running_sums
from riskline.session import materialize, ship_package

Z_975 = 1.96  # two-sided 5 % critical value used by the sizing rule
Z_POWER_80 = 0.8416212335729143  # standard normal quantile of 0.8


def experiment_rows(trial: DataFrame, risk: DataFrame) -> DataFrame:
    """Offer-trial rows with a known outcome and a risk score."""
    known = trial.filter(F.col("converted").isNotNull())
    scored = risk.filter(F.col("score").isNotNull()).select("application_id", F.col("score").alias("risk"))
    return known.join(scored, "application_id", "inner")


def experiment_summary(rows: DataFrame) -> DataFrame:
    """Size, conversion rate, treated share and AUC of risk against conversion."""
    base = rows.agg(F.count("*").alias("n"), F.avg(F.col("converted").cast("double")).alias("conversion_rate"),
                    F.avg(F.col("treatment").cast("double")).alias("treated_share"))
    auc = roc_auc_gini(rows, "converted", "risk").select(F.col("auc").alias("risk_auc"))
    return with_scalars(base, auc)


def cumulative_gain(rows: DataFrame, score: str = "risk", outcome: str = "converted",
                    id_col: str = "application_id") -> DataFrame:
    """Rank rows by descending score (ties by id); cumulative share of rows and of outcomes."""
    run = running_sums(rows.select(id_col, score, outcome), [], score,
                       {"rank": F.lit(1).cast("long"), "_cum": F.col(outcome).cast("long")},
                       descending=True, tie_cols=[id_col])
    totals = rows.agg(F.count("*").alias("_n"), F.sum(F.col(outcome).cast("long")).alias("_total"))
    run = with_scalars(run, totals)
    return run.select(id_col, "rank", (F.col("rank") / F.col("_n")).alias("cum_share"),
                      F.when(F.col("_total") > 0, F.col("_cum") / F.col("_total")).alias("cum_outcome"))


def gain_metrics(curve: DataFrame) -> DataFrame:
    """Gain at the top 20 %, its lift, and the mean decile-end gain minus 0.5."""
    c = with_scalars(curve, curve.agg(F.max("rank").alias("_n")))
    decile = F.ceil(F.lit(10) * F.col("rank") / F.col("_n"))
    ends = c.groupBy(decile.alias("decile")).agg(F.max_by("cum_outcome", "rank").alias("end_gain"))
    top = c.agg(F.max(F.when(F.col("cum_share") <= F.lit(0.2), F.col("cum_outcome"))).alias("uplift_at_20pct"))
    auuc = ends.agg((F.avg("end_gain") - F.lit(0.5)).alias("auuc_approx"))
    out = with_scalars(top, auuc)
    return out.select("uplift_at_20pct", (F.col("uplift_at_20pct") / F.lit(0.2)).alias("top20_lift"),
                      "auuc_approx")


def sample_size(p: F.Column, mde: float, z_alpha: float = Z_975, z_power: float = Z_POWER_80) -> F.Column:
    """Rows per arm to detect a change of ``mde`` from base rate ``p`` (two-proportion test)."""
    q = p + F.lit(mde)
    m = (p + q) / F.lit(2.0)
    root = (F.lit(z_alpha) * F.sqrt(F.lit(2.0) * m * (F.lit(1.0) - m))
            + F.lit(z_power) * F.sqrt(p * (F.lit(1.0) - p) + q * (F.lit(1.0) - q)))
    return F.greatest(F.lit(2), F.ceil(F.pow(root, 2) / F.lit(mde * mde))).cast("long")


def segment_sample_size(labelled: DataFrame, by: list[str], mde: float = 0.01) -> DataFrame:
    """Per segment: observed default rate and rows needed per arm."""
    rates = labelled.groupBy(*by).agg(F.avg(F.col("has_default_12m").cast("double")).alias("baseline_rate"))
    return rates.select(*by, "baseline_rate", sample_size(F.col("baseline_rate"), mde).alias("n_per_arm"))


def segment_test_duration(apps: DataFrame, sizes: DataFrame, by: list[str], holdout_share: float = 0.1) -> DataFrame:
    """Days an experiment needs: per-arm size over the daily volume routed to each arm."""
    traffic = apps.groupBy(*by).agg(
        F.countDistinct("application_id").alias("_n"),
        (F.datediff(F.max(F.to_date("applied_at")), F.min(F.to_date("applied_at"))) + F.lit(1)).alias("_days"))
    volume = F.col("_n") / F.col("_days").cast("double")
    per_arm_daily = F.greatest(F.col("daily_volume") * F.lit(holdout_share) / F.lit(2.0), F.lit(1.0))
    return (sizes.join(traffic.select(*by, volume.alias("daily_volume")), by, "inner")
            .select(*by, "daily_volume", "n_per_arm", F.ceil(F.col("n_per_arm") / per_arm_daily).cast("long")
                    .alias("days")))


def arm_readout(rows: DataFrame, threshold: float = APPROVAL_THRESHOLD) -> DataFrame:
    """Per arm (A, B): approval, bad rate, mean score and cost; pooled z test of approval rates."""
    ship_package(rows.sparkSession)
    per_arm = business_summary(rows, "y", "score", "amount", threshold, by=["arm"])
    stats = per_arm.select("arm", "n", "n_approved").groupBy().pivot("arm", ["A", "B"]).agg(
        F.first("n").alias("n"), F.first("n_approved").alias("k"))
    na, nb = F.col("A_n").cast("double"), F.col("B_n").cast("double")
    p = (F.col("A_k") + F.col("B_k")).cast("double") / (na + nb)
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    valid = (na > 0) & (nb > 0) & (p > 0) & (p < 1)
    z = F.when(valid, (F.col("A_k") / na - F.col("B_k") / nb) / se)
    test = stats.select(z.alias("z")).withColumn("p_value", normal_two_sided_p(F.col("z"))).withColumn(
        "significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(0.05)))
    out = with_scalars(per_arm, test)
    return out.select("arm", "n", "approval_rate", "bad_rate_among_approved", "mean_score",
                      "cost_per_applicant", "z", "p_value", "significant")


def normal_quantile(p: float) -> float:
    """Standard normal quantile by bisection on ``math.erfc`` (a scalar helper for parameters)."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(-mid / math.sqrt(2)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


UPLIFT_COVARIATES = ["risk", "amount", "income", "term_months", "age", "credit_history_months", "num_open_loans"]


def two_model_uplift(rows: DataFrame, covariates: list[str] = UPLIFT_COVARIATES, folds: int = 3,
                     rounds: int = 200, depth: int = 3, rate: float = 0.05, seed: int = 42,
                     id_col: str = "application_id") -> DataFrame:
    """Out-of-fold conversion probabilities under treatment and control, their difference and own-arm score.

    Rows are split into ``folds`` by a seeded hash of the id. For each fold, one
    boosted model per arm learns from that arm's rows outside the fold, and
    both score every row of the fold. All models grow in the same passes.
    """
    from pyspark.ml.feature import VectorAssembler

    # Trees split on a sentinel for missing values.
    data = rows.select(id_col, "treatment", F.col("converted").cast("double").alias("label"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in covariates]) \
        .withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(folds)).cast("int"))
    data = materialize(VectorAssembler(inputCols=covariates, outputCol="features").transform(data))
    jobs = data.withColumn("arm", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "held", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    held = F.col("held") == F.col("fold")
    jobs = jobs.where(held | (F.col("arm") == F.col("treatment"))).select(
        (2 * F.col("held") + F.col("arm")).alias("model"), F.col(id_col).alias("key"), "features", "label",
        F.when(held, 0.0).otherwise(1.0).alias("weight"))
    settings = boosting.Settings(rounds=rounds, depth=depth, rate=rate, row_share=1.0, column_share=1.0, least_weight=1.0, seed=seed)
    arm = lambda k: F.max(F.when(F.col("model") % 2 == k, F.col("score")))
    # A row's own fold is the one for which both arms' models have not seen it.
    scores = boosting.fit(jobs, settings).scores().withColumn("held", F.floor(F.col("model") / 2).cast("int"))
    out = data.join(scores, (F.col(id_col) == F.col("key")) & (F.col("fold") == F.col("held"))).groupBy(
        id_col, "treatment", F.col("label").cast("int").alias("converted")).agg(
        arm(1).alias("p_treated"), arm(0).alias("p_control"))
    return out.select("*", (F.col("p_treated") - F.col("p_control")).alias("uplift"),
                      F.when(F.col("treatment") == 1, F.col("p_treated")).otherwise(F.col("p_control"))
                      .alias("own_arm_score"))
