"""Audits of the decision log: rows that do not hold up, disparate impact, and performance by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.contract import APPROVAL_THRESHOLD, DEFAULT_STORED_THRESHOLD, FALLBACK_VERSION
from riskline.operators import evaluation as ev
from riskline.operators.monitoring_log import latest_per_key

LEAST_IMPACT_RATIO = (4, 5)  # a group approved at less than four fifths of the best group's rate is flagged


def reconcile_decisions(log: DataFrame, apps: DataFrame, versions: DataFrame, model_name: str) -> DataFrame:
    """Logged decisions with findings: an unknown application or version, or a decision against the threshold.

    Scores are held against the threshold registered for the row's version, as
    decimals of six places. ``apps`` and ``versions`` may hold copies.
    """
    registered = versions.where(F.col("model_name") == model_name).groupBy(F.col("version").cast("string").alias("model_version")).agg(
        F.coalesce(F.max("threshold"), F.lit(DEFAULT_STORED_THRESHOLD)).alias("_registered"))
    known = apps.select("application_id", F.lit(True).alias("_known")).distinct()
    rows = log.join(registered, "model_version", "left").join(known, "application_id", "left").withColumn(
        "threshold", F.when(F.col("model_version") == FALLBACK_VERSION, APPROVAL_THRESHOLD).otherwise(F.col("_registered")))
    within = F.col("score").cast("decimal(38,6)") <= F.col("threshold").cast("decimal(38,6)")
    right = F.col("decision") == F.when(within, "approve").otherwise("decline")
    findings = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), "unknown_application"), F.when(F.col("threshold").isNull(), "unknown_version"),
        F.when(F.col("threshold").isNotNull() & ~F.coalesce(right, F.lit(False)), "wrong_decision")))
    return rows.select("decision_id", "application_id", "model_version", "threshold", findings.alias("findings")).where(
        F.size("findings") > 0)


def fairness_audit(log: DataFrame, apps: DataFrame, clients: DataFrame) -> DataFrame:
    """Approval rates of the latest decisions by region and ten-year age band, against the best group of each.

    ``apps`` must have identical copies removed. Rows without a group (no borrower, no age) are left out there only.
    """
    latest = latest_per_key(log, ["application_id"], "decision_id").select("application_id", "decision")
    rows = latest.join(apps.select("application_id", "client_id", "age", "has_default_12m"), "application_id").join(
        clients.select("client_id", "region"), "client_id", "left")
    band = (F.floor(F.col("age") / 10) * 10).cast("string")
    groups = F.explode(F.array(F.struct(F.lit("region").alias("attribute"), F.col("region").alias("group_value")),
                               F.struct(F.lit("age").alias("attribute"), band.alias("group_value"))))
    approved, good = F.col("decision") == "approve", ~F.col("has_default_12m")
    stats = rows.select(groups.alias("g"), approved.alias("approved"), good.alias("good")).where("g.group_value IS NOT NULL").groupBy(
        "g.attribute", "g.group_value").agg(
        F.count("*").alias("n"), F.count_if("approved").alias("k"),
        F.avg(F.when(F.col("good"), F.col("approved").cast("double"))).alias("good_approval_rate"))
    rate = F.col("k") / F.col("n")
    best = stats.groupBy("attribute").agg(F.max_by(F.struct(F.col("n").alias("n"), F.col("k").alias("k")), rate).alias("best"))
    share = lambda k, n: F.col(k).cast("decimal(19,0)") * F.col(n).cast("decimal(18,0)")
    part, whole = LEAST_IMPACT_RATIO
    below = share("k", "best.n") * whole < share("best.k", "n") * part  # exact: no division
    return stats.join(best, "attribute").select(
        "attribute", "group_value", "n", rate.alias("approval_rate"), "good_approval_rate",
        F.when(F.col("best.k") > 0, rate / (F.col("best.k") / F.col("best.n"))).alias("impact_ratio"),
        ((F.col("best.k") > 0) & below).alias("flagged"))


def monthly_performance(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Per month of decision, how the logged scores held against the outcomes known by now.

    Of an application decided several times in a month, the latest decision
    counts. ``apps`` must have identical copies removed.
    """
    months = log.select(F.date_format("decided_at", "yyyy-MM").alias("batch_name"), "application_id", "decision_id", "score")
    decided = latest_per_key(months, ["batch_name", "application_id"], "decision_id").join(
        apps.select("application_id", F.col("has_default_12m").cast("int").alias("y")), "application_id").select(
        "batch_name", F.col("score").cast("double").alias("score"), "y")
    known = decided.where("y IS NOT NULL")
    by = ["batch_name"]
    counts = decided.groupBy(*by).agg(
        F.count("*").alias("n_decided"), F.count("y").alias("n_labelled"), F.avg("y").alias("default_rate"),
        F.avg(F.when(F.col("y").isNotNull(), F.col("score"))).alias("mean_score"))
    # A month whose decisions all name unknown applications still has its row.
    return (months.select(*by).distinct().join(counts, by, "left").join(ev.roc_auc_gini(known, "y", "score", by).select(*by, "auc"), by, "left")
            .join(ev.brier_score(known, "y", "score", by).select(*by, "brier"), by, "left")
            .join(ev.calibration_error(known, "y", "score", by), by, "left")
            .fillna(0, ["n_decided", "n_labelled"])
            .select(*by, "n_decided", "n_labelled", "default_rate", "mean_score", "auc", "brier", "ece"))


def swap_sets(log: DataFrame, apps: DataFrame, production_threshold: float, candidate_threshold: float) -> DataFrame:
    """Whom production and candidate model would approve, alone or both, and how those applicants repaid.

    Of each application the latest decision with a challenger score counts. Scores
    and thresholds are compared as decimals of six places. Always four rows.
    ``apps`` must have identical copies removed.
    """
    within = lambda score, threshold: F.col(score).cast("decimal(38,6)") <= F.lit(threshold).cast("decimal(38,6)")
    production, candidate = within("score", production_threshold), within("challenger_score", candidate_threshold)
    name = (F.when(production & candidate, "both_approve").when(candidate, "swap_in").when(production, "swap_out")
            .otherwise("both_decline"))
    latest = latest_per_key(log.select("application_id", "decision_id", "score", "challenger_score").where(
        "challenger_score IS NOT NULL"), ["application_id"], "decision_id")
    found = latest.join(apps.select("application_id", "amount", "has_default_12m"), "application_id").groupBy(
        name.alias("swap_set")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("total_amount"), F.count("has_default_12m").alias("n_labelled"),
        F.avg(F.col("has_default_12m").cast("double")).alias("default_rate"))
    every = log.sparkSession.createDataFrame([(s,) for s in ("both_approve", "swap_in", "swap_out", "both_decline")], "swap_set string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return every.join(found, "swap_set", "left").select(
        "swap_set", count("n"), F.coalesce("total_amount", F.lit(0)).cast("decimal(24,2)").alias("total_amount"),
        count("n_labelled"), "default_rate")
