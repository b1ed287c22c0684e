"""Reports over the decision log, the applications and the borrowers.

All are single-pass aggregates or top-k reads, planned with partial
(map-side) aggregation; "latest per key" uses ``max_by`` aggregates instead of
a sorted window so it also combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.contract import APPROVAL_THRESHOLD
from riskline.functions.expressions import month_name, rounded_share

def approved() -> Column:
    return F.col("decision") == "approve"


def approval_rate(n_approved: Column, n: Column, places: int | None = None) -> Column:
    if places is None:
        return F.when(n > 0, n_approved.cast("double") / n.cast("double"))
    return rounded_share(n_approved, n, places)


def enrich_decisions(decisions: DataFrame, apps: DataFrame, clients: DataFrame | None = None) -> DataFrame:
    """Decisions with the application's amount and purpose (and the client's region)."""
    df = decisions.join(apps.select("application_id", "client_id", "amount", "purpose"),
                        "application_id", "inner")
    if clients is not None:
        df = df.join(clients.select("client_id", "region"), "client_id", "inner")
    return df


def approval_by(enriched: DataFrame, column: str) -> DataFrame:
    """Approval rate (3 places, half up) and decision count per value of ``column``."""
    return (enriched.groupBy(column)
            .agg(F.count_if(approved()).alias("_approved"), F.count("*").alias("n_decisions"))
            .select(column, approval_rate(F.col("_approved"), F.col("n_decisions"), 3).alias("approval_rate"),
                    "n_decisions")
            .orderBy(F.desc("approval_rate"), F.asc_nulls_first(column)))


def decision_mix(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("model_version", "decision").agg(F.count("*").alias("n_decisions"))


def score_distribution(decisions: DataFrame) -> DataFrame:
    """Count by decision and score rounded half up to two places."""
    bucket = F.round(F.col("score"), 2).cast("decimal(5,2)")
    return decisions.groupBy(bucket.alias("score_bucket"), "decision").agg(F.count("*").alias("n_decisions"))


def score_histogram(decisions: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram per decision between the global min and max score.

    Bin membership uses exact integer arithmetic on the micro-unit scores. The
    two bounds come from one global aggregate (two scalars).
    """
    micro = (F.col("score") * F.lit(1_000_000)).cast("long")
    bounds = decisions.agg(F.min(micro).alias("lo"), F.max(micro).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return decisions.sparkSession.createDataFrame(
            [], "decision string, bin int, bin_low double, bin_high double, n_decisions long")
    span = hi - lo
    if span == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((micro - F.lit(lo)) * F.lit(bins) / F.lit(span)).cast("int"), F.lit(bins - 1))
    counts = decisions.groupBy("decision", b.alias("bin")).agg(F.count("*").alias("n_decisions"))

    def edge(k: Column) -> Column:
        # lo + k*(hi-lo)/bins, as one exact integer numerator divided once in double
        numerator = F.lit(lo).cast("long") * F.lit(bins) + k.cast("long") * F.lit(span).cast("long")
        return numerator.cast("double") / F.lit(float(bins * 1_000_000))

    return counts.select("decision", "bin", edge(F.col("bin")).alias("bin_low"),
                         edge(F.col("bin") + 1).alias("bin_high"), "n_decisions")


def shadow_summary(decisions: DataFrame) -> DataFrame:
    """Rows with a challenger score and their mean absolute gap, exactly rounded to 4 places."""
    gap_micro = (F.abs(F.col("score") - F.col("challenger_score")) * F.lit(1_000_000)).cast("long")
    agg = decisions.agg(F.count("challenger_score").alias("n_shadow"),
                        F.sum(gap_micro).alias("_gap"))
    mean = rounded_share(F.col("_gap"), F.col("n_shadow") * 1_000_000, 4)
    return agg.select("n_shadow", mean.alias("mean_abs_gap"))


def recent_decisions(decisions: DataFrame, limit: int = 50, shadow_only: bool = False) -> DataFrame:
    """The latest rows by decision_id (a top-k read, planned as TakeOrderedAndProject)."""
    df = decisions.filter(F.col("challenger_score").isNotNull()) if shadow_only else decisions
    return df.orderBy(F.desc("decision_id")).limit(limit)


def score_summary_by_month(decisions: DataFrame) -> DataFrame:
    """Per month: count, mean, sample deviation, min, interpolated 10/50/90 % and max.

    The exact percentile keeps a value-count map per month; logged scores have
    six decimals, so the map holds at most a million entries whatever the volume.
    """
    s = F.col("score").cast("double")
    q = F.percentile(s, [0.1, 0.5, 0.9])
    return (decisions.groupBy(month_name(F.col("decided_at")).alias("batch_name"))
            .agg(F.count("*").alias("n"), F.avg(s).alias("mean"), F.stddev_samp(s).alias("std"),
                 F.min(s).alias("min"), q.alias("_q"), F.max(s).alias("max"))
            .select("batch_name", "n", "mean", "std", "min", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"), "max"))


def approx_score_quantiles(decisions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Monthly score quantiles from a bounded-memory sketch (rank error about 1/accuracy of n)."""
    s = F.col("score").cast("double")
    q = F.percentile_approx(s, [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    return (decisions.groupBy(month_name(F.col("decided_at")).alias("batch_name"))
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("batch_name", "n", *[F.col("_q")[i].alias(n) for i, n in
                                         enumerate(["q10", "q25", "q50", "q75", "q90"])]))


def review_band(decisions: DataFrame, threshold: float = APPROVAL_THRESHOLD, width: float = 0.05) -> DataFrame:
    """Flag scores within ``width`` of the threshold, compared as exact decimals."""
    t = F.lit(str(threshold)).cast("decimal(10,6)")
    w = F.lit(str(width)).cast("decimal(10,6)")
    return decisions.select("decision_id", "application_id", F.col("score").cast("double").alias("score"),
                            (F.abs(F.col("score") - t) <= w).alias("in_band"))


def cohort_default_rate(apps: DataFrame) -> DataFrame:
    labelled = apps.filter(F.col("has_default_12m").isNotNull())
    return (labelled.groupBy(F.trunc(F.to_date("applied_at"), "month").alias("cohort_month"))
            .agg(F.count("*").alias("n_apps"),
                 F.avg(F.col("has_default_12m").cast("double")).alias("default_rate")))


def first_production_ids(apps: DataFrame, since: str = "2026-01-01 00:00:00", limit: int = 5) -> DataFrame:
    return (apps.filter(F.col("applied_at") >= F.lit(since).cast("timestamp_ntz"))
            .select("application_id").distinct().orderBy("application_id").limit(limit))


def decision_kpis(decisions: DataFrame, start: str, end: str, last_n: int = 20_000) -> DataFrame:
    """Count and approval rate over a decided_at range and over the latest ``last_n`` rows."""
    def kpi(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").alias("n_decisions"), F.count_if(approved()).alias("_a")).select(
            F.lit(name).alias("window"), "n_decisions",
            approval_rate(F.col("_a"), F.col("n_decisions")).alias("approval_rate"))

    ranged = decisions.filter((F.col("decided_at") >= F.lit(start).cast("timestamp_ntz"))
                              & (F.col("decided_at") < F.lit(end).cast("timestamp_ntz")))
    latest = decisions.select("decision_id", "decision").orderBy(F.desc("decision_id")).limit(last_n)
    return kpi(ranged, "range").unionByName(kpi(latest, "latest"))


def daily_decisions(decisions: DataFrame) -> DataFrame:
    return (decisions.groupBy(F.to_date("decided_at").alias("day"))
            .agg(F.count("*").alias("n_decisions"), F.count_if(approved()).alias("_a"))
            .select("day", "n_decisions", approval_rate(F.col("_a"), F.col("n_decisions")).alias("approval_rate")))


def daily_approved_volume(enriched: DataFrame) -> DataFrame:
    """Approved amount per day; NULL on a day with only declines."""
    return (enriched.groupBy(F.to_date("decided_at").alias("day"))
            .agg(F.count("*").alias("n_decisions"),
                 F.sum(F.when(approved(), F.col("amount"))).cast("decimal(24,2)").alias("approved_amount")))
