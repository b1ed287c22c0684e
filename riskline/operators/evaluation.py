"""Evaluation of scores against outcomes, for any number of groups in one pass.

Every evaluator takes ``(df, label, score, by)``: ``label`` is a 0/1 column,
``score`` a numeric column and ``by`` the grouping columns (model version,
fold, role, ...). Ranking metrics first collapse rows to one row per distinct
score and group, then take running sums in score order
(:func:`riskline.operators.ordered.running_sums`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.contract import (
    APPROVAL_THRESHOLD, COST_FALSE_NEGATIVE, COST_FALSE_POSITIVE,
)
from riskline.operators.ordered import running_sums


def attach_totals(df: DataFrame, totals: DataFrame, by: list[str]) -> DataFrame:
    """Attach per-group totals (one small row per group) to ``df``.

    With groups it is an equi-join on them; without, the single totals row is
    read as typed literals, so no cartesian product is planned.
    """
    if by:
        return df.join(totals, by, "inner")
    return with_scalars(df, totals)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df`` as typed literals."""
    row = one_row.first()
    return df.withColumns({f.name: F.lit(row[f.name] if row is not None else None).cast(f.dataType)
                           for f in one_row.schema.fields})


def _class_counts(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    y = F.col(label).cast("long")
    return df.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.sum(y).alias("_pos"), F.sum(F.lit(1) - y).alias("_neg"))


def roc_auc_gini(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Exact AUC (ties count one half) and Gini = 2*AUC - 1; NULL when a class is missing."""
    by = by or []
    counts = _class_counts(df, label, score, by)
    run = running_sums(counts, by, "_s", {"_cum_neg": F.col("_neg")})
    below = F.col("_cum_neg") - F.col("_neg")
    agg = run.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + F.col("_neg") / F.lit(2.0))).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*by, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
                      auc.alias("auc")).withColumn("gini", F.lit(2.0) * F.col("auc") - F.lit(1.0))


def ks_statistic(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """max over thresholds of TPR - FPR (score >= t), never below 0; NULL when a class is missing."""
    by = by or []
    counts = _class_counts(df, label, score, by)
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    run = running_sums(counts, by, "_s", {"_cp": F.col("_pos"), "_cn": F.col("_neg")}, descending=True)
    run = attach_totals(run, totals, by)
    gap = F.try_divide(F.col("_cp"), F.col("_P")) - F.try_divide(F.col("_cn"), F.col("_N"))
    agg = run.groupBy(*by).agg(F.max(gap).alias("_g"), F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    ks = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.greatest(F.col("_g"), F.lit(0.0)))
    return agg.select(*by, ks.alias("ks"))


def average_precision(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Sum over descending distinct thresholds of recall step times precision; NULL without positives."""
    by = by or []
    counts = _class_counts(df, label, score, by)
    run = running_sums(counts, by, "_s", {"_cp": F.col("_pos"), "_cn": F.col("_neg")}, descending=True)
    precision = F.col("_cp").cast("double") / (F.col("_cp") + F.col("_cn")).cast("double")
    agg = run.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum(F.col("_pos") * precision).alias("_w"))
    return agg.select(*by, F.when(F.col("_P") > 0, F.col("_w") / F.col("_P")).alias("pr_auc"))


def brier_score(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    by = by or []
    err = F.pow(F.col(score).cast("double") - F.col(label).cast("double"), 2)
    return df.groupBy(*by).agg(F.count("*").alias("n"), F.avg(err).alias("brier"))


def calibration_bin(score: Column, n_bins: int = 10) -> Column:
    """(number of edges k * (1/n) that are <= score) - 1, clamped to 0..n-1, multiplied in doubles.

    With ten bins, 3 * 0.1 lies just above 0.3, so that a score of exactly 0.3 falls in bin 2; 0.6 and 0.7 alike.
    """
    edges = F.array(*[F.lit(k * (1 / n_bins)) for k in range(n_bins + 1)])
    count = F.size(F.filter(edges, lambda e: e <= score))
    return F.least(F.greatest(count - F.lit(1), F.lit(0)), F.lit(n_bins - 1))


def calibration_curve(df: DataFrame, label: str, score: str, by: list[str] | None = None,
                      n_bins: int = 10) -> DataFrame:
    """Reliability table: per non-empty bin, rows, mean predicted score and observed rate."""
    by = by or []
    s = F.col(score).cast("double")
    return df.groupBy(*by, calibration_bin(s, n_bins).alias("bin")).agg(
        F.count("*").alias("n"), F.avg(s).alias("mean_predicted"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))


def calibration_error(df: DataFrame, label: str, score: str, by: list[str] | None = None,
                      n_bins: int = 10) -> DataFrame:
    """Expected calibration error: row-share-weighted gap between predicted and observed per bin."""
    by = by or []
    curve = calibration_curve(df, label, score, by, n_bins)
    return curve.groupBy(*by).agg(
        (F.sum(F.col("n") * F.abs(F.col("mean_predicted") - F.col("observed_rate"))) / F.sum("n")).alias("ece"))


def threshold_grid(spark, lo: float = 0.01, hi: float = 0.99, points: int = 401) -> DataFrame:
    step = (hi - lo) / (points - 1)
    return spark.range(points).select(F.col("id").alias("cell"),
                                      (F.lit(lo) + F.col("id") * F.lit(step)).alias("threshold"))


def optimal_threshold(df: DataFrame, label: str, score: str, cost_fp: float = COST_FALSE_POSITIVE,
                      cost_fn: float = COST_FALSE_NEGATIVE, lo: float = 0.01, hi: float = 0.99,
                      points: int = 401) -> DataFrame:
    """Grid threshold of least count-weighted cost (approve when score <= t); lowest wins ties.

    Rows are first counted per grid cell (the first grid point at or above the
    score), so the search touches at most ``points + 1`` rows however large the input.
    """
    step = (hi - lo) / (points - 1)

    def grid(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(step)

    s = F.col(score).cast("double")
    guess = F.least(F.greatest(F.ceil((s - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(points)).cast("long")
    cell = F.when((guess > 0) & (grid(guess - 1) >= s), guess - 1).otherwise(guess)
    cell = F.when((cell < points) & (grid(cell) < s), cell + 1).otherwise(cell)
    y = F.col(label).cast("long")
    counts = df.groupBy(cell.alias("cell")).agg(F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg"))
    spark = df.sparkSession
    total_neg = counts.agg(F.coalesce(F.sum("neg"), F.lit(0)).alias("total_neg"))
    cum = running_sums(threshold_grid(spark, lo, hi, points).join(counts, "cell", "left").fillna(0, ["pos", "neg"]),
                       [], "cell", {"fp": F.col("pos"), "approved_neg": F.col("neg")})
    cum = attach_totals(cum, total_neg, [])
    fn = F.col("total_neg") - F.col("approved_neg")
    cost = F.lit(cost_fp) * F.col("fp").cast("double") + F.lit(cost_fn) * fn.cast("double")
    best = cum.select("threshold", cost.alias("cost"), F.col("fp").alias("n_false_positive"),
                      fn.alias("n_false_negative")).agg(
        F.min_by(F.struct("threshold", "cost", "n_false_positive", "n_false_negative"),
                 F.struct("cost", "threshold")).alias("b"))
    return best.select(F.col("b.threshold").alias("threshold"), F.col("b.cost").alias("cost"),
                       F.col("b.n_false_positive").cast("long").alias("n_false_positive"),
                       F.col("b.n_false_negative").cast("long").alias("n_false_negative"))


def business_summary(df: DataFrame, label: str, score: str, amount: str,
                     threshold: float = APPROVAL_THRESHOLD, cost_fp: float = COST_FALSE_POSITIVE,
                     cost_fn: float = COST_FALSE_NEGATIVE, by: list[str] | None = None) -> DataFrame:
    """Portfolio outcome of approving at ``threshold``, with losses weighted by amount."""
    by = by or []
    s = F.col(score).cast("double")
    a = F.col(amount).cast("double")
    y = F.col(label).cast("int")
    approved = s <= F.lit(threshold)
    fp = approved & (y == 1)
    fn = ~approved & (y == 0)
    agg = df.groupBy(*by).agg(
        F.count("*").alias("n"), F.count_if(approved).alias("n_approved"),
        F.count_if(fp).alias("n_false_positive"), F.count_if(fn).alias("n_false_negative"),
        F.coalesce(F.sum(F.when(fp, a * s)), F.lit(0.0)).alias("expected_loss"),
        F.coalesce(F.sum(F.when(fn, a * (F.lit(1.0) - s))), F.lit(0.0)).alias("opportunity_cost"),
        F.coalesce(F.sum(F.when(fp, a)), F.lit(0.0)).alias("_fp_amount"),
        F.coalesce(F.sum(F.when(fn, a)), F.lit(0.0)).alias("_fn_amount"),
        F.avg(s).alias("mean_score"))
    total = F.lit(cost_fp) * F.col("_fp_amount") + F.lit(cost_fn) * F.col("_fn_amount")
    return agg.select(
        *by, "n", F.try_divide(F.col("n_approved"), F.col("n")).alias("approval_rate"), "n_approved",
        "n_false_positive", "n_false_negative",
        (F.col("n_false_positive") / F.greatest(F.col("n_approved"), F.lit(1))).alias("bad_rate_among_approved"),
        "expected_loss", "opportunity_cost", total.alias("total_cost"),
        (total / F.greatest(F.col("n"), F.lit(1))).alias("cost_per_applicant"), "mean_score")


def average_ranks(df: DataFrame, column: str, name: str) -> DataFrame:
    """Per distinct value of ``column``: its average rank among all rows (ties share the mean rank)."""
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count("*").alias("_c"))
    run = running_sums(counts, [], "_v", {"_cum": F.col("_c")})
    rank = F.col("_cum").cast("double") - F.col("_c") + (F.col("_c") + F.lit(1)) / F.lit(2.0)
    return run.select(F.col("_v").alias(column), rank.alias(name))


def spearman(df: DataFrame, a: str, b: str) -> DataFrame:
    """Spearman correlation: Pearson correlation of average ranks; NULL if n < 2 or a side is constant."""
    ranked = (df.select(a, b)
              .join(average_ranks(df, a, "_ra"), a, "inner")
              .join(average_ranks(df, b, "_rb"), b, "inner"))
    agg = ranked.agg(F.count("*").alias("n"), F.corr("_ra", "_rb").alias("_r"),
                     F.stddev_pop("_ra").alias("_sa"), F.stddev_pop("_rb").alias("_sb"))
    ok = (F.col("n") >= 2) & (F.col("_sa") > 0) & (F.col("_sb") > 0)
    return agg.select("n", F.when(ok, F.col("_r")).alias("spearman"))
