"""Hand-computed evaluation, scoring and sizing values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskline.functions.expressions import rounded_share, rule_score
from riskline.operators import evaluation as ev
from riskline.operators import experiments as ex
from riskline.operators.ordered import ordered_pass


@pytest.fixture()
def graded(spark):
    """Six borrowers, of whom the second, fifth and sixth by score fail to pay."""
    return spark.createDataFrame(
        [(0, 0.05, 400.0), (1, 0.15, 900.0), (0, 0.25, 300.0), (0, 0.40, 700.0), (1, 0.60, 100.0), (1, 0.95, 250.0)],
        "y int, score double, amount double")


def test_ranking_metrics(graded):
    # pairs in right order: 1 of 3 for the second borrower, 3 of 3 for the last two
    auc = ev.roc_auc_gini(graded, "y", "score").first()
    assert (auc["auc"], auc["gini"]) == (pytest.approx(7 / 9), pytest.approx(5 / 9))
    assert ev.ks_statistic(graded, "y", "score").first()["ks"] == pytest.approx(2 / 3)
    assert ev.average_precision(graded, "y", "score").first()["pr_auc"] == pytest.approx((1 + 1 + 3 / 5) / 3)
    squares = 0.05**2 + 0.85**2 + 0.25**2 + 0.4**2 + 0.4**2 + 0.05**2
    assert ev.brier_score(graded, "y", "score").first()["brier"] == pytest.approx(squares / 6)


def test_business_outcome(graded):
    s = ev.business_summary(graded, "y", "score", "amount", threshold=0.25, cost_fp=2.0, cost_fn=0.5).first()
    assert (s["n_approved"], s["n_false_positive"], s["n_false_negative"]) == (3, 1, 1)  # 0.25 itself is approved
    assert s["bad_rate_among_approved"] == pytest.approx(1 / 3)
    assert s["expected_loss"] == pytest.approx(900 * 0.15) and s["opportunity_cost"] == pytest.approx(700 * 0.6)
    assert s["total_cost"] == pytest.approx(2 * 900 + 0.5 * 700)
    none = ev.business_summary(graded.limit(0), "y", "score", "amount").first()
    assert (none["n"], none["approval_rate"]) == (0, None)


def test_scores_on_a_bin_edge(spark):
    """3 * 0.1, 6 * 0.1 and 7 * 0.1 lie just above 0.3, 0.6 and 0.7 in doubles."""
    scores = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    found = [r.bin for r in df.select("score", ev.calibration_bin(F.col("score")).alias("bin")).orderBy("score").collect()]
    assert found == [0, 1, 2, 2, 4, 5, 5, 6, 8, 9, 9]


def test_calibration_bins(graded):
    bins = {r["bin"] for r in ev.calibration_curve(graded, "y", "score").collect()}
    assert bins == {0, 1, 2, 4, 5, 9}
    gaps = [0.05, 0.85, 0.25, 0.4, 0.4, 0.05]
    assert ev.calibration_error(graded, "y", "score").first()["ece"] == pytest.approx(sum(gaps) / 6)


def test_best_threshold_equals_trying_all(spark):
    rng = random.Random(11)
    rows = [(int(rng.random() < s), s) for s in (rng.randrange(100) / 100 for _ in range(400))]
    df = spark.createDataFrame(rows, "y int, score double")
    for fp, fn in ((1.0, 1.0), (6.0, 1.0), (1.0, 6.0)):
        def cost(t, fp=fp, fn=fn):
            return sum(fp if y and s <= t else fn if not y and s > t else 0 for y, s in rows)
        best = ev.optimal_threshold(df, "y", "score", cost_fp=fp, cost_fn=fn).first()
        assert best["cost"] == pytest.approx(cost(best["threshold"]))
        assert best["cost"] <= min(cost(i / 100 + 1e-9) for i in range(1, 99)) + 1e-9


def test_shares_are_rounded_half_up(spark):
    df = spark.createDataFrame([(1000, 2_000_001), (1000, 2_000_000), (1, 3), (0, 5), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(rounded_share(F.col("a"), F.col("b"), 3)).collect()] == [0.0, 0.001, 0.333, 0.0, None]


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "y int, score double")
    r = ev.roc_auc_gini(df, "y", "score").first()
    assert r["auc"] is None and ev.ks_statistic(df, "y", "score").first()["ks"] is None


def test_rule_score_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0), (None, None, None)],
                               "util double, night double, loans int")
    got = [r[0] for r in df.select(rule_score(F.col("util"), F.col("night"), F.col("loans"))).collect()]
    assert got[0] == pytest.approx(0.039166, abs=1e-6) and got[1] == pytest.approx(0.121319, abs=1e-6)


def test_sizing_and_duration(spark):
    df = spark.createDataFrame([(0.10, 0.005), (0.10, 0.01), (0.10, 0.02)], "p double, mde double")
    got = [df.filter(F.col("mde") == m).select(ex.sample_size(F.col("p"), m)).first()[0]
           for m in (0.005, 0.01, 0.02)]
    assert got == [57765, 14752, 3841]
    per_arm_daily = max(5000 * 0.1 / 2, 1)
    assert [-(-n // per_arm_daily) for n in got] == [232, 60, 16]


def test_spearman_with_ties(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (3.0, 4.0)], "a double, b double")
    r = ev.spearman(df, "a", "b").first()
    # average ranks a: 1, 2, 3.5, 3.5; b: 1.5, 1.5, 4, 3
    import statistics
    ra, rb = [1, 2, 3.5, 3.5], [1.5, 1.5, 4, 3]
    assert r["spearman"] == pytest.approx(statistics.correlation(ra, rb))


@pytest.mark.parametrize("descending", [False, True])
def test_bucketed_running_sums_equal_single_window(spark, descending):
    df = spark.range(5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 1000).alias("k"),
                                  F.col("id")).withColumn("v", F.lit(1))
    cols = ["g", "k", "id", "s", "_next"]
    one = ordered_pass(df, ["g"], "k", {"s": F.col("v")}, descending, ["id"], with_next=True)
    many = ordered_pass(df, ["g"], "k", {"s": F.col("v")}, descending, ["id"], with_next=True, rows_per_task=50)
    order = ["g", "k", "id"]
    assert one.select(*cols).orderBy(*order).collect() == many.select(*cols).orderBy(*order).collect()
