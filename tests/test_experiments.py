"""Uplift on a planted effect, gain metrics by hand, and approximate quantile rank error."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskline.operators import evaluation as ev
from riskline.operators import experiments as ex
from riskline.operators import reports as rp
from riskline.sources.tables import SCHEMAS


def test_uplift_ranks_a_planted_effect(spark):
    # Made-up experiment: treatment helps only when income is high.
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        income = rng.random()
        treated = rng.randint(0, 1)
        true_uplift = 0.4 * income
        p = 0.1 + (true_uplift if treated else 0.0)
        rows.append((i, treated, int(rng.random() < p), income, rng.random(), true_uplift))
    df = spark.createDataFrame(rows, "application_id long, treatment int, converted int, income double, "
                               "risk double, true_uplift double")
    out = ex.two_model_uplift(df, covariates=["income", "risk"], rounds=20, depth=2, rate=0.1)
    joined = out.join(df.select("application_id", "true_uplift"), "application_id")
    assert joined.count() == 3000
    rho = ev.spearman(joined, "uplift", "true_uplift").first()["spearman"]
    assert rho > 0.4
    own = joined.filter(((F.col("treatment") == 1) & (F.col("own_arm_score") != F.col("p_treated")))
                        | ((F.col("treatment") == 0) & (F.col("own_arm_score") != F.col("p_control")))).count()
    assert own == 0


def test_gain_metrics_by_hand(spark):
    # ten rows, outcomes at ranks 1, 2 and 5 (risk descending)
    df = spark.createDataFrame([(i, 1.0 - i / 10, 1 if i in (0, 1, 4) else 0) for i in range(10)],
                               "application_id long, risk double, converted int")
    curve = ex.cumulative_gain(df)
    m = ex.gain_metrics(curve).first()
    assert m["uplift_at_20pct"] == pytest.approx(2 / 3)
    assert m["top20_lift"] == pytest.approx(10 / 3)
    ends = [1 / 3, 2 / 3, 2 / 3, 2 / 3, 1, 1, 1, 1, 1, 1]
    assert m["auuc_approx"] == pytest.approx(sum(ends) / 10 - 0.5)


def test_approximate_quantiles_within_one_percent_of_rank(spark):
    rng = random.Random(5)
    rows = [(i, i, "9", Decimal(str(round(rng.random(), 6))), "approve", None, dt.datetime(2026, 3, 1))
            for i in range(20000)]
    log = spark.createDataFrame(rows, SCHEMAS["decision_log"])
    got = rp.approx_score_quantiles(log).first()
    scores = sorted(float(r[3]) for r in rows)
    n = len(scores)
    for name, q in [("q10", 0.1), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)]:
        target = math.ceil(q * n)
        lo = scores[max(0, int(target - 0.01 * n) - 1)]
        hi = scores[min(n - 1, int(target + 0.01 * n) - 1)]
        assert lo <= got[name] <= hi, name
