"""Jobs checked against a plain Python calculation over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from riskline.operators.reports import shadow_summary
from riskline.plans import evaluation, landing, training
from riskline.sources import tables


def test_recent_alerts_are_the_latest_ten(spark, sf001):
    every = sorted((r.received_at for r in landing.ingest_alerts(spark, sf001).collect()), reverse=True)
    assert [r.received_at for r in landing.recent_alerts(spark, sf001).collect()] == every[:10]


def test_champion_and_challenger_are_compared_on_the_same_applications(spark, sf001):
    labels = {a.application_id: int(a.has_default_12m) for a in tables.applications(spark, sf001).collect()
              if a.has_default_12m is not None}
    latest = {}
    for d in sorted(tables.decision_log(spark, sf001).collect(), key=lambda d: d.decision_id):
        if d.challenger_score is not None and d.application_id in labels:
            latest[d.application_id] = d
    rows = {r.role: r for r in evaluation.champion_challenger_comparison(spark, sf001).collect()}
    assert set(rows) == {"champion", "challenger"}
    for role, column in (("champion", "score"), ("challenger", "challenger_score")):
        scored = [(labels[i], float(d[column])) for i, d in latest.items()]
        bad, good = ([s for y, s in scored if y == label] for label in (1, 0))
        wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
        assert rows[role].n == len(scored)
        assert rows[role].auc == pytest.approx(wins / (len(bad) * len(good)))
        assert rows[role].brier == pytest.approx(sum((s - y) ** 2 for y, s in scored) / len(scored))


def test_split_summary_adds_up_the_training_rows(spark, sf001):
    targets = defaultdict(list)
    for r in training.training_rows(spark, sf001).collect():
        targets[r.split].append(r.target)
    found = {r.split: (r.n_rows, r.default_rate) for r in training.split_summary(spark, sf001).collect()}
    assert found == {split: (len(t), pytest.approx(sum(t) / len(t))) for split, t in targets.items()}


def test_mean_shadow_gap_is_rounded_exactly(spark):
    rows = spark.sql("SELECT CAST(0.5 AS decimal(8,6)) AS score, CAST(0.5 + g AS decimal(8,6)) AS challenger_score"
                     " FROM VALUES (0.000049), (0.000050) AS t(g)")
    assert shadow_summary(rows).first().mean_abs_gap == 0.0
    assert shadow_summary(rows.where("challenger_score = 0.50005")).first().mean_abs_gap == 0.0001
    assert shadow_summary(rows.where("false")).first().mean_abs_gap is None
