"""Decisions corrected after repeated payments, and the walk-forward back-test."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskline.functions.contract import FEATURE_VIEW_COLUMNS
from riskline.operators import evaluation as ev
from riskline.operators import training as tr
from riskline.operators.scoring import fallback_scoring
from riskline.plans import features, landing, models
from riskline.plans.training import labelled_rows
from riskline.session import materialize
from riskline.sources import tables as tb


def test_decisions_without_repeated_payments(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "_model_for_alias", lambda *_: None)  # the rule scores
    log_path = str(tmp_path / "log")
    got = {r.application_id: r for r in models.correct_redelivery_decisions(spark, sf001, log_path=log_path).collect()}

    cleaned = tmp_path / "tables"
    os.makedirs(cleaned)
    for name in ("loan_applications", "borrowers"):
        os.symlink(f"{sf001}/{name}.parquet", cleaned / f"{name}.parquet")
    again = landing.remove_redelivered_txns(spark, sf001, str(cleaned / "account_txns")).toPandas()
    rows, decisions = [], []
    for folder in (sf001, str(cleaned)):
        view = materialize(features.credit_features(spark, folder))
        rows.append({r.application_id: tuple(r[c] for c in FEATURE_VIEW_COLUMNS) for r in view.collect()})
        decisions.append({r.application_id: (r.score, r.decision) for r in fallback_scoring(view).collect()})
    decided = {r.application_id for r in tb.decision_log(spark, sf001).select("application_id").collect()}
    assert set(got) == {i for i in decided & set(rows[0]) if rows[0][i] != rows[1][i]} and got
    at = {name: i for i, name in enumerate(FEATURE_VIEW_COLUMNS)}
    for i, r in got.items():
        assert [(r.score_before, r.decision_before), (r.score_after, r.decision_after)] == [d[i] for d in decisions]
        applied = pd.Timestamp(rows[0][i][at["applied_at"]])
        mine = again[(again.client_id == rows[0][i][at["client_id"]]) & (again.txn_ts < applied)
                     & (again.txn_ts >= applied - pd.Timedelta(days=180))]
        assert r.n_removed == len(mine) > 0 and r.changed == (r.decision_before != r.decision_after)
    logged = spark.read.option("recursiveFileLookup", True).schema(tb.SCHEMAS["decision_log"]).parquet(log_path).collect()
    assert {r.application_id: r.decision for r in logged} == {i: r.decision_after for i, r in got.items() if r.changed}


def test_each_quarter_knows_only_earlier_labels(spark, sf001):
    rows = materialize(labelled_rows(spark, sf001))
    found = {pd.Timestamp(r.quarter_start): r for r in tr.walk_forward(rows).collect()}
    frame = rows.select("applied_at", "target").toPandas()
    want = {}
    for start in frame.applied_at.dt.to_period("Q").dt.start_time.unique():
        train = frame[frame.applied_at <= start - pd.DateOffset(months=12)]
        test = frame[(frame.applied_at >= start) & (frame.applied_at < start + pd.DateOffset(months=3))]
        if train.target.nunique() == 2:
            want[start] = (len(train), len(test), pytest.approx(test.target.mean()))
    assert {q: (r.n_train, r.n_test, r.default_rate) for q, r in found.items()} == want and want
    last = max(want)
    moment = lambda t: F.lit(str(t)).cast("timestamp_ntz")
    model = tr.fit_classifier(rows.where(F.col("applied_at") <= moment(last - pd.DateOffset(months=12))), "logistic")
    scored = tr.raw_scores(model, rows.where(F.col("applied_at") >= moment(last)))
    assert found[last].auc == pytest.approx(ev.roc_auc_gini(scored, "target", "raw_score").first().auc, abs=1e-3)
    assert tr.walk_forward(rows.limit(0)).count() == 0
