"""Scoring jobs use the model that a training job registered, and the fallback rule without one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskline.plans import models


def test_scores_come_from_the_registered_model(spark, sf001, monkeypatch, scratch):
    monkeypatch.setattr(models, "FAMILIES", ["logistic"])  # the quickest to fit
    monkeypatch.setattr(models, "model_store", lambda *_: os.path.join(scratch, "models"))
    trained = models.train_scorer(spark, sf001).first()
    rows = models.score_by_alias(spark, sf001).collect()
    assert rows and {(r.model_version, r.threshold) for r in rows} == {(str(trained.version), trained.threshold)}
    assert all((r.decision == "approve") == (r.score <= r.threshold) for r in rows)


def test_without_a_model_the_rule_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "_model_for_alias", lambda *_: None)
    assert {r.model_version for r in models.score_by_alias(spark, sf001).collect()} == {"fallback-rule"}
    assert models.monitor_batches(spark, sf001).where("report_type = 'data_drift'").count() > 0


def test_score_summary_gathers_no_month_in_one_buffer(spark):
    rows = [("2026-01", i * 7 % 101 / 101) for i in range(300)] + [("2026-01", None), ("2026-02", 0.5), ("2026-03", None)]
    scored = spark.createDataFrame(rows, "batch_name string, score double")
    summary = models.score_summary(scored)
    assert "percentile" not in summary._jdf.queryExecution().toString()
    found = {r.batch_name: r.score for r in summary.collect()}
    want = {r.batch_name: r.q for r in scored.groupBy("batch_name").agg(F.percentile("score", [0.1, 0.5, 0.9]).alias("q")).collect()}
    assert all(abs(found["2026-01"][f"{p}%"] - q) < 1e-12 for p, q in zip((10, 50, 90), want["2026-01"]))
    assert found["2026-01"]["count"] == 301 and found["2026-02"]["50%"] == 0.5 and found["2026-03"]["50%"] is None


def test_versions_of_one_family_are_fitted_once(spark, sf001, monkeypatch, scratch):
    monkeypatch.setattr(models, "model_store", lambda *_: os.path.join(scratch, "models"))
    fits, fit = [], models._fit_calibrated
    monkeypatch.setattr(models, "_fit_calibrated", lambda rows, family, params: fits.append(family) or fit(rows, "logistic", params))
    logged = models.score_applications(spark, sf001)
    assert fits == ["boosted_trees"]  # both aliases of the registry name versions of this family
    new = logged.where("decided_at = '2026-08-01'").collect()
    assert new and {r.model_version for r in new} == {"11"} and all(r.challenger_score is not None for r in new)
