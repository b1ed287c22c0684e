"""Damaged models, rescoring after an outage, retraining on drift, and streams that meet an application again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskline.plans import models
from riskline.sources import tables as tb


@pytest.fixture(scope="module")
def store(spark, sf001, tmp_path_factory):
    """A store with a quickly fitted production model for the version that the registry names."""
    root = str(tmp_path_factory.mktemp("store"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "FAMILIES", ["logistic"])
        assert models._model_for_alias(spark, sf001, root, "production")
    return root


def test_shadow_scores_need_no_second_pass_and_no_champion(spark, sf001, store):
    named = models._model_for_alias(spark, sf001, store, "production")
    features = models.production_features(spark, sf001, "2026-06-01 00:00:00")
    both = models.score_requests(features, named, named)
    joins = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Join")
    assert joins(both) == joins(features)
    rows = both.select("score", "challenger_score").collect()
    assert rows and all(r.score == r.challenger_score for r in rows)
    assert {r.challenger_score for r in models.score_requests(features, named, None).collect()} == {None}
    assert {r.model_version for r in models.score_requests(features, None, named).collect()} == {"fallback-rule"}


def test_retraining_follows_the_drift_signal(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(models, "FAMILIES", ["logistic"])  # the quickest to fit
    before = {r.version: r for r in tb.read_table(spark, sf001, "model_versions").where(F.col("model_name") == models.MODEL_NAME).collect()}
    monkeypatch.setattr(models, "retrain_signal", lambda events: spark.createDataFrame([(False,)], "retrain boolean"))
    calm = models.retrain_on_drift(spark, sf001, os.path.join(scratch, "calm")).collect()
    assert {r.version for r in calm} == set(before) and not any(r.is_new for r in calm)
    monkeypatch.setattr(models, "retrain_signal", lambda events: spark.createDataFrame([(True,)], "retrain boolean"))
    store = os.path.join(scratch, "drifted")
    after = {r.version: r for r in models.retrain_on_drift(spark, sf001, store).collect()}
    new = max(before) + 1
    assert set(after) == {*before, new} and [v for v, r in after.items() if r.is_new] == [new]
    assert after[new].alias == "candidate" and 0.01 <= after[new].threshold <= 0.99
    in_production = lambda rows: {r.version for r in rows if r.alias == "production"}
    assert in_production(after.values()) == in_production(calm) != set()
    assert all((after[v].family, after[v].threshold, after[v].test_auc) == (r.family, r.threshold, r.test_auc) for v, r in before.items())
    assert {r.version: r for r in models.retrain_on_drift(spark, sf001, store).collect()} == after  # the same report: nothing new
    model, version, threshold = models._model_for_alias(spark, sf001, store, "candidate")
    assert (version, threshold) == (str(new), after[new].threshold)


def test_an_application_that_arrives_again_is_scored_once(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "_model_for_alias", lambda *_: None)
    apps = spark.read.parquet(f"{sf001}/loan_applications.parquet").dropDuplicates(["application_id"]).where("applied_at >= '2026-06-20'")
    folder = tmp_path / "tables"
    for name in ("account_txns", "borrowers"):
        os.makedirs(folder, exist_ok=True)
        os.symlink(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    apps.coalesce(1).write.parquet(str(folder / "loan_applications"))
    root = str(tmp_path / "stream")
    first = models.stream_decisions(spark, str(folder), root).count()
    assert first == apps.count()
    apps.coalesce(1).write.mode("append").parquet(str(folder / "loan_applications"))  # all delivered again
    again = models.stream_decisions(spark, str(folder), root)
    assert again.count() == first == again.select("application_id").distinct().count()
