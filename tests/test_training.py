"""Model training: planted signal, preprocessing fit on train only, folds, calibration laws, reload."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from riskline.functions.contract import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskline.operators import evaluation as ev
from riskline.operators import training as tr


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic feature rows whose default depends on utilisation and open loans (made up for the test)."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        values = {c: rng.random() for c in NUMERIC_FEATURES}
        values["util_income_30d"] = rng.random() * 3
        values["num_open_loans"] = float(rng.randint(0, 8))
        risk = -3 + 1.5 * values["util_income_30d"] + 0.3 * values["num_open_loans"]
        target = int(rng.random() < 1 / (1 + 2.718281828 ** (-risk)))
        split = "train" if i < 2000 else ("validation" if i < 2500 else "test")
        rows.append((i, split, target, rng.choice(["employed", "student", None]),
                     rng.choice(["personal", "vehicle"]), *[values[c] for c in NUMERIC_FEATURES]))
    cols = "application_id long, split string, target int, employment_status string, purpose string, " + \
        ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
    return spark.createDataFrame(rows, cols).withColumn("amount", F.col("amount") * 1000)


def test_logistic_finds_planted_signal(planted):
    model = tr.fit_classifier(planted.filter("split = 'train'"), "logistic")
    scored = tr.raw_scores(model, planted.filter("split = 'test'"))
    assert ev.roc_auc_gini(scored, "target", "raw_score").first()["auc"] > 0.75
    assert scored.filter((F.col("raw_score") < 0) | (F.col("raw_score") > 1)).count() == 0


def test_forest_and_boosting_find_planted_signal(planted):
    for family, params in [("random_forest", {"numTrees": 20, "maxDepth": 5}), ("boosted_trees", {"maxIter": 10})]:
        model = tr.fit_classifier(planted.filter("split = 'train'"), family, params)
        scored = tr.raw_scores(model, planted.filter("split = 'test'"))
        assert ev.roc_auc_gini(scored, "target", "raw_score").first()["auc"] > 0.7, family


def test_numeric_prep_median_and_constant_scale(spark):
    df = spark.createDataFrame([(float(v), 5.0) for v in [1, 2, 3, 4]] + [(None, 5.0)], "a double, b double")
    prep = {r["column_name"]: r for r in tr.fit_numeric_prep(df, ["a", "b"]).collect()}
    assert prep["a"]["median"] == 2.5
    assert prep["a"]["mean"] == pytest.approx(2.5)
    assert prep["b"]["scale"] == 1.0


def test_categorical_prep_levels_and_mode(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (" a",), (None,)], "employment_status string").withColumn(
        "purpose", F.lit("x"))
    rows = {(r["column_name"], r["level"]): r for r in tr.fit_categorical_prep(df).collect()}
    assert rows[("employment_status", " a")]["level_index"] == 0
    assert rows[("employment_status", "b")]["is_mode"] and not rows[("employment_status", "a")]["is_mode"]


def test_unseen_level_encodes_as_zeros(spark, planted):
    train = planted.filter("split = 'train'")
    prep = tr.fit_preprocessor(train)
    odd = planted.limit(1).withColumn("purpose", F.lit("never seen"))
    from pyspark.ml.functions import vector_to_array
    vec = prep.transform(odd).select(vector_to_array("features").alias("v")).first()["v"]
    n_numeric = len(NUMERIC_FEATURES)
    levels = tr.fit_categorical_prep(train).filter(F.col("column_name") == CATEGORICAL_FEATURES[1]).count()
    start = n_numeric + tr.fit_categorical_prep(train).filter(F.col("column_name") == CATEGORICAL_FEATURES[0]).count()
    assert all(v == 0.0 for v in vec[start:start + levels])


def test_stratified_folds_balance_and_stability(spark, planted):
    train = planted.filter("split = 'train'")
    a = tr.stratified_folds(train)
    sizes = a.groupBy("target", "fold").count().groupBy("target").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)
    b = tr.stratified_folds(train.repartition(7))
    assert a.orderBy("application_id").collect() == b.orderBy("application_id").collect()


def test_empty_features_score_to_empty_output(spark, planted):
    model = tr.fit_classifier(planted.filter("split = 'train'"), "logistic")
    assert tr.raw_scores(model, planted.limit(0)).count() == 0


def test_training_rows_split_cutoffs(spark):
    import datetime as dt
    df = spark.createDataFrame([
        (1, dt.datetime(2025, 6, 30, 0, 0), True), (2, dt.datetime(2025, 6, 30, 0, 0, 1), False),
        (3, dt.datetime(2025, 9, 30, 0, 0), False), (4, dt.datetime(2025, 9, 30, 1, 0), None),
        (5, dt.datetime(2025, 10, 1), True)], "application_id long, applied_at timestamp_ntz, has_default_12m boolean")
    got = {r["application_id"]: (r["split"], r["target"]) for r in tr.training_rows(df).collect()}
    assert got == {1: ("train", 1), 2: ("validation", 0), 3: ("validation", 0), 5: ("test", 1)}


def test_refit_with_same_seed_gives_same_output(planted):
    train = planted.filter("split = 'train'")
    test = planted.filter("split = 'test'")
    params = {"numTrees": 10, "maxDepth": 4}
    a = tr.raw_scores(tr.fit_classifier(train, "random_forest", params), test)
    b = tr.raw_scores(tr.fit_classifier(train.repartition(5), "random_forest", params), test)
    key = ["application_id"]
    assert a.select(*key, "raw_score").orderBy(*key).collect() == b.select(*key, "raw_score").orderBy(*key).collect()


def test_a_logistic_fit_on_few_rows_runs_in_one_task(spark, monkeypatch):
    parts, fit = [], tr.LogisticRegression.fit
    monkeypatch.setattr(tr.LogisticRegression, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    values = [F.col("id").alias("application_id"), (F.col("id") % 2).cast("int").alias("target")]
    values += [(F.col("id") % 5).cast("double").alias(c) for c in tr.NUMERIC_FEATURES] + [F.lit("a").alias(c) for c in tr.CATEGORICAL_FEATURES]
    tr.fit_classifier(spark.range(100, numPartitions=6).select(*values), "logistic", {"maxIter": 2})
    assert parts == [1]
