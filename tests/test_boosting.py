"""Boosted trees: both ways of growing agree, MLlib applies the same model, and splits equal a plain search."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector, vector_to_array

from riskline.operators import boosting
from riskline.operators import training as tr
from riskline.plans import models


@pytest.fixture(scope="module")
def rows(spark):
    """Rows of three models whose label depends on three of five features (made up for the test)."""
    draw = np.random.default_rng(3)
    x = draw.random((1500, 5))
    label = draw.random(1500) < 1 / (1 + np.exp(1 - 4 * x[:, 0] + 3 * (x[:, 1] > 0.5) - 2 * x[:, 2]))
    return spark.createDataFrame(
        [(i % 3, i, x[i].tolist(), int(label[i]), 1.0 if i % 5 else 0.0) for i in range(1500)],
        "model int, key long, x array<double>, label int, weight double").withColumn("features", array_to_vector("x"))


def scores(fitted):
    return {(r.model, r.key): r.score for r in fitted.scores().collect()}


def test_one_task_or_many_give_the_same_trees(rows):
    settings = boosting.Settings(rounds=7, depth=3, checkpoint_every=3)
    whole = scores(boosting.fit(rows, settings))
    assert len(whole) == 1500
    assert scores(boosting.fit(rows.repartition(5), settings, rows_per_block=200)) == whole


def test_sums_of_gradients_stay_out_of_the_driver(rows, monkeypatch):
    collected, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda self: collected.append(collect(self)) or collected[-1])
    boosting.fit(rows, boosting.Settings(rounds=2, depth=3), rows_per_block=200)
    assert len(collected) >= 2 * 3  # one job for each level
    assert max(len(pickle.dumps(found)) for found in collected) < 10_000  # a histogram has 5 x 64 sums for each node


def test_mllib_applies_the_same_model_and_unseen_rows_are_ranked(rows, spark):
    fitted = boosting.fit(rows, boosting.Settings(rounds=40))
    found = scores(fitted)
    applied = fitted.mllib_model(1).transform(rows.where("model = 1")).select("key", vector_to_array("probability")[1].alias("p"))
    assert all(abs(r.p - found[1, r.key]) < 1e-12 for r in applied.collect())
    unseen = [(found[r.model, r.key], r.label) for r in rows.where("weight = 0").collect()]
    good = [[a > b for b, y in unseen if not y] for a, x in unseen if x]
    assert np.mean(good) > 0.75


def test_first_split_equals_a_plain_search(rows):
    s = boosting.Settings(rounds=1, depth=1, row_share=1.0, column_share=1.0)
    fitted = boosting.fit(rows, s)
    (trees,) = fitted.rounds[0]
    data = [r for r in rows.where("model = 0 AND weight > 0").collect()]
    x, g = np.array([r.x for r in data]), np.array([0.5 - r.label for r in data])
    worth = lambda side: g[side].sum() ** 2 / (side.sum() / 4 + s.ridge)
    gains = {(f, c): worth(x[:, f] <= edge) + worth(x[:, f] > edge) for f in range(5) for c, edge in enumerate(fitted.edges[0][f])}
    assert (trees.feature[0], trees.cut[0]) == max(gains, key=gains.get)
    left = x[:, trees.feature[0]] <= fitted.edges[0][trees.feature[0]][trees.cut[0]]
    assert trees.leaf == pytest.approx([-s.rate * g[m].sum() / (m.sum() / 4 + s.ridge) for m in (left, ~left)], abs=1e-5)


def test_a_model_without_labels_or_with_one_label(spark):
    data = spark.createDataFrame([(m, i, [float(i)], 1, 1.0 if m else 0.0) for m in (0, 1) for i in range(60)],
                                 "model int, key long, x array<double>, label int, weight double")
    found = scores(boosting.fit(data.withColumn("features", array_to_vector("x")), boosting.Settings(rounds=3)))
    assert {v for (m, _), v in found.items() if m == 0} == {0.5}
    one = {v for (m, _), v in found.items() if m == 1}
    assert len(one) == 1 and one.pop() > 0.5


def test_documented_settings():
    assert tr.boosting_settings()._asdict().items() >= {
        "rounds": 500, "depth": 5, "rate": 0.05, "row_share": 0.9, "column_share": 0.8, "least_weight": 5.0}.items()


def test_champion_of_all_families_with_documented_settings(spark, sf001):
    found = {r.family: r for r in models.select_champion(spark, sf001).collect()}
    assert set(found) == set(models.FAMILIES) and all(r.n_folds == 5 and 0.4 < r.mean_auc < 1 for r in found.values())
    champion = max(found.values(), key=lambda r: r.mean_auc)
    assert [r.family for r in found.values() if r.is_champion] == [champion.family]


def test_a_few_hundred_thousand_rows_need_no_job_for_each_level(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_grow_in_steps", lambda *_: pytest.fail("a job for each level"))
    data = spark.range(150_000).selectExpr("0 AS model", "id AS key", "array(id % 7D) AS x", "int(id % 7 > 3) AS label", "1D AS weight")
    fitted = boosting.fit(data.withColumn("features", array_to_vector("x")), boosting.Settings(rounds=2, depth=2))
    assert fitted.scores().where("score > 0.5").count() == data.where("label = 1").count()
