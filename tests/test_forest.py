"""Random forests: layouts agree, MLlib applies the same model, leaves keep their least size, and a split equals a plain search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from riskline.operators import forest
from riskline.operators import training as tr


@pytest.fixture(scope="module")
def rows(spark):
    """Rows of two models whose label depends on two of five features (made up for the test)."""
    draw = np.random.default_rng(5)
    x = draw.random((3000, 5))
    label = draw.random(3000) < 1 / (1 + np.exp(2 - 4 * x[:, 0] + 3 * (x[:, 1] > 0.5)))
    return spark.createDataFrame(
        [(i % 2, i, x[i].tolist(), int(label[i]), 1.0 if i % 5 else 0.0) for i in range(3000)],
        "model int, key long, x array<double>, label int, weight double").withColumn("features", array_to_vector("x"))


def scores(fitted):
    return {(r.model, r.key): r.score for r in fitted.scores().collect()}


def test_layout_does_not_matter_and_unseen_rows_are_ranked(rows):
    settings = forest.Settings(trees=20, depth=5, least_rows=20)
    found = scores(forest.fit(rows, settings))
    assert len(found) == 600
    assert scores(forest.fit(rows.repartition(5), settings, rows_per_block=400)) == found
    unseen = [(found[r.model, r.key], r.label) for r in rows.where("weight = 0").collect()]
    assert np.mean([[a > b for b, y in unseen if not y] for a, x in unseen if x]) > 0.7


def test_mllib_applies_the_same_model(rows):
    fitted = forest.fit(rows, forest.Settings(trees=10, depth=6, least_rows=10))
    found, model = scores(fitted), fitted.mllib_model(1)
    applied = model.transform(rows.where("model = 1 AND weight = 0")).select("key", vector_to_array("probability")[1].alias("p")).collect()
    assert len(applied) == 300 and all(abs(r.p - found[1, r.key]) < 1e-12 for r in applied)
    sizes = [tree.leaf.sum(axis=1) for tree in fitted.trees.values()]
    assert all(size[size > 0].min() >= 10 and (size > 0).sum() > 8 for size in sizes)


def test_first_split_equals_a_plain_search(rows):
    s = forest.Settings(trees=1, depth=1, least_rows=50)
    fitted = forest.fit(rows, s)
    data = rows.where("model = 0 AND weight > 0").collect()
    x, y, key = np.array([r.x for r in data]), np.array([r.label for r in data]), np.array([r.key for r in data])
    copies = forest._copies(key, 0, s.seed).astype(float)
    assert copies.mean() == pytest.approx(1, abs=0.1)
    weight = copies * np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))

    def purity(side):
        a, b = (weight[side & (y == k)].sum() for k in (0, 1))
        return (a * a + b * b) / (a + b)

    columns = forest._columns(5, 0, (0, 0), np.array([0]), s.seed)[0]
    gains = {(f, c): purity(x[:, f] <= edge) + purity(x[:, f] > edge) for f in columns for c, edge in enumerate(fitted.edges[0][f])
             if min(copies[x[:, f] <= edge].sum(), copies[x[:, f] > edge].sum()) >= 50}
    tree = fitted.trees[0, 0]
    assert (tree.feature[0], tree.cut[0]) == max(gains, key=gains.get)


def test_a_model_with_one_label(spark):
    data = spark.createDataFrame([(0, i, [float(i)], 1, float(i % 2)) for i in range(400)],
                                 "model int, key long, x array<double>, label int, weight double")
    assert set(scores(forest.fit(data.withColumn("features", array_to_vector("x")), forest.Settings(trees=3))).values()) == {1.0}


def test_documented_settings():
    assert tr.forest_settings()._asdict().items() >= {"trees": 300, "depth": 12, "least_rows": 50, "seed": 42}.items()
