"""Footrule ranks of pivot orders, and recall where all lists are read."""

import numpy as np
import pandas as pd

from riskline.llm import neighbours


def test_closeness_orders_by_footrule_distance():
    rng = np.random.default_rng(3)
    orders = np.array([rng.permutation(9)[:5] for _ in range(40)])

    def places(order):
        return np.array([list(order).index(p) if p in order else 5 for p in range(9)])

    distances = np.array([[abs(places(a) - places(b)).sum() for b in orders] for a in orders[:6]])
    close = neighbours.closeness(orders[:6], orders, 9).astype(int)
    assert (distances == 5 * 6 - 2 * close).all()


def test_recall_with_few_pivots(spark):
    rows = 3_000
    vectors = np.random.default_rng(rows).normal(size=(rows, 64)).astype(np.float32)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(rows), "embedding": list(vectors)}))
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        cosines = unit @ unit[query]
        cosines[query] = -2
        hits += len(set(np.argsort(-cosines)[:5]) & set(group.vec_id))
    assert hits >= 0.9 * 5 * len(range(0, rows, 100))
