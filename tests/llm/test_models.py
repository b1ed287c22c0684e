"""Quality classifier on held-out documents, and neighbours against all cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskline.llm import jobs, neighbours, quality


def test_quality_of_held_out_documents(spark, sf001):
    scores = jobs.document_quality(spark, sf001).toPandas()
    labels = jobs.read(spark, sf001, "labels").toPandas()
    rows = scores[scores.held_out].merge(labels, on="doc_id")
    good, bad = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert scores.score.between(0, 1).all() and ((scores.score >= 0.5) == (scores.predicted == 1)).all()


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "x " * 90_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1), (None, 0), (1, None)], "doc_id long, label int")
    assert quality.quality_scores(docs, labels).where("score BETWEEN 0 AND 1").count() == 4
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(docs.limit(0), labels).count() == 0


def all_cosines(vectors, queries, k=5):
    ids = np.array([i for i, _ in vectors])
    matrix = np.array([v for _, v in vectors], dtype=float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return {q: [ids[i] for i in np.lexsort((ids, -np.round(matrix @ matrix[at], 12))) if ids[i] != q][:k]
            for at, q in enumerate(ids) if q in queries}


def test_recall_with_many_pivots(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 32))
    vectors = [(i, (centres[i % 30] + draw.normal(size=32)).tolist()) for i in range(12_000)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    want = all_cosines(vectors, set(range(0, 12_000, 50)))
    hits = sum(len(set(g.vec_id) & set(want[q])) for q, g in found.groupby("query_id"))
    assert len(found) == 5 * len(want) and hits >= 0.9 * len(found)


def test_recall_without_clusters(spark, scratch):
    draw = np.random.default_rng(6).normal(size=(30_000, 128))
    pq.write_table(pa.table({"vec_id": range(len(draw)), "embedding": list(draw)}), f"{scratch}/vectors.parquet")
    table = spark.read.parquet(f"{scratch}/vectors.parquet")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 150 = 0")).toPandas()
    unit = draw / np.linalg.norm(draw, axis=1, keepdims=True)
    want = {q: set(np.argsort(-(unit @ unit[q]))[1:6]) for q in range(0, len(draw), 150)}
    hits = sum(len(set(g.vec_id) & want[q]) for q, g in found.groupby("query_id"))
    assert len(found) == 5 * len(want) and hits >= 0.9 * len(found)


def test_small_tables_are_searched_whole(spark, sf001):
    vectors = [(r.vec_id, r.embedding) for r in jobs.read(spark, sf001, "embeddings").collect()]
    found = jobs.similar_vectors(spark, sf001).orderBy("query_id", "rank").toPandas()
    want = all_cosines(vectors, {i for i, _ in vectors if i % 50 == 0})
    assert {q: list(g.vec_id) for q, g in found.groupby("query_id")} == want


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]),
            (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table).orderBy("query_id", "rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found if r.query_id == 0] == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 0.0)]
    assert {r.query_id for r in found} == {0, 1, 2, 3}
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
