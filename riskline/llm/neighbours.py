"""Approximate nearest neighbours by permutations of pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructField, StructType

from riskline.llm.storage import stored, with_workers

MOST_PIVOTS = 8192
PLACES = 64  # nearest pivots, in order, that represent a vector
POSTED = 4  # the first of them, under whose lists the vector stands
LEAST_PROBED = 16  # lists that a query reads at least
SAMPLED = 64  # queries compared with all vectors to find how many lists must be read
SOUGHT = 0.97  # share of the sample's true neighbours that those lists hold, and that reranking must reach in them
LEAST_RERANKED = 256  # members of a list that are reranked at least
LIST_ROWS = 4096

RANKED = "query_id long, vec_id long, score double, needed double"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows whose vectors are finite, not zero and of the most frequent size."""
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    finite = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("embedding")).where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    sizes = finite.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return finite.where(F.size("embedding") == (sizes["size"] if sizes else 0)).distinct()


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's embeddings at unit length, one a row."""
    return _unit(np.asarray(batch.column("embedding").flatten(), dtype=float).reshape(batch.num_rows, -1)).astype(np.float32)


def _lists_needed(ordered: DataFrame, asked: DataFrame, pivots: np.ndarray, k: int) -> int:
    """How many lists a query must read to meet ``SOUGHT`` of its true neighbours, by a sample of the queries.

    ``ordered`` holds every vector with the pivots that it is posted under.
    """
    rows = asked.orderBy(F.xxhash64("embedding"), "query_id").limit(SAMPLED).select("embedding").collect()
    rows = [r.embedding for r in rows if len(r.embedding) == pivots.shape[1]]
    if not rows or len(pivots) <= LEAST_PROBED:
        return 0
    sample = _unit(np.array(rows)).astype(np.float32)
    ranks = (-(sample @ pivots.T)).argsort(axis=1).argsort(axis=1)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, needs = np.empty((len(sample), 0), np.float32), np.empty((len(sample), 0), int)
        for batch in batches:
            if batch.num_rows:
                posted = np.asarray(batch.column("pivots").flatten()).reshape(batch.num_rows, -1)[:, :POSTED]
                scores = np.hstack([scores, sample @ _matrix(batch).T])
                best = np.argsort(-scores, axis=1)[:, :k + 1]
                needs = np.hstack([needs, ranks[:, posted].min(axis=2) + 1])
                scores, needs = np.take_along_axis(scores, best, 1), np.take_along_axis(needs, best, 1)
        queries = np.repeat(np.arange(len(sample)), scores.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(queries), pa.array(scores.ravel()), pa.array(needs.ravel())], ["query", "score", "need"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "need")
    nearby = ordered.select("embedding", "pivots").mapInArrow(nearest, "query long, score float, need long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank").between(2, k + 1))  # the first is mostly the query itself
    needs = [r.need for r in nearby.select("need").collect()]
    return int(np.quantile(needs, SOUGHT, method="higher")) if needs else 0


def closeness(order: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """How close each row of ``order`` is to each row of ``orders`` by Spearman's footrule; larger is closer.

    A row lists a vector's nearest pivots, nearest first; pivots that it lacks share
    the place after its last. The footrule distance adds up how far each pivot's places
    lie apart. That sum is a constant less twice the sum, over the pivots in both rows,
    of the smaller number of places left behind them, which is what this returns.
    """
    length = orders.shape[1]
    left = np.arange(length, 0, -1, dtype=np.uint8)
    behind = np.zeros((pivots, len(orders)), np.uint8)
    behind[orders, np.arange(len(orders))[:, None]] = left
    return np.stack([np.minimum(behind[row], left[:, None]).sum(axis=0, dtype=np.uint16) for row in order])


def _search(k: int, pivots: int, share: float):
    """A function that finds, in one posting list, the nearest members to each query that reads it.

    Members are ranked by footrule; the best ``share`` of them, with ties, are reranked by cosine.
    ``needed`` is the share that would have been enough for a row.
    """
    def search(asking: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(listed):
            candidates = _unit(np.stack(listed.embedding).astype(float))
            wanted = _unit(np.stack(asking.embedding).astype(float))
            ids, orders = listed.ids.tolist(), np.stack(listed.pivots)
            reranked = min(len(listed), max(LEAST_RERANKED, int(np.ceil(share * len(listed)))))
            for first in range(0, len(wanted), 64):
                close = closeness(np.stack(asking.pivots[first:first + 64]), orders, pivots)
                for query_id, query, near in zip(asking.query_id[first:first + 64], wanted[first:first + 64], close):
                    at = np.flatnonzero(near >= np.partition(near, -reranked)[-reranked])
                    # Sums by row do not depend on the other rows, so a vector scores the same in every list.
                    scores = (candidates[at] * query).sum(axis=1)
                    if len(at) > k + 1:  # ties with the last are kept
                        best = scores >= np.partition(scores, -(k + 1))[-(k + 1)]
                        at, scores = at[best], scores[best]
                    needed = [(near >= near[i]).mean() for i in at] if share == 1 else [share] * len(at)
                    found += [(query_id, vec_id, score, need) for i, score, need in zip(at, scores, needed)
                              for vec_id in ids[i] if vec_id != query_id]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score", "needed"])
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` nearest vectors by cosine: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. A query's own vec_id is no
    candidate; equal scores are ordered by vec_id. Null, zero and non-finite
    vectors, and those of an unusual size, take no part; repeated rows count once.

    Some vectors, as many as half the root of their number, are the pivots. Every
    vector is represented by the order of its nearest pivots and posted under the
    first few. A query reads the lists of its own nearest pivots, ranks their members
    by the footrule distance between the two orders, and reranks the best by cosine.
    How many lists and how many members that takes depends on the table: the less
    its vectors cluster, the more. So a sample of the queries is first compared with
    all vectors, and every query reads as many lists, and reranks as large a share of
    each, as hold ``SOUGHT`` of the sample's true neighbours. Small tables have so few
    pivots that all lists are read. Long lists are split. Equal vectors are posted
    once, with the smallest ids.
    """
    with_workers(vectors)
    spark = vectors.sparkSession
    usable = _usable(vectors)
    asked = _usable(queries).select(F.col("vec_id").alias("query_id"), "embedding")
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stored(
        usable.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    count = int(np.clip(np.sqrt(distinct.count()) / 2, 1, MOST_PIVOTS))
    rows = distinct.orderBy(F.xxhash64("embedding"), "embedding").limit(count).select("embedding").collect()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = spark.sparkContext.broadcast(_unit(np.array([r.embedding for r in rows])).astype(np.float32))

    def nearest(most: int):
        """A function that adds to each row its ``most`` nearest pivots, in order."""
        def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            length = min(most, len(pivots.value))
            for batch in batches:
                if batch.num_rows:
                    near = -(_matrix(batch) @ pivots.value.T)
                    best = np.argpartition(near, length - 1, axis=1)[:, :length]
                    best = np.take_along_axis(best, np.take_along_axis(near, best, 1).argsort(axis=1, kind="stable"), 1)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(list(best.astype(np.int16)), pa.list_(pa.int16()))], [*batch.schema.names, "pivots"])
        return order

    def with_pivots(df: DataFrame, most: int) -> DataFrame:
        return df.mapInArrow(nearest(most), StructType([*df.schema, StructField("pivots", ArrayType(ShortType()))]))

    ordered = stored(with_pivots(distinct, PLACES), "vectors-with-pivots")
    probed = max(LEAST_PROBED, _lists_needed(ordered, asked, pivots.value, k))
    posted = ordered.select("embedding", "ids", "pivots", F.explode(F.slice("pivots", 1, POSTED)).alias("pivot"))
    lists = posted.groupBy("pivot").agg(
        F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("embedding"), F.col("parts")).cast("int")
    members = posted.join(F.broadcast(lists), "pivot").withColumn("part", part).drop("parts")
    places = min(PLACES, len(rows))

    def found(asked: DataFrame, share: float) -> DataFrame:
        probes = with_pivots(asked, max(probed, PLACES)).select(
            "query_id", "embedding", F.slice("pivots", 1, places).alias("pivots"), F.explode(F.slice("pivots", 1, probed)).alias("pivot")).join(
            F.broadcast(lists), "pivot").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (probes.groupBy("pivot", "part").cogroup(members.groupBy("pivot", "part"))
                .applyInPandas(_search(k, len(rows), share), RANKED)
                .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.min("needed").alias("needed"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    sample = asked.orderBy(F.xxhash64("embedding"), "query_id").limit(SAMPLED)
    needed = [r.needed for r in found(sample, 1.0).select("needed").collect()]
    share = float(np.quantile(needed, SOUGHT, method="higher")) if needed else 1.0
    return found(asked, share).select("query_id", "rank", "vec_id", "score")
