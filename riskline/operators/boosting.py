"""Gradient-boosted trees for many models at once: every tree level is one pass over the rows of all of them.

Cross-validation and uplift fit several models on parts of one table. Fitted one
after the other, each tree of each model costs several Spark jobs; here one job
sums the gradients by (model, node, feature, bin) for all. Rows stay in blocks of
binned features that Spark caches and, every so many rounds, checkpoints. The sums
are shuffled by node, and the tasks that add them up also find each node's best split,
so that only the splits come to the driver.
Up to ``ROWS_PER_BLOCK`` rows a model there is nothing to add up between tasks:
one task per model grows all its trees, which takes less time than thousands of
jobs would need to start. Both ways give the same trees.

The blocks are an RDD because each step changes a numpy block in place of rows.
The finished trees are written in MLlib's format and load as its own model.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskline.session import checkpoint_root, materialize, ship_package, work_dir

ROWS_PER_BLOCK = 1_000_000  # about 60 bytes each
LEAST_ROWS_PER_BLOCK = 100_000  # smaller blocks cost more to start than they save
NODES_PER_TASK = 8  # whose splits one task finds
CACHED_ROWS = 60_000  # summed at a time, so that they stay in the processor's cache
EDGE_ROWS = 200_000  # rows from which the bins of all models are taken
UNIT = 2.0**20  # gradients are summed in whole units, so that no layout of the rows changes a sum


class Settings(NamedTuple):
    rounds: int = 500
    depth: int = 5
    rate: float = 0.05
    row_share: float = 0.9
    column_share: float = 0.8
    least_weight: float = 5.0  # of the second derivatives in a leaf
    ridge: float = 1.0
    bins: int = 64
    checkpoint_every: int = 50
    seed: int = 42


class Block(NamedTuple):
    """Rows of one partition. ``model`` and ``key`` identify a row; one of weight 0 is scored but not learned from.

    ``bins`` has one line per feature, as sums are taken feature by feature.
    """

    model: np.ndarray
    key: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray


class Trees(NamedTuple):
    """One tree per model as complete binary trees: by inner node the feature and the last bin that goes left."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray


def bin_edges(rows: DataFrame, n_rows: int, n_features: int, bins: int) -> dict[int, list[np.ndarray]]:
    """Per model and feature the upper edges of all bins but the last, at about equal numbers of rows.

    They come from about ``EDGE_ROWS`` rows, chosen by a hash of their key.
    """
    share = int(1_000_000 * min(1.0, EDGE_ROWS / n_rows))
    learned = rows.where(F.col("weight") > 0).where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share)
    probs = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    found = learned.groupBy("model").agg(*[F.percentile(F.col("x")[i], probs).alias(f"e{i}") for i in range(n_features)])
    return {r.model: [np.unique(np.array(e, float)) for e in r[1:]] for r in found.collect()}


def joined(blocks: Iterator[Block]) -> Iterator[Block]:
    """The blocks of a partition as one, if there are any."""
    held = list(blocks)
    if held:
        yield Block(*(np.concatenate(part, axis=-1) for part in zip(*held)))


def binned_blocks(rows: DataFrame, edges: dict[int, list[np.ndarray]]) -> RDD:
    """The rows of each partition as one block, each value replaced by the number of its bin."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, key, label, weight = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("model", "key", "label", "weight"))
            values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(model), -1)
            bins = np.zeros(values.shape[::-1], np.uint8)
            for m in np.unique(model):
                mine = model == m
                for f, edge in enumerate(edges[m]):
                    bins[f, mine] = np.searchsorted(edge, values[mine, f])
            parts = [model.astype(np.int32), key, bins, label, weight]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], list("mkblw"))

    def decode(row) -> Block:
        model = np.frombuffer(row.m, np.int32)
        return Block(model, np.frombuffer(row.k, np.int64), np.frombuffer(row.b, np.uint8).reshape(-1, len(model)),
                     np.frombuffer(row.l), np.frombuffer(row.w), np.zeros(len(model)))

    return rows.mapInArrow(encode, "m binary, k binary, b binary, l binary, w binary").rdd.map(decode).mapPartitions(joined)


def _drawn(key: np.ndarray, turn: int, share: float, seed: int) -> np.ndarray:
    """Which rows take part in a round, by a hash of key and round."""
    mixed = (key.astype(np.uint64) ^ np.uint64((turn + 1) * 0x9E3779B97F4A7C15 + seed & 2**64 - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(11)) < share * 2.0**53


def _node(block: Block, trees: Trees, depth: int) -> np.ndarray:
    """Which node of a level each row reaches."""
    node, rows = np.zeros(len(block.model), np.int64), np.arange(len(block.model))
    for level in range(depth):
        at = 2**level - 1 + node
        node = 2 * node + (block.bins[trees.feature[block.model, at], rows] > trees.cut[block.model, at])
    return node


def _advance(trees: Trees, depth: int, block: Block) -> Block:
    """Add a finished tree's leaf to each row's margin."""
    return block._replace(margin=block.margin + trees.leaf[block.model, _node(block, trees, depth)])


def _derivatives(block: Block, turn: int, s: Settings) -> list[np.ndarray]:
    """First and second derivative of each row's loss, in whole units; 0 for rows that take no part in the round."""
    p = 1 / (1 + np.exp(-block.margin))
    weight = np.where(_drawn(block.key, turn, s.row_share, s.seed), block.weight, 0.0)
    return [np.rint(UNIT * (weight * d)) for d in (p - block.label, p * (1 - p))]


def _histogram(columns: np.ndarray, group: np.ndarray, n_groups: int, derivatives: list[np.ndarray], allowed: np.ndarray, bins: int) -> np.ndarray:
    """The derivatives summed by (group, feature, bin), for the features allowed."""
    total = np.zeros((2, n_groups, len(columns), bins))
    first = group * bins
    for f in np.flatnonzero(allowed):
        cell = first + columns[f]
        for side, d in zip(total, derivatives):
            side[:, f] = np.bincount(cell, d, n_groups * bins).reshape(n_groups, bins)
    return total


def _split(hist: np.ndarray, allowed: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best feature and cut of each node, and the derivatives left and right of it.

    A node that no cut improves keeps all its rows on the left.
    """
    left = np.cumsum(hist, axis=-1) / UNIT
    whole = left[..., -1:]
    right = whole - left
    worth = lambda d: d[0] ** 2 / (d[1] + s.ridge)
    gain = worth(left) + worth(right) - worth(whole)
    gain[(left[1] < s.least_weight) | (right[1] < s.least_weight)] = 0
    gain[np.broadcast_to(~allowed[:, None, :, None], gain.shape)] = -1  # their sums may be missing
    best = gain.reshape(*gain.shape[:2], -1).argmax(axis=-1)
    feature, cut = np.divmod(best, s.bins)
    cut[np.take_along_axis(gain.reshape(*gain.shape[:2], -1), best[..., None], -1)[..., 0] <= 1e-9] = s.bins - 1
    m, q = np.indices(feature.shape)
    return feature, cut, np.stack([left[:, m, q, feature, cut], right[:, m, q, feature, cut]], axis=-1)


Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _grow(n_models: int, n_features: int, models: list[int], s: Settings, split: Callable[[Trees, int, int, np.ndarray], Splits],
          advance: Callable[[Trees], None]) -> list[Trees]:
    """Grow all trees. ``split`` finds the best splits of a level, ``advance`` applies a finished tree to the rows."""
    rounds = []
    for turn in range(s.rounds):
        order = np.stack([np.random.default_rng((s.seed, turn, m)).permutation(n_features) for m in models])
        allowed = order < max(1, int(s.column_share * n_features))
        trees = Trees(np.zeros((n_models, 2**s.depth - 1), np.int64), np.full((n_models, 2**s.depth - 1), s.bins - 1),
                      np.zeros((n_models, 2**s.depth)))
        for level in range(s.depth):
            at = slice(2**level - 1, 2**(level + 1) - 1)
            trees.feature[:, at], trees.cut[:, at], sides = split(trees, level, turn, allowed)
        trees.leaf[:] = (-s.rate * sides[0] / (sides[1] + s.ridge)).reshape(n_models, -1)
        rounds.append(trees)
        advance(trees)
    return rounds


def _by_model(block: Block) -> Iterator[tuple[int, Block]]:
    for model in np.unique(block.model).tolist():
        yield model, Block(*(part[..., block.model == model] for part in block))


class _Whole:
    """All rows of one model, with the node that each has reached in the tree that is growing.

    Of two sibling nodes only the smaller is summed; the other is what is left of
    their parent. The sums are whole numbers, so this loses nothing.
    """

    def __init__(self, block: Block, s: Settings):
        self.block, self.settings = block, s
        self.lines = np.ascontiguousarray(block.bins.T)  # rows are picked faster where one lies together
        self.start = np.arange(len(block.model)) * len(block.bins)

    def _descend(self, trees: Trees, level: int) -> np.ndarray:
        """Move each row to its node of ``level``, one below its last; returns which went right."""
        at = 2**(level - 1) - 1 + self.node
        right = self.lines.ravel().take(self.start + trees.feature[0].take(at)) > trees.cut[0].take(at)
        self.node = 2 * self.node + right
        return right

    def _sums(self, picked: np.ndarray, group: np.ndarray, n_groups: int, allowed: np.ndarray) -> np.ndarray:
        total = np.zeros((2, n_groups, self.lines.shape[1], self.settings.bins))
        chosen = np.flatnonzero(picked)
        for first in range(0, len(chosen), CACHED_ROWS):
            rows = chosen[first:first + CACHED_ROWS]
            columns = np.ascontiguousarray(self.lines.take(rows, axis=0).T)
            total += _histogram(columns, group.take(rows), n_groups, [d.take(rows) for d in self.derivatives], allowed, self.settings.bins)
        return total

    def split(self, trees: Trees, level: int, turn: int, allowed: np.ndarray) -> Splits:
        if level == 0:
            self.derivatives, self.node = _derivatives(self.block, turn, self.settings), np.zeros(len(self.start), np.int64)
            self.learned = (self.derivatives[0] != 0) | (self.derivatives[1] != 0)
            self.total = self._sums(self.learned, self.node, 1, allowed[0])
        else:
            parent, right = self.node, self._descend(trees, level)
            sizes = np.bincount(self.node, self.learned, 2**level).reshape(-1, 2)
            smaller = sizes[:, 1] < sizes[:, 0]
            part = self._sums(self.learned & (right == smaller.take(parent)), parent, len(sizes), allowed[0])
            child, total = 2 * np.arange(len(sizes)) + smaller, np.empty((2, 2**level, *part.shape[2:]))
            total[:, child], total[:, child ^ 1] = part, self.total - part
            self.total = total
        return _split(self.total[:, None], allowed, self.settings)

    def advance(self, trees: Trees) -> None:
        """Add the finished tree's leaf to each row's margin."""
        self._descend(trees, self.settings.depth)
        self.block = self.block._replace(margin=self.block.margin + trees.leaf[0].take(self.node))


def _grow_whole(n_features: int, s: Settings, blocks: Iterator[Block]) -> Iterator[tuple[int, list[Trees], Block]]:
    """All trees of each model whose rows are in this partition."""
    for block in blocks:
        for model, mine in _by_model(block):
            whole = _Whole(mine, s)
            rounds = _grow(1, n_features, [model], s, whole.split, whole.advance)
            yield model, rounds, whole.block._replace(bins=np.empty((0, 0), np.uint8))


def _sums_by_node(trees: Trees, level: int, turn: int, allowed: np.ndarray, s: Settings, blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
    for block in blocks:
        group = block.model.astype(np.int64) * 2**level + _node(block, trees, level)
        found = _histogram(block.bins, group, len(allowed) * 2**level, _derivatives(block, turn, s), allowed.any(axis=0), s.bins)
        yield from ((at, found[:, at]) for at in range(found.shape[1]))


def _best_splits(level: int, allowed: np.ndarray, s: Settings, sums: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[int, Splits]]:
    """The best split of each node whose sums are in this partition."""
    total: dict[int, np.ndarray] = {}
    for at, part in sums:
        total[at] = total[at] + part if at in total else part
    for at, hist in total.items():
        feature, cut, sides = _split(hist[:, None, None], allowed[at >> level][None], s)
        yield at, (feature[0, 0], cut[0, 0], sides[:, 0, 0])


def _grow_in_steps(blocks: RDD, n_models: int, n_features: int, s: Settings) -> tuple[RDD, list[Trees]]:
    """All trees of all models together, with one job for each level."""
    state = [blocks.persist()]

    def split(trees: Trees, level: int, turn: int, allowed: np.ndarray) -> Splits:
        sums = state[-1].mapPartitions(partial(_sums_by_node, trees, level, turn, allowed, s))
        tasks = -(-n_models * 2**level // NODES_PER_TASK)
        found = dict(sums.partitionBy(tasks, int).mapPartitions(partial(_best_splits, level, allowed, s)).collect())
        feature, cut, sides = (np.stack([found[at][i] for at in range(n_models * 2**level)]) for i in range(3))
        return feature.reshape(n_models, -1), cut.reshape(n_models, -1), np.moveaxis(sides, 1, 0).reshape(2, n_models, 2**level, 2)

    def advance(trees: Trees) -> None:
        turn = len(state)
        state.append(state[-1].map(partial(_advance, trees, s.depth)).persist())
        if turn % s.checkpoint_every == 0 or turn == s.rounds:
            state[-1].checkpoint()
            state[-1].count()
            state[-2].unpersist()
        if turn > 1:
            state[-3].unpersist()

    rounds = _grow(n_models, n_features, list(range(n_models)), s, split, advance)
    return state[-1], rounds


def write_trees(spark: SparkSession, path: str, kind: str, tree_kind: str, nodes: RDD | list[tuple], n_trees: int, params: dict, **sizes: int) -> None:
    """Write an ensemble in MLlib's format; ``nodes`` are pairs of tree number and node."""
    def metadata(kind: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version,
                           "uid": os.path.basename(path), "paramMap": params, "defaultParamMap": {}, **sizes, **more})

    spark.createDataFrame([(metadata(kind, numTrees=n_trees),)], "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
    spark.createDataFrame(
        nodes,
        "treeID int, nodeData struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:long,"
        "gain:double,leftChild:int,rightChild:int,split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,"
        "numCategories:int>>").write.parquet(os.path.join(path, "data"))
    spark.createDataFrame([(i, metadata(tree_kind), 1.0) for i in range(n_trees)], "_1 int, _2 string, _3 double") \
        .write.parquet(os.path.join(path, "treesMetadata"))


class Boosted:
    """Fitted trees of all models, and the margin that they give each row."""

    def __init__(self, spark: SparkSession, blocks: RDD, edges: dict[int, list[np.ndarray]], rounds: dict[int, list[Trees]], s: Settings):
        self.spark, self.blocks, self.edges, self.rounds, self.settings = spark, blocks, edges, rounds, s

    def scores(self) -> DataFrame:
        """``model``, ``key`` and ``score``, the probability of label 1, for every row given to the fit."""
        def rows(block: Block) -> Iterator[tuple]:
            return zip(block.model.tolist(), block.key.tolist(), (1 / (1 + np.exp(-block.margin))).tolist())

        return self.spark.createDataFrame(self.blocks.flatMap(rows), "model int, key long, score double")

    def _nodes(self, model: int) -> Iterator[tuple]:
        """Nodes in MLlib's layout, numbered from the root down the left side first."""
        for tree_id, trees in enumerate(self.rounds[model]):
            nodes: list[tuple] = []

            def add(level: int, at: int) -> int:
                here = len(nodes)
                nodes.append(())
                while level < self.settings.depth:
                    feature, cut = (int(a[2**level - 1 + at]) for a in (trees.feature, trees.cut))
                    edge = self.edges[model][feature]
                    level, at = level + 1, 2 * at
                    if cut < len(edge):
                        left, right = add(level, at), add(level, at + 1)
                        nodes[here] = (here, 0.0, 0.0, [1.0, 0.0, 0.0], 1, 1.0, left, right, (feature, [float(edge[cut])], -1))
                        return here
                # MLlib doubles the margin, as its labels are -1 and 1.
                nodes[here] = (here, float(trees.leaf[at]) / 2, 0.0, [1.0, 0.0, 0.0], 1, -1.0, -1, -1, (-1, [], -1))
                return here

            add(0, 0)
            yield from ((tree_id, node) for node in nodes)

    def mllib_model(self, model: int = 0, features_col: str = "features") -> GBTClassificationModel:
        """One of the models as MLlib's own, to save and apply like any other."""
        path, n_trees = work_dir(self.spark, "boosted-trees"), len(self.rounds[model])
        write_trees(self.spark, path, "classification.GBTClassificationModel", "regression.DecisionTreeRegressionModel",
                    list(self._nodes(model)), n_trees, {"featuresCol": features_col, "impurity": "variance"}, numFeatures=len(self.edges[model]))
        return GBTClassificationModel.load(path)


def learning_rows(rows: DataFrame) -> tuple[DataFrame, dict[int, Row], int]:
    """The rows given to a fit, computed once and with their features as array ``x``; numbers of rows by model; and of features."""
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = materialize(rows.select(
        F.col("model").cast("int"), F.col("key").cast("long"), vector_to_array("features").alias("x"),
        F.col("label").cast("double"), F.col("weight").cast("double")))
    learned = F.col("weight") > 0
    sizes = {r.model: r for r in rows.groupBy("model").agg(
        F.count("*").alias("n"), F.max(F.size("x")).alias("width"), F.count_if(learned).alias("n_learned"),
        F.count_if(learned & (F.col("label") == 1)).alias("n_bad")).collect()}
    if not sizes:
        raise ValueError("no rows to learn from")
    n_features = max(r.width for r in sizes.values())
    # Preprocessing may give the models different numbers of columns; those that one lacks are 0 and never split.
    return rows.withColumn("x", F.expr(f"concat(x, array_repeat(0D, {n_features} - size(x)))")), sizes, n_features


def fit(rows: DataFrame, settings: Settings = Settings(), rows_per_block: int = ROWS_PER_BLOCK) -> Boosted:
    """Fit one classifier per value of ``model`` (0, 1, ...), all in the same passes.

    ``rows`` has ``model``, ``key`` (long), ``features`` (a vector without missing
    values), ``label`` (0 or 1) and ``weight``. A row of several models is given
    once for each; with weight 0 it is only scored. The same rows, in any order and
    layout, give the same trees. A model without rows to learn from scores 0.5.
    """
    spark, s = rows.sparkSession, settings
    rows, sizes, n_features = learning_rows(rows)
    n_rows, n_models = sum(r.n for r in sizes.values()), max(sizes) + 1
    edges = {m: [np.empty(0)] * n_features for m in range(n_models)} | bin_edges(rows, n_rows, n_features, s.bins)
    if max(r.n for r in sizes.values()) <= rows_per_block:
        whole = binned_blocks(rows, edges).flatMap(_by_model).partitionBy(n_models, int).values().mapPartitions(joined)
        grown = whole.mapPartitions(partial(_grow_whole, n_features, s)).persist()
        grown.checkpoint()
        rounds = {m: [Trees(*(part[0] for part in trees)) for trees in found]
                  for m, found in grown.map(lambda result: result[:2]).collect()}
        return Boosted(spark, grown.map(lambda result: result[2]), edges, rounds, s)
    parts = max(-(-n_rows // rows_per_block), min(spark.sparkContext.defaultParallelism, -(-n_rows // LEAST_ROWS_PER_BLOCK)))
    blocks, together = _grow_in_steps(binned_blocks(rows.repartition(parts, "model", "key"), edges), n_models, n_features, s)
    return Boosted(spark, blocks, edges, {m: [Trees(*(part[m] for part in trees)) for trees in together] for m in range(n_models)}, s)
