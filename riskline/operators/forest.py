"""Random forests for many models at once: one pass over the rows grows one level of every tree.

Rows lie in blocks of binned features, as for boosted trees. A task counts its
rows by (node, feature, bin, label) tree by tree; the counts are shuffled by tree,
and the tasks that add them up find the splits. Nodes too small to be split are not
counted again, and counts are shuffled in as few bytes as they need. Only the trees
come to the driver. Which rows and features a tree draws is decided by
hashes and seeds alone, so the same rows give the same trees in any layout.

The blocks are an RDD because each step works on a numpy block in place of rows.
The finished trees are written in MLlib's format and load as its own model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from riskline.operators.boosting import Block, bin_edges, binned_blocks, learning_rows, write_trees
from riskline.session import work_dir

ROWS_PER_BLOCK = 500_000  # the fewer blocks, the fewer counts are shuffled
LEAST_ROWS_PER_BLOCK = 5_000  # smaller blocks cost more to start than they save
#: Copies of a row by the first 16 bits of its hash: Poisson with mean 1.
COPIES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


class Settings(NamedTuple):
    trees: int = 300
    depth: int = 12
    least_rows: int = 50  # in a leaf, drawn copies included
    bins: int = 32
    seed: int = 42


class Tree(NamedTuple):
    """A complete binary tree: by inner node the feature and the last bin that goes left, by node of the last level the rows of each label."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray


def _copies(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each row, by a hash of key and tree."""
    mixed = (key.astype(np.uint64) ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 + seed & 2**64 - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return COPIES[mixed >> np.uint64(48)]


def _columns(n_features: int, level: int, at: tuple[int, int], nodes: np.ndarray, seed: int) -> np.ndarray:
    """The features that each of the nodes may split on: as many as the root of their number, rounded up."""
    draw = np.random.default_rng((seed, *at, level)).random((2**level, n_features), np.float32)
    return np.argsort(draw[nodes], axis=1)[:, :math.ceil(math.sqrt(n_features))]


def _node(bins: np.ndarray, rows: np.ndarray, tree: Tree, depth: int) -> np.ndarray:
    """Which node of a level each of the rows reaches."""
    flat, start, cut = bins.ravel(), tree.feature.astype(np.int64) * bins.shape[1], tree.cut
    node = np.zeros(len(rows), np.int64)
    for level in range(depth):
        at = 2**level - 1 + node
        node = 2 * node + (flat[start[at] + rows] > cut[at])
    return node


def _open(tree: Tree, s: Settings) -> np.ndarray:
    """The nodes of the last level with enough rows for two leaves."""
    return np.flatnonzero(tree.leaf.sum(axis=1) >= 2 * s.least_rows)


def _counts(trees: dict[tuple[int, int], Tree], level: int, s: Settings, blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
    """For each tree its rows by (column drawn, open node, bin, label)."""
    for block in blocks:
        for model in np.unique(block.model).tolist():
            mine = np.flatnonzero((block.model == model) & (block.weight > 0))
            bins, key, label = np.ascontiguousarray(block.bins[:, mine]), block.key[mine], block.label[mine].astype(np.int64)
            flat, width = bins.ravel(), len(mine)
            for turn in range(s.trees):
                nodes = _open(trees[model, turn], s)
                if not width or not len(nodes):
                    continue
                slots = np.full(2**level, -1)
                slots[nodes] = np.arange(len(nodes))
                rows = np.repeat(np.arange(width), _copies(key, turn, s.seed))
                slot = slots[_node(bins, rows, trees[model, turn], level)]
                rows, slot = rows[slot >= 0], slot[slot >= 0]
                group, size = slot * (2 * s.bins) + label[rows], len(nodes) * 2 * s.bins
                columns = _columns(len(bins), level, (model, turn), nodes, s.seed) * width
                found = np.stack([np.bincount(group + 2 * flat[column[slot] + rows].astype(np.int64), minlength=size) for column in columns.T])
                yield model * s.trees + turn, found.astype(np.min_scalar_type(found.max()))


def _splits(trees: dict[tuple[int, int], Tree], n_features: int, level: int, shares: dict[int, np.ndarray], s: Settings,
            counts: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple]:
    """Of each tree whose counts are in this partition, the split of each open node with the purest sides.

    Each label weighs the same in total. A node that cannot be split keeps all its rows on the left.
    """
    total: dict[int, np.ndarray] = {}
    for at, part in counts:
        total[at] = np.add(total[at], part, dtype=np.int32) if at in total else part
    for number, flat in total.items():
        at = divmod(number, s.trees)
        nodes = _open(trees[at], s)
        left = np.cumsum(flat.reshape(-1, len(nodes), s.bins, 2).swapaxes(0, 1), axis=2, dtype=np.int64)
        whole = left[:, :, -1:]
        right = whole - left

        def purity(side: np.ndarray) -> np.ndarray:
            a, b = side[..., 0] * shares[at[0]][0], side[..., 1] * shares[at[0]][1]
            return (a * a + b * b) / np.maximum(a + b, 1e-300)

        gain = purity(left) + purity(right) - purity(whole)
        gain[(left.sum(axis=-1) < s.least_rows) | (right.sum(axis=-1) < s.least_rows)] = 0
        gain, each = gain.reshape(len(nodes), -1), np.arange(len(nodes))
        best = gain.argmax(axis=1)
        column, cut = np.divmod(best, s.bins)
        cut[gain[each, best] <= 1e-9] = s.bins - 1
        sides = np.stack([left[each, column, cut], right[each, column, cut]], axis=1)
        yield at, nodes, _columns(n_features, level, at, nodes, s.seed)[each, column], cut, sides.astype(np.int32)


def _deeper(tree: Tree, found: list[np.ndarray] | None, s: Settings) -> Tree:
    """The tree with one more level; nodes without a split pass all their rows to the left."""
    feature, cut = np.zeros(len(tree.leaf), np.uint16), np.full(len(tree.leaf), s.bins - 1, np.uint8)
    sides = np.stack([tree.leaf, np.zeros_like(tree.leaf)], axis=1)
    if found:
        nodes = found[0]
        feature[nodes], cut[nodes], sides[nodes] = found[1:]
    return Tree(np.concatenate([tree.feature, feature]), np.concatenate([tree.cut, cut]), sides.reshape(-1, 2))


def _votes(leaf: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The weighted share of label 1 in each leaf."""
    weighted = leaf * share
    return weighted[:, 1] / np.maximum(weighted.sum(axis=1), 1e-300)


class Forests:
    """Fitted trees of all models."""

    def __init__(self, spark: SparkSession, blocks: RDD, edges: dict[int, list[np.ndarray]], trees: dict[tuple[int, int], Tree],
                 shares: dict[int, np.ndarray], s: Settings):
        self.spark, self.blocks, self.edges, self.trees, self.shares, self.settings = spark, blocks, edges, trees, shares, s

    def scores(self) -> DataFrame:
        """``model``, ``key`` and ``score``, the probability of label 1, for every row of weight 0 given to the fit."""
        trees, shares, s = self.trees, self.shares, self.settings

        def rows(block: Block) -> Iterator[tuple]:
            for model in np.unique(block.model).tolist():
                mine = np.flatnonzero((block.model == model) & (block.weight == 0))
                found = np.zeros(len(mine))
                for turn in range(s.trees):
                    tree = trees[model, turn]
                    found += _votes(tree.leaf, shares[model])[_node(block.bins, mine, tree, s.depth)]
                yield from zip([model] * len(mine), block.key[mine].tolist(), (found / s.trees).tolist())

        return self.spark.createDataFrame(self.blocks.flatMap(rows), "model int, key long, score double")

    def mllib_model(self, model: int = 0, features_col: str = "features") -> RandomForestClassificationModel:
        """One of the models as MLlib's own, to save and apply like any other."""
        path, s, edges, share = work_dir(self.spark, "random-forest"), self.settings, self.edges[model], self.shares[model]

        def nodes(numbered: tuple[int, Tree]) -> Iterator[tuple]:
            """Nodes in MLlib's layout, numbered from the root down the left side first."""
            turn, tree = numbered
            found: list[tuple] = []

            def add(level: int, at: int) -> int:
                here = len(found)
                found.append(())
                while level < s.depth:
                    feature, cut = int(tree.feature[2**level - 1 + at]), int(tree.cut[2**level - 1 + at])
                    level, at = level + 1, 2 * at
                    if cut < len(edges[feature]):
                        left, right = add(level, at), add(level, at + 1)
                        found[here] = (here, 0.0, 0.0, [0.0, 0.0], 1, 1.0, left, right, (feature, [float(edges[feature][cut])], -1))
                        return here
                stats = (tree.leaf[at] * share).tolist()
                found[here] = (here, float(stats[1] > stats[0]), 0.0, stats, int(tree.leaf[at].sum()), -1.0, -1, -1, (-1, [], -1))
                return here

            add(0, 0)
            return ((turn, node) for node in found)

        mine = [(turn, self.trees[model, turn]) for turn in range(s.trees)]
        write_trees(self.spark, path, "classification.RandomForestClassificationModel", "classification.DecisionTreeClassificationModel",
                    self.spark.sparkContext.parallelize(mine, self.spark.sparkContext.defaultParallelism).flatMap(nodes), s.trees,
                    {"featuresCol": features_col, "impurity": "gini"}, numFeatures=len(edges), numClasses=2)
        return RandomForestClassificationModel.load(path)


def fit(rows: DataFrame, settings: Settings = Settings(), rows_per_block: int = ROWS_PER_BLOCK) -> Forests:
    """Fit one forest per value of ``model`` (0, 1, ...), all in the same passes.

    ``rows`` are as for boosted trees, but of ``weight`` only counts whether it is 0: the
    labels of a model weigh the same in total. A model without rows to learn from scores 0.
    """
    spark, s = rows.sparkSession, settings
    rows, sizes, n_features = learning_rows(rows)
    n_rows = sum(r.n for r in sizes.values())
    edges = {m: [np.empty(0)] * n_features for m in sizes} | bin_edges(rows, n_rows, n_features, s.bins)
    shares = {m: np.array([r.n_learned / (2 * max(n, 1)) for n in (r.n_learned - r.n_bad, r.n_bad)]) for m, r in sizes.items()}
    parts = max(-(-n_rows // rows_per_block), min(spark.sparkContext.defaultParallelism, -(-n_rows // LEAST_ROWS_PER_BLOCK)))
    blocks = binned_blocks(rows.repartition(parts, "model", "key"), edges).persist()
    start = lambda m: np.array([[sizes[m].n_learned - sizes[m].n_bad, sizes[m].n_bad]]) + s.least_rows  # every root is tried
    trees = {(m, turn): Tree(np.zeros(0, np.uint16), np.zeros(0, np.uint8), start(m)) for m in sizes for turn in range(s.trees)}
    for level in range(s.depth):
        found = {at: split for at, *split in blocks.mapPartitions(partial(_counts, trees, level, s)).partitionBy(parts, int).mapPartitions(
            partial(_splits, trees, n_features, level, shares, s)).collect()}
        trees = {at: _deeper(tree, found.get(at), s) for at, tree in trees.items()}
    return Forests(spark, blocks, edges, trees, shares, s)
