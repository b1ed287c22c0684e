"""Connected components of a link table: local contraction, then alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.storage import with_workers
from riskline.session import materialize

TASK_LINKS = 500_000  # links that one task holds at a time: at most some 100 MB

Batches = Iterator[pa.RecordBatch]


def _smallest_reached(links: list[tuple[list[int], list[int]]]) -> pa.RecordBatch:
    """Link each node to the smallest node that it reaches through ``links``; smallest nodes have no row."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    for us, vs in links:
        for u, v in zip(us, vs):
            low, high = sorted((root(u), root(v)))
            parent[high] = low
    linked = [(node, low) for node in list(parent) if (low := root(node)) != node]
    return pa.RecordBatch.from_arrays([pa.array([n[i] for n in linked], pa.int64()) for i in (0, 1)], ["u", "v"])


def _contracted(task_links: int) -> Callable[[Batches], Batches]:
    """A function that replaces a partition's links, ``task_links`` or a little more at a time, by the fewest that connect the same nodes."""
    def contract(batches: Batches) -> Batches:
        held, rows = [], 0
        for batch in batches:
            held.append((batch.column("u").to_pylist(), batch.column("v").to_pylist()))
            rows += batch.num_rows
            if rows >= task_links:
                yield _smallest_reached(held)
                held, rows = [], 0
        yield _smallest_reached(held)
    return contract


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b`` (longs; direction and repeats do not
    matter). Returns ``node``, ``component`` for every node except those that
    are the smallest of their component. Each partition first drops the links that
    it does not need. While more than ``task_links`` are left, star steps shorten
    all chains at once: each is a grouped minimum and a join, so no node's
    neighbours are gathered in one place, and the number of steps grows with the
    logarithm of the longest chain. What one task can hold, one task finishes.
    """
    pairs = with_workers(links).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    edges = materialize(pairs.mapInArrow(_contracted(task_links), "u long, v long"))
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state[0] <= task_links:
            # One partition of at most task_links rows is contracted in one go, which leaves every node with its smallest.
            edges = materialize(edges.coalesce(1).mapInArrow(_contracted(task_links + 1), "u long, v long"))
        if state[0] <= task_links or state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.join(lowest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(small.union(lowest.select("u", "low")).distinct())
