"""Benchmark items inside documents, found by size-partitioned MinHash containment and verified exactly."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.native_text import SHINGLE_WORDS, run_hashes, shingles, words
from riskline.llm.storage import small_or_shuffled, stored

CONTAINMENT = 0.75
MISSED = 1e-6  # chance that the search misses an item with exactly that containment
SIZE_CLASSES = ((0, 16), (32, 32), (128, 60))  # items from so many shingles on get so many signature coordinates


def least_matches(coordinates: int, containment: float = CONTAINMENT, missed: float = MISSED) -> int:
    """How many coordinates may be asked to match without missing more than ``missed`` of the contained items."""
    below, n = 0.0, 0
    while True:
        below += comb(coordinates, n) * containment**n * (1 - containment)**(coordinates - n)
        if below > missed:
            return max(1, n)
        n += 1


def _shingle_rows(texts: DataFrame, key: str) -> DataFrame:
    """One row per distinct shingle of a text.

    The outer form keeps Spark from filtering on the array's size first, for which
    it would compute the array anew.
    """
    hashed = texts.select(key, words("text").alias("words")).select(
        key, F.expr("transform(words, w -> xxhash64(w))").alias("hashes"))
    return hashed.select(key, F.explode_outer(shingles("hashes")).alias("shingle")).where("shingle IS NOT NULL")


def item_signatures(items: DataFrame) -> DataFrame:
    """MinHash signatures of items: which shingle is least in each coordinate.

    Items are partitioned by size; larger ones have more coordinates. Returns
    ``shingle``, ``item_id``, ``least`` (matches that make a candidate) and ``coordinates``
    (one bit for each coordinate in which that shingle is the least).
    """
    count, least = F.lit(0), F.lit(0)
    for size, coordinates in SIZE_CLASSES:
        count = F.when(F.col("n_shingles") >= size, coordinates).otherwise(count)
        least = F.when(F.col("n_shingles") >= size, least_matches(coordinates)).otherwise(least)
    spread = items.select("item_id", least.alias("least"), F.explode("shingles").alias("shingle"), count.alias("n")).select(
        "item_id", "least", "shingle", F.explode(F.expr("sequence(0, n - 1)")).alias("coordinate"))
    minima = spread.groupBy("item_id", "least", "coordinate").agg(
        F.min_by("shingle", F.xxhash64("shingle", "coordinate")).alias("shingle"))
    return minima.groupBy("shingle", "item_id", "least").agg(
        F.expr("bit_or(shiftleft(1L, coordinate))").alias("coordinates"))


def _short_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Documents in which the words of an item of fewer than five words stand consecutively; None without such items."""
    hashed = lambda texts, key: texts.select(key, F.transform(words("text"), lambda w: F.xxhash64(w)).alias("hashes"))
    items = stored(hashed(benchmark, "item_id").where(F.size("hashes").between(1, SHINGLE_WORDS - 1)).select(
        "item_id", F.size("hashes").alias("length"), F.xxhash64("hashes").alias("window")).distinct(), "short-items")
    lengths = [r.length for r in items.select("length").distinct().collect()]
    if not lengths:
        return None
    windows = F.explode_outer(F.array_distinct(F.concat(*[run_hashes("hashes", n) for n in lengths]))).alias("window")
    found = hashed(docs, "doc_id").select("doc_id", windows).join(small_or_shuffled(items.select("item_id", "window")), "window")
    one = F.lit(1).cast("long")
    return found.select("doc_id", "item_id").distinct().select(
        "doc_id", "item_id", one.alias("n_shared"), one.alias("n_shingles"), F.lit(1.0).alias("containment"))


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items of whose five-word shingles a document contains at least three quarters.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns one row
    per such pair: ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` (of the item) and
    ``containment``.

    The share of an item's signature shingles that a document contains estimates
    the containment, however long the document is; pairs with enough of them are
    verified on all shingles. Case and punctuation do not count. An item of fewer
    than five words is found where all its words stand consecutively. Items
    without words and rows whose id is null take no part; rows with the same id are
    taken together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL")
    short = _short_items(docs, benchmark)
    items = stored(
        _shingle_rows(benchmark.where(F.size(words("text")) >= SHINGLE_WORDS), "item_id")
        .groupBy("item_id")
        .agg(F.collect_set("shingle").alias("shingles")).withColumn("n_shingles", F.size("shingles")), "benchmark-items")
    signatures = stored(item_signatures(items), "benchmark-signatures")
    candidates = stored(
        _shingle_rows(docs, "doc_id").join(small_or_shuffled(signatures), "shingle").groupBy("doc_id", "item_id", "least")
        .agg(F.expr("bit_or(coordinates)").alias("coordinates")).where("bit_count(coordinates) >= least")
        .select("doc_id", "item_id"), "benchmark-candidates")
    suspects = small_or_shuffled(candidates.select("doc_id").distinct())
    shared = (_shingle_rows(docs.join(suspects, "doc_id", "left_semi"), "doc_id")
              .join(small_or_shuffled(items.select("item_id", "n_shingles", F.explode("shingles").alias("shingle"))), "shingle")
              .distinct().groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_shared")))
    long = (shared.join(candidates, ["doc_id", "item_id"], "left_semi")
            .where(F.col("n_shared") >= CONTAINMENT * F.col("n_shingles"))
            .select("doc_id", "item_id", "n_shared", F.col("n_shingles").cast("long").alias("n_shingles"),
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))
    return long if short is None else long.unionByName(short).dropDuplicates(["doc_id", "item_id"])
