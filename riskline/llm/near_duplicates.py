"""Near-duplicate documents by a join of inverted MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.components import connected_components
from riskline.llm.storage import stored, with_workers
from riskline.llm.text_hash import mix, shingle_sets

COORDINATES = 64
# Two sets with similarity 0.75 agree in fewer than 34 of 64 coordinates about twice in 100,000 pairs.
LEAST_MATCHES = 34
PERCENT = 75
PARITY_BITS = 1024

_random = np.random.default_rng(7)
_FACTOR = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_SHIFT = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64)
_ROWS = 4096

PROFILE = "doc_id long, text_key long, n_shingles long, set_key long, postings array<long>, parity array<long>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per coordinate; two sets share a key where they agree in that coordinate."""
    least = np.full(COORDINATES, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), _ROWS):
        part = shingles[at:at + _ROWS]
        for i in range(COORDINATES):
            least[i] = min(least[i], (part * _FACTOR[i] + _SHIFT[i]).min())
    return mix(least + _SHIFT)


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` hash buckets, whether it holds an odd number of shingles.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures, parities = [], [], [], []
        for shingles in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(shingles))
            keys.append(int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
            signatures.append(signature(shingles).astype(np.int64) if len(shingles) else np.empty(0, np.int64))
            parities.append(parity(shingles))
        ends = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
        flat = np.concatenate(signatures) if signatures else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(parities, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "set_key", "postings", "parity"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.astype(np.int64) for s in shingle_sets(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_key"), pa.array(sets, pa.list_(pa.int64()))], ["set_key", "shingles"])


def _rare_postings(classes: DataFrame) -> DataFrame:
    """Post each distinct set under its rarest coordinate keys only.

    Sets that agree in ``LEAST_MATCHES`` coordinates must meet in the first
    ``COORDINATES - LEAST_MATCHES + 1`` keys of each, in any common order of the
    keys. Ordered from rare to frequent, keys of passages that many documents
    share come last and are hardly posted; keys that one set alone has count
    towards the prefix but need no posting. ``typical`` is the sum of a set's key frequencies.
    """
    keys = classes.select("set_key", "n_shingles", F.explode("postings").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    prefix = COORDINATES - LEAST_MATCHES + 1
    return (keys.join(shared, "key").groupBy("set_key", "n_shingles")
            .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"), F.sum("n").alias("typical"))
            .withColumn("room", F.lit(prefix - COORDINATES) + F.size("keys")).where("room > 0")
            .select("set_key", "n_shingles", "typical", F.explode(F.slice("keys", F.lit(1), F.col("room"))).alias("k"))
            .select("set_key", "n_shingles", "typical", F.col("k.key").alias("key")))


def _similar_size(a: str, b: str):
    return F.expr(f"100 * least({a}, {b}) >= {PERCENT} * greatest({a}, {b})")


def _few_differences(a: str, b: str, size_a: str, size_b: str):
    """False only for sets whose parities differ in more bits than the shingles that similar sets may differ in.

    Exact, so no link is lost. It parts edited copies of one text from each other
    up to about 600 shingles; longer sets mostly pass and are told apart later.
    """
    bits = " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(PARITY_BITS // 64))
    return F.expr(f"{100 + PERCENT} * ({bits}) <= {100 - PERCENT} * ({size_a} + {size_b})")


def _star_pairs(lists: DataFrame, order: Column) -> DataFrame:
    """Pair every member of a posting list with its first member in ``order``, where they are not in one component yet."""
    centres = lists.groupBy("key").agg(
        F.min_by(F.struct("set_key", "component", "n_shingles"), F.struct(order, "set_key")).alias("c"))
    return (lists.join(centres, "key").where("component != c.component")
            .where(_similar_size("n_shingles", "c.n_shingles"))
            .select(F.col("set_key").alias("a"), F.col("c.set_key").alias("b")).distinct())


def _common_centre_pairs(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """The centre is the set whose keys are the most frequent: of edited copies, the text that they come from.

    Lists that share many members mostly share their centre too, so that few distinct pairs arise.
    """
    return _star_pairs(lists, -F.col("typical"))


def _own_centre_pairs(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """Each list has a centre of its own, so that a set meets many members of a group it may belong to."""
    return _star_pairs(lists, F.xxhash64("set_key", "key"))


def _other_pairs(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """Pair members of a posting list that are in different components and may be similar.

    Of lists with the same members one is enough. The join itself compares
    parities, so that a long list of sets that only share a passage, or of heavily
    edited copies, yields few pairs.
    """
    mixed = (lists.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"),
                                      F.expr("bit_xor(xxhash64(set_key))").alias("members"))
             .where("lo < hi").groupBy("n", "members").agg(F.min("key").alias("key")))
    left = lists.join(mixed, "key", "left_semi").join(classes.select("set_key", "parity"), "set_key")
    right = left.select("key", F.col("set_key").alias("b"), F.col("component").alias("cb"), F.col("n_shingles").alias("nb"),
                        F.col("parity").alias("other"))
    return (left.join(right, "key").where("set_key < b AND component != cb").where(_similar_size("n_shingles", "nb"))
            .where(_few_differences("parity", "other", "n_shingles", "nb"))
            .select(F.col("set_key").alias("a"), "b").distinct())


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep pairs that agree in enough coordinates and whose whole shingle sets are similar enough."""
    thin = classes.select("set_key", "postings", "parity", "n_shingles")
    matched = stored(
        pairs.join(thin.toDF("a", "pa", "ya", "na"), "a").join(thin.toDF("b", "pb", "yb", "nb"), "b")
        .where(_few_differences("ya", "yb", "na", "nb")).where(F.size(F.array_intersect("pa", "pb")) >= LEAST_MATCHES).select("a", "b"), "matched-pairs")
    wanted = matched.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(
        classes.select("set_key", "first"), "set_key").select("set_key", "first.doc_id", "first.text_key")
    texts = docs.alias("d").join(
        wanted.alias("w"), F.expr("d.text_key = w.text_key AND d.doc_id <=> w.doc_id")).select("w.set_key", "d.text")
    sets = stored(texts.mapInArrow(_sets, "set_key long, shingles array<long>").dropDuplicates(["set_key"]), "shingle-sets")
    return (matched.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
            .select("a", "b", F.size("sa").alias("na"), F.size("sb").alias("nb"),
                    F.size(F.array_intersect("sa", "sb")).alias("both"))
            .where(f"100 * both >= {PERCENT} * (na + nb - both)").select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets have a similarity of at least 0.75, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id of the group) and ``kept`` (whether this is that document).

    Documents with equal shingle sets form one class, and only classes are
    compared. First every member of a posting list is compared with one member
    of it, twice with different ones, which joins nearly all copies of one text;
    then only members still in different groups are compared with each other. Links are confirmed
    on the whole sets.

    A null or blank text has no shingles and stays alone. Repeated rows are kept
    and share their group. A null doc_id is never a group's id unless the group
    has no other, and is then returned as null.
    """
    docs = with_workers(docs).select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    profiles = stored(docs.select("doc_id", "text_key", "text").mapInArrow(_profiles, PROFILE), "profiles")
    classes = stored(
        profiles.where("n_shingles > 0").groupBy("set_key").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"),
            F.first("n_shingles").alias("n_shingles"), F.first("postings").alias("postings"),
            F.first("parity").alias("parity")), "classes")
    postings = stored(_rare_postings(classes), "postings")
    links = None
    lists = postings.withColumn("component", F.col("set_key"))
    for pairs in (_common_centre_pairs, _own_centre_pairs, _other_pairs):
        found = _links(pairs(lists, classes), classes, docs)
        links = stored(found if links is None else links.union(found), "links")
        groups = connected_components(links)
        lists = postings.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
            "component", F.coalesce("component", "set_key"))
    member = classes.select("set_key", F.col("first.doc_id").alias("first_id")).join(
        groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "component").select("set_key", "component_id")
    alone = profiles.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = profiles.where("n_shingles > 0").join(named, "set_key").select("doc_id", "n_shingles", "component_id")
    return grouped.union(alone).withColumn("kept", F.expr("doc_id <=> component_id"))
