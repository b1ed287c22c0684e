"""Near-duplicate groups and benchmark leaks against brute force, with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from riskline.llm import decontamination, jobs, near_duplicates
from riskline.llm.components import connected_components


def shingle_set(text, pattern, n=5):
    words = re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_groups(rows):
    sets = [(i, shingle_set(t, r"[^\x20\x09-\x0D]+")) for i, t in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for at, (_, s) in enumerate(sets):
        for shingle in s:
            holders.setdefault(shingle, []).append(at)
    for at, (_, s) in enumerate(sets):
        for other in {o for shingle in s for o in holders[shingle] if o < at}:
            both = len(s & sets[other][1])
            if 100 * both >= 75 * (len(s) + len(sets[other][1]) - both):
                root[find(at)] = find(other)
    least = {}
    for at, (i, _) in enumerate(sets):
        if i is not None:
            least[find(at)] = min(i, least.get(find(at), i))
    return sorted((i, len(s), least.get(find(at)), i == least.get(find(at))) for at, (i, s) in enumerate(sets) if i is not None)


@pytest.fixture(scope="module")
def copies(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "One"), (5, "one two"), (6, "é ß é"), (7, "x " * 30_000), (7, "x " * 30_000)]
    passage = pick.choices(words, k=60)
    for base in range(12):
        text = pick.choices(words, k=pick.choice([20, 90, 400]))
        for copy in range(9):
            changed = list(text)
            for _ in range(pick.randrange(0, 1 + len(text) // 20)):
                changed[pick.randrange(len(text))] = pick.choice(words)
            rows.append((100 + 20 * base + copy, " ".join(changed)))
        rows.append((100 + 20 * base + 10, " ".join(passage + pick.choices(words, k=50))))
    return rows


def as_tuples(df):
    return sorted(tuple(r) for r in df.where("doc_id IS NOT NULL").collect())


def test_groups_equal_brute_force(spark, copies):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in copies], "doc_id long, text string, key string, n long")
    assert as_tuples(near_duplicates.near_duplicate_groups(docs)) == brute_groups(copies)


@pytest.mark.parametrize("size", [1, 150, 3000])
def test_parities_never_differ_more_than_sets(size):
    pick = np.random.default_rng(size)
    for shared in (0, size // 2, size - 1, size):
        a, b = np.split(pick.integers(0, 2**64 - 1, 2 * size, dtype=np.uint64), 2)
        b[:shared] = a[:shared]
        bits = np.bitwise_count((near_duplicates.parity(a) ^ near_duplicates.parity(b)).view(np.uint64)).sum()
        assert bits <= 2 * (size - shared)
        assert (bits > 0) == (size > shared)


def test_groups_of_the_documents_table(spark, sf001):
    rows = [tuple(r) for r in jobs.read(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert as_tuples(jobs.near_duplicate_documents(spark, sf001)) == brute_groups(rows)


def test_unnamed_and_missing_documents(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (9, "a b c d e f"), (None, "only this one")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()} == {
        (None, 9, False), (9, 9, True), (None, None, True)}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("task_links", [10, 500_000])  # more links than a task holds, and fewer
def test_components_of_a_chain_and_a_star(spark, task_links):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), task_links).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_leaks_equal_brute_force(spark, sf001):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    docs = [(r.doc_id, shingle_set(r.text, pattern)) for r in jobs.read(spark, sf001, "documents").collect()]
    items = [(r.item_id, shingle_set(r.text, pattern)) for r in jobs.read(spark, sf001, "benchmark").collect()]
    want = {(d, i, len(s & t), len(t)) for d, s in docs for i, t in items if t and len(s & t) >= 0.75 * len(t)}
    got = {(r.doc_id, r.item_id, r.n_shared, r.n_shingles) for r in jobs.leaked_benchmark_items(spark, sf001).collect()}
    assert got == want and want


def test_leaks_in_odd_rows(spark):
    words = [f"t{i}" for i in range(40)]
    item = " ".join(words)
    docs = spark.createDataFrame(
        [(1, "x y z " * 9000 + item.upper()), (2, None), (3, ""), (None, item), (4, " ".join(words[:20])), (5, "Two, words!"),
         (5, "Two, words!"), (6, " ".join(words[:36]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "two words"), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert got == {(1, 7), (5, 9), (6, 7)}
    assert decontamination.contained_items(docs.limit(0), items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0
