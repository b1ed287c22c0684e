"""Importance resampling and ranked search against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from riskline.llm import importance, jobs, lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_resample(docs, target, longest=1, percent=10):
    """(doc_id, n_features, weight, score, rank) of each document."""
    def buckets(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([text for _, text in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for doc_id, text in docs:
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        found = buckets(text)
        weight = sum(map(gain, found))
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                     len(words_of(text)) >= 20))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(order[:percent * len(order) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def plain_search(docs, items, top=20):
    counts = {doc_id: Counter(words_of(text)) for doc_id, text in docs}
    counts = {doc_id: c for doc_id, c in counts.items() if c}
    n, total = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 75 + (25 * c.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 12 * m))
                        for w in words_of(text) if w in c)
            scores.append((-score, doc_id))
        rows += [(item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    rows = lambda name, key: [(r[key], r.text) for r in jobs.read(spark, sf001, name).collect()]
    return rows("documents", "doc_id"), rows("benchmark", "item_id")


def test_resampling_equals_a_plain_computation(spark, sf001, tables):
    docs, items = tables
    found = sorted(jobs.resampled_documents(spark, sf001).collect())
    assert [tuple(r) for r in found] == plain_resample(docs, [text for _, text in items])


def test_longer_features_and_blocks(spark, monkeypatch):
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choice(["a", "B", "c-d", "é"]) for _ in range(draw.randrange(60)))) for i in range(80)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = importance.importance_resample(frame, frame.limit(5), longest=3, percent=50)
    assert [tuple(r) for r in sorted(found.collect())] == plain_resample(docs, [t for _, t in docs[:5]], 3, 50)
    whole = np.sort(np.concatenate(list(importance.feature_buckets("a b c d e f", 3))))
    blocks = importance.word_blocks
    monkeypatch.setattr(importance, "word_blocks", lambda text: blocks(text, 3))
    assert len(list(importance.feature_buckets("a b c d e f", 3))) > 1
    assert np.array_equal(np.sort(np.concatenate(list(importance.feature_buckets("a b c d e f", 3)))), whole)


def test_ranks_over_many_segments(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(30), draw.choice([None, 1, 2, 3]), i) for i in range(3000)]
    frame = spark.createDataFrame(rows, "score long, doc_id long, row long").repartition(7)
    found = {r.row: r["rank"] for r in importance.exact_ranks(frame, 1000, 3000, samples=500, segment_rows=100).collect()}
    order = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0, r[2]))
    assert found == {r[2]: i for i, r in enumerate(order[:1000], 1)}


def test_search_equals_a_plain_computation(spark, sf001, tables):
    docs, items = tables
    found = sorted(tuple(r) for r in jobs.ranked_documents(spark, sf001).collect())
    assert found == plain_search(docs, items)


def test_search_in_passes_and_parts(spark, monkeypatch):
    draw = random.Random(6)
    text = lambda n: " ".join(draw.choice("abcdefghijklm") * draw.randrange(1, 4) for _ in range(n))
    docs = [(i, text(draw.randrange(40))) for i in range(600)] + [(600 + i, "aa bb cc") for i in range(50)]
    items = [(i, text(6)) for i in range(12)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = lexical_search.ranked_search(frame, spark.createDataFrame(items, "item_id long, text string"), pass_chars=40)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(docs, items)


def test_parts_of_the_index_rule_out_strata_without_losing_documents():
    draw = np.random.default_rng(8)
    sizes = draw.integers(1, 30, 2000)
    terms = np.concatenate([np.sort(draw.choice(60, n, replace=False)) for n in sizes])
    counts, norms = draw.integers(1, 5, len(terms)), draw.integers(75, 175, 2000)
    part = lexical_search.Part(np.arange(2000), norms, sizes, terms, counts)
    query = lexical_search.Query(1, np.array([3, 5, 59, 70]), np.array([900, 10, 4000, 7]))
    scores = part.scores(query, np.ones(part.n_strata, bool))
    expected = sorted((-s, d) for s, d in zip(scores.tolist(), part.doc_ids.tolist()) if s)[:20]
    assert part.best(query, 20, 1) == expected
    assert part.best(query, 20, -expected[4][0]) == [e for e in expected if e[0] <= expected[4][0]]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "one two", "x"), (1, None, "x"), (2, "", "x"), (3, "one two", "x"), (3, "one two", "x"), (4, "...", "x")],
        "doc_id long, text string, score string")
    items = spark.createDataFrame(
        [(1, "One", 0), (1, "One", 0), (1, "two", 0), (None, "one", 0), (2, None, 0), (3, "four", 0)],
        "item_id long, text string, rank int")
    ranked = lexical_search.ranked_search(docs, items).collect()
    assert sorted((r["rank"], r.doc_id) for r in ranked) == [(1, 3), (2, 3), (3, None)]
    drawn = importance.importance_resample(docs, items, percent=100, least_words=2).collect()
    assert len(drawn) == 6 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3]
    assert lexical_search.ranked_search(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0
    assert importance.importance_resample(docs.limit(0), items.limit(0)).count() == 0
