"""Ranked lexical search: the best documents for each query text, by a length-stratified index.

Documents are indexed by the terms of the queries. Within a part of the index,
documents with the same length normaliser form a stratum. A term's impact depends
only on the normaliser and its number of occurrences, so it is computed once for
each such pair, and its largest impact in a stratum bounds what the stratum can score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.storage import stored, with_workers
from riskline.llm.word_bytes import word_blocks

TOP = 20
LENGTH_PERCENT = 25  # how much a document's length counts in its normaliser
PASS_CHARS = 16_000_000  # text of the queries that one pass over the index answers
PART_POSTINGS = 1_000_000  # postings that a task ranks at once
NO_ID = 2**63 - 1  # stands for a null doc_id, which sorts last


class Query(NamedTuple):
    """A query's distinct terms and the sum of their weights over its repeats."""

    item_id: int
    terms: np.ndarray
    weights: np.ndarray


def _indexed(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document the number of all its terms, and which of ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    lists = pa.list_(pa.int32())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                n, ids = 0, [np.empty(0, np.int64)]
                for words in word_blocks(text.as_py()):
                    n += len(words)
                    known = np.fromiter((shared.value.get(w, -1) for w in words), np.int64, len(words))
                    ids.append(known[known >= 0])
                term, count = np.unique(np.concatenate(ids), return_counts=True)
                lengths.append(n)
                found.append(term.astype(np.int32))
                counts.append(count.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, lists), pa.array(counts, lists)],
                ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(index, "doc_id long, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0")


class Part:
    """A part of the index in memory: documents by stratum, and the postings of each term by stratum."""

    def __init__(self, doc_ids: np.ndarray, normalisers: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        order = np.argsort(normalisers, kind="stable")
        self.doc_ids = doc_ids[order]
        strata, self.stratum_start = np.unique(normalisers[order], return_index=True)
        self.n_strata = len(strata)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        doc = np.repeat(place, sizes)
        stratum = np.searchsorted(strata, np.repeat(normalisers, sizes))
        by_term = np.lexsort((counts, stratum, terms))
        self.doc, terms, stratum, counts = doc[by_term], terms[by_term], stratum[by_term], counts[by_term].astype(np.int64)
        most = int(counts.max(initial=0)) + 1
        pairs, of_pair = np.unique(stratum * most + counts, return_inverse=True)
        times = pairs % most
        impacts = (1_000_000_000 * times) // (1000 * times + 12 * strata[pairs // most])
        self.impact = impacts[of_pair]
        self.stratum = stratum
        self.terms, starts = np.unique(terms, return_index=True)
        self.ends = np.append(starts, len(terms))
        # Impacts grow with the count, so the last posting of a term in a stratum has the largest one.
        self.last = np.flatnonzero(np.append((np.diff(terms) != 0) | (np.diff(stratum) != 0), len(terms) > 0))
        self.last_ends = np.searchsorted(self.last, self.ends)

    def _postings(self, query: Query) -> Iterator[tuple[int, int]]:
        at = np.searchsorted(self.terms, query.terms)
        for i, (place, term) in enumerate(zip(at.tolist(), query.terms.tolist())):
            if place < len(self.terms) and self.terms[place] == term:
                yield int(query.weights[i]), place

    def bounds(self, query: Query) -> np.ndarray:
        """The most that a document of each stratum can score."""
        most = np.zeros(self.n_strata, np.int64)
        for weight, i in self._postings(query):
            last = self.last[self.last_ends[i]:self.last_ends[i + 1]]
            most[self.stratum[last]] += weight * self.impact[last]
        return most

    def scores(self, query: Query, visited: np.ndarray) -> np.ndarray:
        """The score of each document in the visited strata; 0 in others."""
        total = np.zeros(len(self.doc_ids), np.int64)
        for weight, i in self._postings(query):
            found = slice(self.ends[i], self.ends[i + 1])
            wanted = visited[self.stratum[found]]
            total[self.doc[found][wanted]] += weight * self.impact[found][wanted]
        return total

    def best(self, query: Query, top: int, floor: int) -> list[tuple[int, int]]:
        """The ``top`` best documents with a score of at least ``floor``, as (-score, doc_id).

        The strata with the highest bounds are visited first, until they hold some
        times ``top`` documents; what these score rules out most of the others.
        """
        bounds = self.bounds(query)
        order = np.argsort(-bounds, kind="stable")
        held = np.cumsum(np.diff(np.append(self.stratum_start, len(self.doc_ids)))[order])
        first = np.zeros(self.n_strata, bool)
        first[order[:np.searchsorted(held, 10 * top) + 1]] = True
        found = _top(self.scores(query, first & (bounds >= floor)), self.doc_ids, top, floor)
        if len(found) == top:
            floor = max(floor, -found[-1][0])
        rest = ~first & (bounds >= floor)
        if rest.any():
            found = sorted(found + _top(self.scores(query, rest), self.doc_ids, top, floor))[:top]
        return found


def _top(scores: np.ndarray, doc_ids: np.ndarray, top: int, floor: int) -> list[tuple[int, int]]:
    at = np.flatnonzero(scores >= floor)
    if len(at) > top:
        at = at[scores[at] >= np.partition(scores[at], len(at) - top)[len(at) - top]]
    at = at[np.lexsort((doc_ids[at], -scores[at]))][:top]
    return list(zip((-scores[at]).tolist(), doc_ids[at].tolist()))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Part]:
    """Gather batches until they hold enough postings for one part."""
    def part(held: list[pa.RecordBatch]) -> Part:
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = np.concatenate([np.diff(c.offsets.to_numpy()) for c in table.column("terms").chunks])
        flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks])
        return Part(table.column("doc_id").fill_null(NO_ID).to_numpy(), table.column("normaliser").to_numpy(), sizes,
                    flat("terms"), flat("counts"))

    held, postings = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
        if postings > PART_POSTINGS:
            yield part(held)
            held, postings = [], 0
    if held:
        yield part(held)


def _answers(docs: DataFrame, items: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """The ``top`` best documents for each item, from one index over the items' terms."""
    terms = {term: i for i, term in enumerate(sorted({t for _, found in items for t in found}))}
    index = stored(_indexed(docs, terms), "lexical-index")
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False):
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = []
    for item_id, found in items:
        ids, repeats = np.unique([terms[t] for t in found], return_counts=True)
        queries.append(Query(item_id, ids, repeats * weight[ids]))
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in shared.value]
        for part in _parts(batches):
            for i, query in enumerate(shared.value):
                floor = -best[i][-1][0] if len(best[i]) == top else 1
                best[i] = sorted(best[i] + part.best(query, top, floor))[:top]
        rows = [(q.item_id, None if doc == NO_ID else doc, -score) for q, found in zip(shared.value, best) for score, doc in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    normaliser = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n_terms * {n_docs}L) div {max(1, n_terms)}L")
    return index.select("doc_id", normaliser.alias("normaliser"), "terms", "counts").mapInArrow(
        rank, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP, pass_chars: int = PASS_CHARS) -> DataFrame:
    """The ``top`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Every document is ranked on its whole text. Equal scores
    rank by ascending doc_id, a null one last; documents without any of the item's
    terms are left out.

    The items' text is read in passes of about ``pass_chars``, so that any number of
    items can be asked. A repeated row of ``items`` counts once; different texts of
    one item_id make up one item. Items without terms or item_id have no rows.
    Repeated documents are ranked each.
    """
    spark = with_workers(docs).sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        texts: dict[int, list[bytes]] = {}
        for row in chosen.toLocalIterator():
            texts.setdefault(row.item_id, []).extend(word for words in word_blocks(row.text) for word in words)
        found = found.union(_answers(docs, [(item, words) for item, words in sorted(texts.items()) if words], top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")
