"""Importance resampling towards a target distribution: documents drawn by hashed n-gram weights.

Weights are sums over an array of gains, one per feature bucket. The draw needs
exact ranks, which come from parallel sorting by regular sampling.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.storage import small_or_shuffled, stored, with_workers
from riskline.llm.word_bytes import word_blocks

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 2024
SAMPLES = 100_000  # rows of the sorted runs that the driver reads at most, besides one per run
SEGMENT_ROWS = 500_000


def feature_buckets(text: str | None, longest: int = 1, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` consecutive words, joined by a space, block by block."""
    tail: list[bytes] = []
    for words in word_blocks(text):
        joined = tail + words
        runs = [words]
        for n in range(2, longest + 1):  # runs that end in this block
            last = joined[max(0, len(tail) - n + 1):]
            runs.append(list(map(b" ".join, zip(*(last[i:] for i in range(n))))))
        tail = joined[max(0, len(joined) - longest + 1):] if longest > 1 else []
        hashed = np.fromiter(map(zlib.crc32, chain.from_iterable(runs)), np.int64, sum(map(len, runs)))
        yield hashed % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends on one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for found in feature_buckets(text.as_py(), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    partial = with_workers(texts).select("text").mapInArrow(count, "bucket long, n long")
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed shares in target and corpus, rounded down."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = [], [], []
            for text in batch.column("text"):
                n = total = 0
                for found in feature_buckets(text.as_py(), longest, len(shared.value)):
                    n += len(found)
                    total += int(shared.value[found].sum())
                n_features.append(n)
                weight.append(total)
                n_words.append(n if longest == 1 else sum(map(len, word_blocks(text.as_py()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_words, n_features, weight))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int):
    """Gumbel noise in thousandths from the first 32 bits of a hash of the id, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


ORDER = ["score", "doc_id", "row"]  # descending score, then ascending; a null doc_id comes last


def _sort_keys(batch: pa.RecordBatch) -> np.ndarray:
    """The order's columns as one array of records that sort as the rows do."""
    keys = np.empty(batch.num_rows, dtype=[(name, np.int64) for name in ORDER])
    keys["score"] = -batch.column("score").to_numpy()
    keys["doc_id"] = batch.column("doc_id").fill_null(2**63 - 1).to_numpy()
    keys["row"] = batch.column("row").to_numpy()
    return keys


def _splitters(runs: DataFrame, rows: int, samples: int, segment_rows: int) -> np.ndarray:
    """Keys that cut all rows into segments of about ``segment_rows``, from every k-th row of each sorted run."""
    step = max(1, -(-rows // samples))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-at % step, batch.num_rows, step)))
            at += batch.num_rows

    columns = runs.select(*ORDER)
    picked = columns.sortWithinPartitions(F.desc("score"), F.asc_nulls_last("doc_id"), "row").mapInArrow(sample, columns.schema)
    table = picked.toArrow().combine_chunks()
    if not table.num_rows:
        return np.empty(0, dtype=[(name, np.int64) for name in ORDER])
    keys = np.sort(_sort_keys(table.to_batches()[0]), order=ORDER)
    segments = max(1, -(-rows // segment_rows))
    return np.unique(keys[(np.arange(1, segments) * len(keys)) // segments])


def exact_ranks(scored: DataFrame, drawn: int, rows: int, samples: int = SAMPLES, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Rank the ``drawn`` first rows by descending ``score``, then ``doc_id``, then ``row``; returns ``row`` and ``rank``.

    Sorted runs give regular samples, and these the splitters. Rows go to the
    segment between their splitters, each segment is sorted by one task, and the
    number of rows before it makes its places ranks. Segments behind the last
    drawn row are only counted. As ``row`` is unique, no tie can make a segment large.
    """
    cuts = scored.sparkSession.sparkContext.broadcast(_splitters(scored, rows, samples, segment_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(cuts.value, _sort_keys(batch), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment.astype(np.int64))], [*ORDER, "segment"])

    placed = scored.select(*ORDER).mapInArrow(place, "score long, doc_id long, row long, segment long")
    before, offsets = 0, []
    for segment, n in sorted(placed.groupBy("segment").agg(F.count("*")).collect()):
        if before < drawn:
            offsets.append((segment, before))
        before += n
    starts = small_or_shuffled(scored.sparkSession.createDataFrame(offsets, "segment long, before long"), len(offsets))
    order = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    ranked = placed.join(starts, "segment").withColumn("rank", F.col("before") + F.row_number().over(order))
    return ranked.where(F.col("rank") <= drawn).select("row", "rank")


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
                        least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw documents whose words are distributed like those of ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_features`` (runs of 1 to
    ``longest`` words), ``weight`` (sum of their buckets' gains), ``score`` (weight
    plus Gumbel noise, so that the highest scores are a draw without replacement)
    and ``rank``, from 1 for the highest score.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down; the others' rank is null. Ties go to the smaller doc_id, a
    null one last. Null and empty texts have no features and weight 0. Repeated
    rows are drawn each on its own.
    """
    docs = with_workers(docs).select(F.col("doc_id").cast("long"), "text")
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stored(_weighed(docs, gain, longest).withColumn("score", F.col("weight") + _noise(seed)).withColumn(
        "row", F.monotonically_increasing_id()), "importance-scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    rows = eligible.count()
    drawn = percent * rows // 100
    ranks = exact_ranks(eligible, drawn, rows)
    return scored.join(small_or_shuffled(ranks, drawn), "row", "left").select(
        "doc_id", "n_features", "weight", "score", "rank")
