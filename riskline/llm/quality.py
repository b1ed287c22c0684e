"""Quality scores from a logistic regression on hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.storage import fitted_in_a_task, small_or_shuffled, with_workers
from riskline.llm.text_hash import blocks, mix, run_hashes

BITS = 18
MOST_TRAINING_ROWS = 6000
PASSES = 4
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
SCALE = 8.0  # of a feature's share of its text

_REPEAT = np.uint64(0x5851F42D4C957F2D)
_KIND = np.full(256, 2, dtype=np.uint8)  # symbols; words are letters, digits and everything outside ASCII
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def ngram_features(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Hashed word unigrams and bigrams of each text, as indices with repeats.

    Runs of symbols count as words, and a word equal to the one before it is
    replaced by a mark for "again", so that repetition is a feature whatever the
    word.
    """
    for data, offsets in blocks(texts):
        kind = np.concatenate([[0], _KIND[data], [0]])
        change = np.flatnonzero(kind[1:] != kind[:-1])
        starts, ends = change[:-1], change[1:]
        words = kind[starts + 1] > 0
        starts, ends = starts[words], ends[words]
        hashes = run_hashes(data, starts, ends, fold_case=False)
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        first = np.searchsorted(starts, offsets)
        again[first[:-1][first[:-1] < len(again)]] = False
        hashes = np.where(again, _REPEAT, hashes)
        pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) else hashes
        shift = np.uint64(64 - BITS)
        singles, pairs = (hashes >> shift).astype(np.int32), (pairs >> shift).astype(np.int32)
        for a, b in zip(first[:-1], first[1:]):
            yield np.concatenate([singles[a:b], pairs[a:max(a, b - 1)]])


def fit(texts: list[str], labels: list[int], passes: int = PASSES) -> np.ndarray:
    """Train on texts in the given order; returns the weights, the intercept last."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(at):
        active = np.abs(z[at]) > L1
        return np.where(active, -(z[at] - np.sign(z[at]) * L1) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2), 0.0)

    rows = []
    for features in ngram_features(texts):
        at, counts = np.unique(features, return_counts=True)
        values = np.append(SCALE * counts / max(1, len(features)), 1.0)
        rows.append((np.append(at, 2**BITS).astype(np.int32), values.astype(np.float32)))
    for _ in range(passes):
        for (at, values), label in zip(rows, labels):
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            total = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(total) - np.sqrt(n[at])) / RATE * w
            n[at] = total
    return weights(np.arange(2**BITS + 1))


def score(texts: Iterable[str | None], weights: np.ndarray) -> list[float]:
    """Probability of label 1 for each text, as a sparse dot product."""
    logits = [weights[-1] + SCALE * weights[f].sum() / max(1, len(f)) for f in ngram_features(texts)]
    return (1 / (1 + np.exp(-np.clip(logits, -35, 35)))).tolist()


def _training_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` labelled documents at most, chosen by a hash of their id."""
    usable = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    rows = usable.count()
    step = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = usable.where(step < int(1_000_000 * min(1.0, most / max(1, rows))))
    return docs.where("text IS NOT NULL").join(small_or_shuffled(chosen, min(rows, most)), "doc_id").select(
        "doc_id", "text", "label")


def quality_scores(docs: DataFrame, labels: DataFrame, most_training_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """Score every document's quality: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; other values are ignored) for
    some documents. The model is fitted on at most about ``most_training_rows`` of
    them, spread evenly by a hash of doc_id; every row is scored on its whole
    text. Only the text enters the score. Null and empty texts get the score of a
    text without words; without any labels all scores are 0.5. Repeated rows are
    scored each.
    """
    spark = with_workers(docs).sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sample = _training_rows(docs, labels.select(F.col("doc_id").cast("long"), "label"), most_training_rows)

    def fit_in_order(rows: list[dict]) -> np.ndarray:
        rows.sort(key=lambda r: (hash((r["doc_id"], 1)) % 1_000_003, r["doc_id"], r["text"]))
        return fit([r["text"] for r in rows], [r["label"] for r in rows]).astype(np.float32)

    weights = spark.sparkContext.broadcast(fitted_in_a_task(sample, fit_in_order))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(batch.column("text").to_pylist(), weights.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.mapInArrow(scored, "doc_id long, score double").withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
