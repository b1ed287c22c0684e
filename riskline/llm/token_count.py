"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.storage import with_workers

WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 800_000
NORMAL_PIECE = 1  # a piece's kind in the model file; others are control, unknown and single-byte pieces


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        if tag & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if tag & 7 == 2 else ({5: 4, 1: 8}[tag & 7], at)
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control and single-byte pieces."""
    import struct

    pieces = {}
    with open(path, "rb") as file:
        for number, value in _fields(file.read()):
            if number == 1:
                piece = dict(_fields(value))
                if piece.get(3, NORMAL_PIECE) == NORMAL_PIECE:
                    pieces[piece[1].decode("utf-8")] = struct.unpack("<f", piece[2])[0]
    return pieces


class PieceCounter(dict):
    """Counts the pieces of the best segmentation of a word; remembers words it has seen.

    The best segmentation has the highest sum of scores. Where two reach the
    same place with equal sums, the one whose last piece starts earlier wins. A
    character that is no piece itself scores 10 below the lowest score and counts
    one token per UTF-8 byte.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.lowest = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.single = {p for p in pieces if len(p) == 1}
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = n
        return n

    def count(self, word: str) -> int:
        if not self.single.issuperset(word):
            return self._count_with_unknown(word)
        best, tokens = [0.0, *[-inf] * len(word)], [0] * (len(word) + 1)
        for last, (length, score) in self.matches.iter(word):  # of the matches that end here, the longest comes first
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], tokens[last + 1] = total, tokens[last + 1 - length] + 1
        return tokens[-1]

    def _count_with_unknown(self, word: str) -> int:
        ending = defaultdict(list)
        if len(self.matches):
            for last, match in self.matches.iter(word):
                ending[last].append(match)
        best, tokens = [0.0], [0]
        for last, char in enumerate(word):
            ways = [(best[last + 1 - length] + score, tokens[last + 1 - length] + 1) for length, score in ending[last]]
            if char not in self.single:
                ways.append((best[last] + self.lowest, tokens[last] + len(char.encode("utf-8", "surrogatepass"))))
            total, n = max(ways, key=itemgetter(0))  # the first of equal ones
            best.append(total)
            tokens.append(n)
        return tokens[-1]


def words_of(text: str) -> list[str]:
    """Cut a text before each blank, which becomes the mark that starts a word."""
    text = text.replace(" ", WORD_MARK)
    if not text:
        return []
    first, *rest = text.split(WORD_MARK)
    return ([WORD_MARK + first] if first else []) + [WORD_MARK + word for word in rest]


@lru_cache(maxsize=1)
def _kept_counter(path: str, n_pieces: int, lowest: float) -> list[PieceCounter]:
    return []


def _counter(path: str, pieces: dict[str, float]) -> PieceCounter:
    """The counter of this worker process, kept for its next tasks with the same vocabulary."""
    kept = _kept_counter(path, len(pieces), min(pieces.values(), default=0.0))
    if not kept:
        kept.append(PieceCounter(pieces))
    return kept[0]


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count each document's tokens: ``doc_id``, ``n_words`` (blank-separated) and ``n_tokens``, one row per input row.

    ``vocabulary`` is the path of a SentencePiece model file, read where the job
    is submitted. Whole texts are counted; null and empty ones have no tokens.
    Repeated rows are counted each.
    """
    spark = with_workers(docs).sparkSession
    pieces = spark.sparkContext.broadcast(read_vocabulary(vocabulary))  # as large as the vocabulary file

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary, pieces.value)
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py() or "")
                sizes.append(len(words))
                tokens.append(sum(map(counter.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
