"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.storage import with_workers

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
END_TOKEN = 0
# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # strings that the vocabulary's tokenizer reads as one token
LONG_SPACE = re.compile(r"\s{10000,}")  # the splitting pattern goes back over white space and runs out of stack on far longer runs
OUTPUT_TOKENS = 1 << 20
PIECES = ("doc_id long, piece int, start long, ids array<int>, sequence_id long, offset long")


class OpenSequences:
    """Best-fit packing with a bounded number of open sequences.

    ``free`` has bit f set while some open sequence has f tokens free, so the
    tightest fit for n tokens is the lowest set bit from n on. When too many
    are open, the fullest closes.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free, self.count, self.begun = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.free ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for ``length`` tokens."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.begun
            self.begun += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - space


class Encoder:
    """The vocabulary's tokenizer, for texts of any kind and length."""

    def __init__(self, ranks: bytes, special: dict[str, int] = SPECIAL_TOKENS):
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.words = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.whole = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.special = special
        self.mark = re.compile(f"({'|'.join(map(re.escape, special))})")

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.mark.split(text):
            ids += [self.special[part]] if part in self.special else self._ordinary(part)
        return ids

    def _ordinary(self, text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # The last space before a word is split off, and may belong to the word.
            end = space.end() - (space.end() < len(text))
            ids += self.words.encode_ordinary(text[at:space.start()]) + self.whole.encode_ordinary(text[space.start():end])
            at = end
        return ids + self.words.encode_ordinary(text[at:])


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    """The tokenizer of this worker process."""
    return Encoder(ranks)


def cut(length: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and end of a document's pieces: only the first is shorter than ``size``."""
    start, end = 0, length % size or size
    while start < length:
        yield start, end
        start, end = end, end + size


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                     open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Tokenise documents and pack their pieces into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE rank file (a token in base64 and
    its id on each line), read where the job is submitted. Each document ends with token 0; only longer ones are cut.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of its
    document before it), ``ids``, ``sequence_id`` and ``offset`` (its place there,
    without gaps).

    Every task packs the documents it reads into sequences of its own, in one
    pass and with bounded memory; about one sequence per task stays part empty.
    A null or empty text is the end token alone. Repeated rows are packed each.
    """
    with open(tokenizer, "rb") as file:
        ranks = with_workers(docs).sparkSession.sparkContext.broadcast(file.read())  # as large as the file

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        places = OpenSequences(size, open_sequences)
        task = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.array([*encoder.encode(text.as_py() or ""), END_TOKEN], dtype=np.int32)
                for piece, (a, b) in enumerate(cut(len(ids), size)):
                    sequence, offset = places.place(b - a)
                    rows.append((doc_id.as_py(), piece, a, ids[a:b], task + sequence, offset))
                held += len(ids)
                if held > OUTPUT_TOKENS:
                    yield _rows(rows)
                    rows, held = [], 0
        if rows:
            yield _rows(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, piece, start, ids, sequence, offset = zip(*rows)
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
         pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
        ["doc_id", "piece", "start", "ids", "sequence_id", "offset"])


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their length and CRC-32 (little-endian 32-bit ids)."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            ids = [np.asarray(x.values, dtype="<u4") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("piece"), batch.column("start"), pa.array(map(len, ids), pa.int64()),
                 pa.array([crc32(x.tobytes()) for x in ids], pa.int64()), batch.column("sequence_id"), batch.column("offset")],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pieces.mapInArrow(
        digest, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
