"""Vectorised hashing of words and word shingles with numpy, a block of texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_POSITION = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)

_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES * 2, 1 << int(n).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > BLOCK_BYTES * 2:  # for one very long text only
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each byte run ``data[start:end]``; equal runs get equal hashes."""
    power, inverse = _power_tables(len(data))
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join texts to blocks of about a MB: the bytes (a space after each text) and where each text starts, plus the end."""
    parts: list[bytes] = []
    size = 0
    for text in texts:
        part = (text or "").encode("utf-8", "surrogatepass")
        if parts and size + len(part) > BLOCK_BYTES:
            yield _joined(parts)
            parts, size = [], 0
        parts.append(part)
        size += len(part) + 1
    if parts:
        yield _joined(parts)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    return data, np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text its distinct five-word shingles as sorted 64-bit hashes.

    Words are separated by ASCII white space and A-Z are folded. A text of
    fewer than five words has one shingle, the whole sequence; one without
    words has none.
    """
    for data, offsets in blocks(texts):
        word = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes = run_hashes(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        count = max(0, len(hashes) - SHINGLE_WORDS + 1)
        sums = np.zeros(count, dtype=np.uint64)
        for k in range(SHINGLE_WORDS if count else 0):
            sums += hashes[k:k + count] * _POSITION[k]
        sums = mix(sums)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(sums[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                whole = (hashes[a:b] * _POSITION[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([whole], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
