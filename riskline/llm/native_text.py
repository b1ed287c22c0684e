"""Words and word shingles as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def words(text: str) -> Column:
    """The lower-cased runs of digits, letters and non-ASCII characters; an empty array for a null text."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def shingles(word_hashes: str) -> Column:
    """Distinct hashes of five consecutive words, from the array of word hashes.

    Fewer than five words make up one shingle; no words, none.
    """
    window = ", ".join(f"{word_hashes}[i + {k}]" for k in range(SHINGLE_WORDS))
    return F.expr(f"""array_distinct(CASE
        WHEN size({word_hashes}) >= {SHINGLE_WORDS} THEN
            transform(sequence(0, size({word_hashes}) - {SHINGLE_WORDS}), i -> xxhash64({window}))
        WHEN size({word_hashes}) > 0 THEN array(xxhash64({word_hashes}))
        ELSE array() END)""")


def run_hashes(word_hashes: str, length: int) -> Column:
    """Hashes of all runs of ``length`` consecutive words, from the array of word hashes."""
    window = ", ".join(f"{word_hashes}[i + {k}]" for k in range(length))
    return F.expr(f"""CASE WHEN size({word_hashes}) >= {length} THEN
        transform(sequence(0, size({word_hashes}) - {length}), i -> xxhash64({window})) ELSE array() END""")
