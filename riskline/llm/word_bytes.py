"""Words of a text as bytes: runs of digits, letters and everything outside ASCII, with A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

BLOCK_BYTES = 1 << 20

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def word_blocks(text: str | None, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """All words in order, in lists of about a MB of text each; nothing for a null text."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + block_bytes)
        end = end if end >= 0 else len(data)
        yield data[at:end].split()
        at = end
