"""Hashed word shingles of whole texts, shared by the near-duplicate steps."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MAX_KNOWN_WORDS = 500_000


class WordHashes(dict):
    """Remembers 64-bit word hashes; starts afresh when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_KNOWN_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case.

    ``bytes.split`` and ``bytes.lower`` treat ASCII only, so other letters and
    Unicode spaces stay as they are.
    """
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, hashes: WordHashes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    tokens = np.array([hashes[w] for w in words(text)], dtype=np.uint64)
    if not len(tokens):
        return tokens
    n = max(1, len(tokens) - size + 1)
    total = np.full(n, min(len(tokens), size), dtype=np.uint64)
    for offset in range(min(size, len(tokens))):
        total = mix(total + tokens[offset:offset + n])
    return np.unique(total)
