"""Word shingles of texts as hashes, and their min-hash sketches."""

from __future__ import annotations

import hashlib

import numpy as np

from encore.llm.hashing import mixed, word_hashes

#: Upper-case ASCII letters become lower case; ASCII marks and control characters become spaces.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_PLACE = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.

    Words are runs of letters and digits, whatever their case. A shorter text
    is one shingle; a text without words is one shingle of its characters.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = word_hashes(data.translate(FOLD))
    if not len(words):
        return np.frombuffer(hashlib.blake2b(data, digest_size=8).digest(), dtype=np.uint64)
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total += words[i : i + n] * _PLACE[i]
    return np.unique(mixed(total))


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` minima of the set under as many hash functions (32 bits each)."""
    factors = (mixed(np.arange(1000, 1000 + size, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(size, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(short), 2048):
        out = np.minimum(out, (factors[:, None] * short[at : at + 2048]).min(axis=1))
    return out
