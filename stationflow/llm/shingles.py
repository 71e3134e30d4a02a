"""Word shingles of texts as 64-bit hashes, and their MinHash signatures.

Words are the runs of characters between ASCII white space; A-Z count as
lower case. A text's set holds the hashes of its distinct five-word shingles.
A shorter text has its whole word sequence as its only shingle, and a text
without words has the empty set. Word hashes are XXH3, so every executor
computes the same values.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORDS_PER_SHINGLE = 5

_RNG = np.random.default_rng(20240229)
# One odd multiplier per position in a shingle, and one summand per length of a short text.
_POSITION = _RNG.integers(0, 2**63, WORDS_PER_SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LENGTH = _RNG.integers(0, 2**63, WORDS_PER_SHINGLE, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any 32 of them serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct shingle hashes (uint64) of a UTF-8 text."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.dtype(">u8")).astype(np.uint64)
    if len(words) < WORDS_PER_SHINGLE:
        return mix((hashes * _POSITION[: len(words)]).sum(dtype=np.uint64, keepdims=True) + _LENGTH[len(words)])
    n = len(words) - WORDS_PER_SHINGLE + 1
    total = hashes[:n] * _POSITION[0]
    for j in range(1, WORDS_PER_SHINGLE):
        total += hashes[j : j + n] * _POSITION[j]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


class MinHasher:
    """Signatures of ``minima`` minima, each under its own hash a*x + b mod 2**32.

    ``band_keys`` hashes each band of the first ``bands * rows`` minima with the
    band's number into one 64-bit key: two sets meet in a bucket when a whole
    band agrees. All minima serve to estimate how alike two sets are.
    """

    def __init__(self, bands: int, rows: int, minima: int, seed: int = 7, chunk: int = 256):
        rng = np.random.default_rng(seed)
        k = max(minima, bands * rows)
        self.bands, self.rows, self.chunk = bands, rows, chunk
        self.a = (rng.integers(0, 2**31, k, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.b = rng.integers(0, 2**32, k, dtype=np.uint32)[:, None]
        self.weights = rng.integers(0, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.band = rng.integers(0, 2**63, bands, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The minima (uint32) of a non-empty set of shingle hashes."""
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        parts = [(self.a * x[i : i + self.chunk] + self.b).min(axis=1) for i in range(0, len(x), self.chunk)]
        return parts[0] if len(parts) == 1 else np.minimum.reduce(parts)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One int64 bucket key per band."""
        rows = signature[: self.bands * self.rows].reshape(self.bands, self.rows).astype(np.uint64)
        return mix((rows * self.weights).sum(axis=1, dtype=np.uint64) + self.band).view(np.int64)
