"""Hashes of word shingles."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest


def shingle_hashes(text: bytes, shingle: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words, repeats included, joined by one space.

    Words are split at ASCII white space.  A text with fewer words is one
    shingle; one without words has none.
    """
    words = text.split()
    if not words:
        return np.empty(0, dtype="<u8")
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    return np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, stops)), "<u8", len(stops))
