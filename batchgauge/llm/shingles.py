"""Hashing of word shingles (overlapping word n-grams)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each space-joined shingle, in order and including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than `shingle_words` words
    produces a single shingle, and text with no words produces none.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
