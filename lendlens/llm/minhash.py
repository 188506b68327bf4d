"""Word shingles of a text and their one-permutation MinHash signature."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words of a shingle.
SHINGLE = 5
#: A signature has BANDS groups of ROWS bins. Texts that share three quarters of
#: their shingles agree on some band but for about 5 in a million.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_random = np.random.default_rng(5)
_WORD_FACTORS = _random.integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROW_FACTORS = _random.integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The bins that each empty bin tries in turn for a value.
_PROBES = _random.integers(0, BINS, (16 * BINS, BINS))
_BAND_NUMBERS = np.arange(BANDS, dtype=np.uint64)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 7)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are split at ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle has is one shingle; one without words has none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    found = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        found += hashes[i : i + len(found)] * _WORD_FACTORS[i]
    return np.unique(_mixed(found))


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band for a non-empty shingle set; no two bands share keys.

    The hash range is cut into bins, and each bin takes its least hash. An
    empty bin copies the first filled one among bins drawn for it, so that two
    sets agree on any bin as often as they share shingles.
    """
    first = np.searchsorted(found, _EDGES)
    filled = np.diff(first, append=len(found)) > 0
    bins = found[np.minimum(first, len(found) - 1)]
    empty = np.flatnonzero(~filled)
    if filled.sum() == 1:
        bins[:] = found[0]
    elif len(empty):
        depth = 8
        while len(empty):
            tried = filled[_PROBES[:depth, empty]]
            hit = tried.any(axis=0) | (depth >= len(_PROBES))
            bins[empty[hit]] = bins[_PROBES[tried[:, hit].argmax(axis=0), empty[hit]]]
            empty, depth = empty[~hit], depth * 4
    return _mixed((bins.reshape(BANDS, ROWS) * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_NUMBERS)
