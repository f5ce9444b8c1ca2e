"""One-permutation MinHash signatures with optimal densification.

Each element hash of a set falls into one of ``bins`` bins; the smallest hash
of a bin is that bin's signature value, so one hash per element serves the
whole signature. An empty bin borrows the value of another bin, found by a
probe order that depends only on the bin's own number: two similar sets then
borrow from the same bins, and the share of equal signature values estimates
their Jaccard similarity however small the sets are.
"""

from __future__ import annotations

import numpy as np

from streamtally.llm.wordhash import mix

_EMPTY = np.uint64(2**64 - 1)


def signatures(hashes: np.ndarray, owner: np.ndarray, sets: int, bins: int) -> np.ndarray:
    """A (sets, bins) matrix; ``owner[i]`` is the set that ``hashes[i]`` belongs to.

    Rows of empty sets hold the largest 64-bit value throughout.
    """
    out = np.full(sets * bins, _EMPTY, np.uint64)
    spread = mix(hashes)
    where = owner * bins + ((spread >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(out, where, spread)
    out = out.reshape(sets, bins)
    filled = out != _EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        probe = (mix(column.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        found = filled[row, probe]
        out[row[found], column[found]] = out[row[found], probe[found]]
        row, column = row[~found], column[~found]
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature values; equal keys make two sets candidates."""
    sets, bins = signature.shape
    bands = signature.reshape(sets, bins // rows, rows)
    key = np.broadcast_to(np.arange(1, bins // rows + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return key
