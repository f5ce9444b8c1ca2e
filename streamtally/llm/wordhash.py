"""64-bit hashes of words and of runs of words, computed for many texts at once.

Near-duplicate search, repeated-passage removal and similar jobs compare
texts by runs of consecutive words. Hashing each run in a Python loop would
dominate such a job, so this module works on the bytes of a whole Arrow
column with numpy: a word is a run of bytes of a given class, its hash is a
polynomial of its bytes modulo 2**64, finished by a bit mixer, and the hash
of ``k`` consecutive words combines their hashes in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and the controls from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(_BASE), table(_INVERSE)


@lru_cache(maxsize=8)
def _byte_tables(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        in_word[65:91] = in_word[97:123]
        values[65:91] = values[97:123]
    return in_word, values


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``hashes[first[i]:first[i + 1]]`` are the word hashes of text ``i``;
    ``start`` and ``end`` are byte positions in ``data``, where text ``i``
    covers ``offsets[i]`` to ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, hashes) of every run of ``k`` consecutive words of one text."""
        n = len(self.hashes)
        if n < k:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        block, width, out, done = self.hashes, 1, None, 0
        rest = k
        while rest:
            if rest & 1:
                part = block[done : done + n - k + 1]
                out = part.copy() if out is None else out * np.uint64(_BASE + 2 * done) + part
                done += width
            rest >>= 1
            if rest:
                block = mix(block[: len(block) - width] * np.uint64(_INVERSE) + block[width:])
                width *= 2
        inside = np.ones(n, bool)
        for back in range(1, k):
            at = self.first[1:] - back
            inside[at[at >= self.first[:-1]]] = False
        positions = np.flatnonzero(inside[: n - k + 1])
        return positions, mix(out[positions] + np.uint64(k))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(text numbers, hashes) of runs of ``k`` words; a text of fewer words gives its whole sequence as one."""
        positions, hashes = self.runs(k)
        owner = np.searchsorted(self.first, positions, side="right") - 1
        counts = self.counts()
        owners, parts = [owner], [hashes]
        for n in range(1, k):
            short = np.flatnonzero(counts == n)
            if len(short):
                whole = np.full(len(short), n, np.uint64)
                for i in range(n):
                    whole = mix(whole * np.uint64(_BASE) + self.hashes[self.first[short] + i])
                owners.append(short)
                parts.append(whole)
        return np.concatenate(owners), np.concatenate(parts)


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    """The words of a string column; null counts as empty text.

    ``fold_case`` treats A-Z as a-z. Bytes outside ASCII belong to words
    unless listed, so UTF-8 characters stay whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    in_word, values = _byte_tables(separators, fold_case)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts))
    first = np.searchsorted(start, offsets)
    first[-1] = len(start)
    if not len(start):
        return Words(data, offsets, np.zeros(0, np.uint64), first, start, end)
    size = max(1 << 19, 1 << int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    return Words(data, offsets, mix((sums[end] - sums[start]) * inverse[start]), first, start, end)


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least.

    Keeps the working memory of the hashing small whatever the batch size.
    """
    if not batch.num_rows:
        return
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
