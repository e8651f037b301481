"""Hashed words and word shingles of Arrow text columns, in numpy.

Words are maximal runs of bytes other than the ASCII white space 0x20 and
0x09-0x0D.  Every word becomes a 64-bit hash, every run of ``width`` words a
64-bit hash of its words' hashes.  Texts are taken whole; work memory is bounded
by slicing long inputs at white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the rolling hash's base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            def table(base: int) -> np.ndarray:
                steps = np.full(n + 1, base, dtype=np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)
            self.up, self.down = table(_BASE), table(_BASE_INVERSE)
        return self.up, self.down


_POWERS = _Powers()


def _hash_slice(data: np.ndarray, breaks: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word of ``data``; a word also ends at every position in ``breaks``."""
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    at_break = breaks[breaks < len(data)]
    opens[at_break] = inside[at_break]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    up, down = _POWERS.upto(len(data))
    terms = codes[data] * up[:len(data)]
    terms[~inside] = 0
    sums = np.add.reduceat(terms, starts)
    return starts, _mix(sums * down[starts])


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the hashes of all words, and where each text's words begin and end.

    Text ``i`` has the hashes ``hashes[bounds[i]:bounds[i + 1]]``; null texts have
    none.  ``lower`` treats A-Z as a-z and changes no other letter.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.empty(0, dtype=np.uint8)
    codes = _LOWER_CODES if lower else _BYTE_CODES
    starts, hashes = [], []
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(end, at + SLICE_BYTES)
        if to < end:  # never cut a word: go back to white space, or on to the next one
            blanks = np.flatnonzero(_SPACE[data[at:to]])
            while not len(blanks) and to < end:
                to = min(end, to + SLICE_BYTES)
                blanks = np.flatnonzero(_SPACE[data[at:to]])
            to = end if to == end else at + int(blanks[-1]) + 1
        first, last = np.searchsorted(offsets, [at, to])
        s, h = _hash_slice(data[at:to], offsets[first:last] - at, codes)
        starts.append(s + at)
        hashes.append(h)
        at = to
    all_starts = np.concatenate(starts) if starts else np.empty(0, dtype=np.int64)
    all_hashes = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
    return all_hashes, np.searchsorted(all_starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5, lower: bool = True) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes, in the order of ``texts``.

    A text with fewer than ``width`` words has its whole word sequence as its one
    shingle; a text without words, or null, has none.
    """
    hashes, bounds = word_hashes(texts, lower)
    factors = [pow(_BASE, 2 * k + 3, 1 << 64) for k in range(width)]
    if len(hashes) >= width:
        m = len(hashes) - width + 1
        rolled = np.zeros(m, dtype=np.uint64)
        for k, f in enumerate(factors):
            rolled += hashes[k:k + m] * np.uint64(f)
        rolled = _mix(rolled)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        n = b - a
        if n >= width:
            yield np.unique(rolled[a:b - width + 1])
        elif n:
            with np.errstate(over="ignore"):
                whole = np.sum(hashes[a:b] * np.array(factors[:n], dtype=np.uint64), dtype=np.uint64)
            yield _mix(np.array([whole + np.uint64(n)], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)
