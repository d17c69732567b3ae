"""Vectorised hashing of bytes and words with numpy, equal on every machine and in every run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
#: A random 64-bit value for each byte, so that short strings of similar bytes hash apart.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Hashes of substrings of one sequence of 64-bit values, each in constant time.

    Equal subsequences have equal hashes wherever they start. The tables of powers grow
    to the longest sequence seen and are kept for the next one.
    """

    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, values: np.ndarray) -> None:
        n = len(values) + 1
        if len(Rolling._up) < n:
            Rolling._up, Rolling._down = powers(_BASE, n), powers(pow(_BASE, -1, 1 << 64), n)
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(values * Rolling._up[: n - 1], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the subsequences from ``start`` up to ``end``, exclusive; lengths are part of the hash."""
        return mixed((self.sums[end] - self.sums[start]) * Rolling._down[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of every subsequence of ``size`` values, by start."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mixed((self.sums[size:] - self.sums[:n]) * Rolling._down[:n] + np.uint64(size))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in an array of bytes."""
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = ~_SPACE[data]
    edge = np.diff(word)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word that ``word_spans`` found."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sizes = ends - starts
    power = powers(_BASE, int(sizes.max()))
    inside = ~_SPACE[data]
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return mixed(np.add.reduceat(BYTE_VALUES[data[inside]] * power[place], np.cumsum(sizes) - sizes))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` neighbours, the place of its smallest value, the leftmost of equal ones."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    best = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    return (np.minimum(best[:n], best[width - span : width - span + n]) & low).astype(np.int64)


def chunks(texts: list[bytes | None], size: int) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``size`` bytes; a longer text has a range of its own."""
    first = total = 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if total and total + n > size:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(texts):
        yield first, len(texts)
