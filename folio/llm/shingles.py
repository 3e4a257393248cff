"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 18
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# Odd multipliers of the rolling hash (and its inverse modulo 2^64), and of the
# final mixing steps.
BASE = 0x9E3779B97F4A7C15
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes lower A to Z only
        if chunk and size + len(data) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield chunk


def shingle_sets(texts: list[str | None], words: int = 5) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's shingles of ``words`` words, sorted.

    A text with fewer words is one shingle; one without words has none.
    """
    byte_values = mix(np.arange(1, 257, dtype=np.uint64))
    multipliers = mix(np.arange(1001, 1001 + words, dtype=np.uint64)) | np.uint64(1)
    for chunk in _chunks(texts):
        data = np.frombuffer(b" ".join(chunk) + b" ", np.uint8)
        inside = ~SPACES[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values[data] * _powers(BASE, len(data)), out=total[1:])
        back = _powers(pow(BASE, -1, 1 << 64), len(data))
        word = mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))
        count = max(len(word) - words + 1, 0)
        rolled = np.zeros(count, np.uint64)
        for k in range(words):
            rolled += word[k : k + count] * multipliers[k]
        rolled = mix(rolled)
        borders = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in chunk)]))
        for first, last in zip(borders[:-1], borders[1:]):
            if last - first >= words:
                yield np.unique(rolled[first : last - words + 1])
            elif last > first:
                few = (word[first:last] * multipliers[: last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
                yield mix(np.array([few], np.uint64))
            else:
                yield np.empty(0, np.uint64)
