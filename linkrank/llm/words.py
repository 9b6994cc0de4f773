"""Words and word shingles of many texts at once, as numpy arrays.

Hashing words one by one in Python would dominate every operator that compares
texts by their words.  Here one pass over the bytes of a whole batch finds the
word borders and a 64-bit hash of every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 2_000_000

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        up, down = np.full(n, _FACTOR, np.uint64), np.full(n, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets of the texts in them); a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + group_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """Borders and hashes of the words of a group of texts, ASCII letters taken as lower case.

    ``bounds[t]`` to ``bounds[t + 1]`` are the words of text ``t``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE):
        inside = ~separators[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = offsets[(offsets > 0) & (offsets < len(data))]
        first[borders] = inside[borders]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[borders - 1] = inside[borders - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        up, down = _powers_up_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words, also of runs that cross a text's border."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_FACTOR) + hashes[k : k + n]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index, sorted distinct shingle hashes) of every text.

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; a text without words has none.
    """
    for first, data, offsets in text_groups(texts):
        words = Words(data, offsets)
        runs = windows(words.hashes, size)
        bounds = words.bounds.tolist()
        for t, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b - a >= size:
                found = np.unique(runs[a : b - size + 1])
            else:
                found = windows(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)
            yield first + t, found
