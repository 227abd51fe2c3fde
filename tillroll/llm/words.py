"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A batch of texts is one Arrow string array. Its bytes are read in slices of whole texts, so memory follows the slice
size or the longest text, whichever is larger. Equal words always have equal hashes; two different words share one with
a chance of about 2**-64, so the callers treat equal hashes as equal words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_GRAM = np.uint64(0xD6E8FEB86659FD93)

# Bytes that part words: white space; or every ASCII character but digits and small letters.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = (np.arange(256) < 0x80) & ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least n bytes."""
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit of the result is usable."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts. first: number of the first text; bounds[i]:bounds[i+1] are the words of text i."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, UTF-8 bytes, bounds of each text in them) for runs of whole texts. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def hashed_words(texts: pa.Array, separators: np.ndarray, lower: bool = True) -> Iterator[Words]:
    """Words (runs of bytes that aren't separators) of all texts, A-Z in lower case unless told otherwise."""
    for first, data, bounds in text_slices(texts):
        if lower:
            data = LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        np.logical_not(separators[data], out=inside[1:-1])
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cut = bounds[(bounds > 0) & (bounds < len(data))]  # neighbouring texts touch in the buffer
        starts[cut] = inside[cut + 1]
        ends[cut] = inside[cut]
        starts, ends = np.flatnonzero(starts[:-1]), np.flatnonzero(ends)
        power, inverse = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        yield Words(first, np.searchsorted(starts, bounds), hashes, starts, ends, data, bounds)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of k words in a row, over all word hashes given."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * _GRAM + words[j : j + n]
    return mix(out)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number, sorted distinct shingle hashes) of each text: runs of k words parted by white space.

    A text of fewer words is one shingle; a text without words has none.
    """
    for part in hashed_words(texts, WHITE_SPACE):
        grams = gram_hashes(part.hashes, k)
        for i in range(len(part.bounds) - 1):
            a, b = part.bounds[i], part.bounds[i + 1]
            if b - a >= k:
                own = np.sort(grams[a : b - k + 1])
                yield part.first + i, own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                yield part.first + i, gram_hashes(part.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)
