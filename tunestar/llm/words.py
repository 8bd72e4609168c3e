"""Vectorised word splitting and hashing of Arrow text columns.

The operators that count or compare words work on 64-bit word hashes.  A
slice of texts is treated as one byte array: a running sum of byte codes
times powers of an odd number gives the hash of any stretch of bytes as the
difference of two sums, so no Python string is made per word.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``; letters A-Z
count as a-z.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_TEXTS = 1 << 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """The words of a slice of texts, in order; ``data`` holds the slice's bytes."""

    first: int  # position of the slice's first text in the column
    texts: int  # number of texts in the slice
    text: np.ndarray  # of each word: its text, from 0 in the slice
    hash: np.ndarray
    start: np.ndarray  # byte positions in data
    end: np.ndarray
    data: np.ndarray
    sums: np.ndarray  # running sums, for hashes of other stretches

    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.bincount(self.text, minlength=self.texts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    codes[65:91] = codes[97:123]  # A-Z hash as a-z
    return codes


_CODES = _byte_codes()
_IN_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash's step, or of its inverse; kept for later slices."""
    if len(_powers[kind]) < n:
        factors = np.full(max(n, SLICE_BYTES), _STEP if kind == "up" else _STEP_INVERSE, dtype=np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte stretches [start, end) of the slice that ``sums`` belongs to."""
    return mix((sums[end] - sums[start]) * _power("down", len(sums))[start] + (end - start).astype(np.uint64))


def split_words(column: pa.Array) -> Iterator[Words]:
    """The words of a text column, in slices of whole texts of about two megabytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return
    whole = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, first + SLICE_TEXTS)
        data = whole[offsets[first] : offsets[last]]
        borders = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = _IN_WORD[data]
        start_at, end_at = inside.copy(), ~inside
        start_at[1:] &= end_at[:-1]
        end_at[1:] &= inside[:-1]
        end_at[0] = False
        inner = borders[(borders > 0) & (borders < len(data))]
        inner = inner[inside[inner] & inside[inner - 1]]  # a text ends the word before it
        start_at[inner] = end_at[inner] = True
        start, end = np.flatnonzero(start_at), np.flatnonzero(end_at)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _power("up", len(data)), out=sums[1:])
        text = np.repeat(np.arange(last - first), np.diff(np.searchsorted(start, borders)))
        yield Words(first, last - first, text, stretch_hash(sums, start, end), start, end, data, sums)
        first = last


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a shorter text's words form one run."""
    count = words.counts()
    at = np.cumsum(count) - count
    place = np.arange(len(words.text)) - at[words.text]
    size_at = np.minimum(count, size)[words.text]
    begins = np.flatnonzero(place + size_at <= count[words.text])
    h = np.full(len(begins), 1, dtype=np.uint64)
    for k in range(size):
        inside = size_at[begins] > k
        nxt = words.hash[np.minimum(begins + k, len(words.hash) - 1)] if len(begins) else h
        h = np.where(inside, mix(h * _STEP + nxt), h)
    return words.text[begins], h


def sorted_sets(text: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, hash) pairs, by text and then hash; hashes keep 48 bits.

    Both parts share one 64-bit number, which sorts far faster than pairs do.
    """
    both = np.sort((text.astype(np.uint64) << np.uint64(48)) | (h >> np.uint64(16)))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1)
