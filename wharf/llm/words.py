"""Words of a text column as byte ranges and hashes, computed on whole Arrow buffers.

A few megabytes of text are handled at a time, so memory does not depend on how many rows
a batch has. One text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

#: Bytes that separate words: the space and the control characters tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Bytes that separate words made of ASCII letters, digits and all non-ASCII characters.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)])
_RANDOM = np.random.default_rng(20240601).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and those of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, base, np.uint64)
        powers[:1] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def chunks(text: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a string column of about `most` bytes, with their first row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(text):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
        yield start, text.slice(start, end - start)
        start = end


class Words:
    """The words of a slice of texts.

    data: the texts' bytes. starts, ends: byte range of each word. first: index of each
    text's first word, and the number of words at the end. row: text of each word.
    """

    def __init__(self, text: pa.Array, apart: np.ndarray = SPACES):
        text = pc.fill_null(text, "").cast(pa.large_string())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        body = text.buffers()[2]
        self.data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(apart[self.data], out=inside[1:-1])
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.row = np.repeat(np.arange(len(text)), np.diff(self.first))
        self.offsets = offsets

    def hashes(self, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; fold: A-Z count as a-z."""
        return self.prefix_hashes([None], fold)[0]

    def prefix_hashes(self, lengths: list[int | None], fold: bool = False) -> list[np.ndarray]:
        """For each length a hash of every word's first bytes, of all its bytes for None."""
        n = len(self.data)
        size = CHUNK_BYTES << max(0, (n // CHUNK_BYTES).bit_length())
        powers, inverse = _powers(size)
        table = _RANDOM[_LOWER] if fold else _RANDOM
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(table[self.data] * powers[:n], out=total[1:])
        before, shift = total[self.starts], inverse[self.starts]
        ends = [self.ends if k is None else np.minimum(self.ends, self.starts + k) for k in lengths]
        return [mix((total[end] - before) * shift) for end in ends]

    def runs(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """A hash of the n words from each word on; only those within one text mean something."""
        if len(hashes) < n:
            return np.zeros(0, np.uint64)
        total = np.zeros(len(hashes) - n + 1, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + hashes[k : len(hashes) - n + 1 + k]
        return mix(total)

    def whole(self, n: int) -> np.ndarray:
        """Whether the n words from each word on belong to one text."""
        return self.row[: max(0, len(self.row) - n + 1)] == self.row[n - 1 :]
