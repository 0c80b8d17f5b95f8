"""Words and shingles of a batch of texts as numpy arrays, found in the UTF-8 bytes.

Texts arrive as Arrow string columns. Their bytes are scanned as one array, so a task needs
no Python loop over words. ``slices`` keeps the arrays small whatever the batch size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Digits, lower-case letters and every byte of a non-ASCII character.
LETTERS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
# Everything but ASCII white space.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))

SHINGLE = 5
_BLOCK = 1 << 21
_LONG = 32  # bytes up to which a slice's hash is a polynomial
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(64)], np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts. Text ``t`` owns the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray    # bytes, A-Z lower-cased
    offsets: np.ndarray  # byte offset of each text, and the end
    start: np.ndarray   # byte offset of each word
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about ``size`` text bytes, one text at least."""
    for batch in batches:
        _, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def split(column: pa.Array, inside: np.ndarray = LETTERS) -> Words:
    """Words are the longest runs of bytes of ``inside`` after lower-casing A-Z."""
    raw, offsets = utf8(column)
    data = LOWER[raw]
    here = np.zeros(len(data) + 2, bool)
    here[1:-1] = inside[data]
    begins, ends = here[1:-1] & ~here[:-2], here[1:-1] & ~here[2:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = here[1:-1][edge]
    ends[edge - 1] = here[1:-1][edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the seed's base, and of its inverse."""
    if seed not in _POWERS or len(_POWERS[seed][0]) < n:
        base = (_BASE + 2 * seed) % (1 << 64)
        steps = np.empty((2, max(n, _BLOCK + 64)), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, base, pow(base, -1, 1 << 64)
        _POWERS[seed] = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
    return _POWERS[seed]


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each slice of the bytes.

    Short slices are hashed by running sums of a polynomial. Long ones can be built to agree in it
    whatever its base, so they get a cryptographic hash.
    """
    out, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + _BLOCK, "right")))
        n = int(end[to - 1] - base)
        up, down = _powers(n + 1, seed)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data[base:base + n].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        first = start[at:to] - base
        out[at:to] = (sums[end[at:to] - base] - sums[first]) * down[first]
        at = to
    out = mix(out)
    for k in np.flatnonzero(end - start > _LONG).tolist():
        out[k] = int.from_bytes(hashlib.blake2b(data[start[k]:end[k]], digest_size=8).digest(), "little")
    return out


def hash_word(word: str) -> int:
    """The hash that ``hashes`` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hashes(data, np.array([0]), np.array([len(data)]))[0])


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[0], first[0] + 1, ...`` for ``counts[0]`` values, then the same for the next."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - counts), counts)


def shingles(word: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and where each text's hashes begin.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(first)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(own)])
    n = max(0, len(word) - size + 1)
    runs = np.zeros(len(word), np.uint64)
    for k in range(size):
        runs[:n] += word[k:k + n] * _STEPS[k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for k in range(size - 1):
        at = first[:-1][short]
        if not k:
            runs[at] = 0
        more = counts[short] > k
        runs[at[more]] += word[at[more] + k] * _STEPS[k]
    return mix(runs[spread(first[:-1], own)]), begins
