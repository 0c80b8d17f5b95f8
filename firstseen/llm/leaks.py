"""Find passages of benchmark items in texts by SimHash fingerprints of item-sized windows.

A window has as many shingles as the item it is compared with; a shorter text is one window. Items
are found by fingerprint in a multi-index: fingerprints within the radius differ little in at least
one of their bytes, so looking up every byte with one bit flipped misses none. The weighted overlap
of the shingles then decides exactly. A window without any shingle of an item cannot overlap with
one, so only windows around such shingles get a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W

BITS = 64
RADIUS = 15  # 8 bytes: at 15 bits or fewer, one byte differs in one bit at most
ITEMS = 20_000
_FLIPS = np.array([0, *(1 << k for k in range(8))], np.uint8)


def _bits(shingle: np.ndarray) -> np.ndarray:
    """The bits of each shingle's hash as +1 and -1."""
    return np.unpackbits(shingle.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int8) * 2 - 1


class Items:
    """A block of benchmark items, ready for lookups."""

    def __init__(self, ids: list[int], texts: list[str], size: int):
        found = W.split(pa.array(texts, pa.string()))
        shingle, begins = W.shingles(W.hashes(found.data, found.start, found.end), found.first, size)
        self.ids, self.begins, self.shingles = np.array(ids, np.int64), begins, shingle
        self.lengths = np.diff(begins)
        full = np.flatnonzero(self.lengths)
        self.known, home = np.unique(shingle, return_inverse=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.known >> np.uint64(42)).astype(np.int64)] = True
        # The window lengths to try around each known shingle.
        of = np.repeat(np.arange(len(ids)), self.lengths)
        pairs = np.unique(np.stack([home, self.lengths[of]]), axis=1) if len(of) else np.zeros((2, 0), int)
        self.sizes, self.size_at = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.known) + 1))
        sums = np.zeros((len(ids), BITS), np.int64)
        np.add.at(sums, of, _bits(shingle))
        self.prints = np.packbits(sums > 0, axis=1)
        keys, item = [], []
        for byte in range(8):
            for flip in _FLIPS:
                keys.append((self.prints[full, byte] ^ flip).astype(np.int64) + 256 * byte)
                item.append(full)
        keys, item = (np.concatenate(x) for x in (keys, item))
        order = np.argsort(keys, kind="stable")
        self.index, self.index_at = item[order], np.searchsorted(keys[order], np.arange(256 * 8 + 1))

    def hits(self, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of shingles that some item has, and their numbers in ``known``."""
        at = np.flatnonzero(self.seen[(shingle >> np.uint64(42)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.known, shingle[at]), len(self.known) - 1)
        same = self.known[number] == shingle[at]
        return at[same], number[same]


def _windows(items: Items, shingle: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every item-sized window of one text that holds an item's shingle.

    A text shorter than the item is one window.
    """
    at, number = items.hits(shingle)
    sizes = items.size_at[number + 1] - items.size_at[number]
    length = items.sizes[W.spread(items.size_at[number], sizes)]
    at = np.repeat(at, sizes)
    text = np.searchsorted(begins, at, "right") - 1
    length = np.minimum(length, begins[text + 1] - begins[text])
    low, high = np.maximum(at - length + 1, begins[text]), np.minimum(at, begins[text + 1] - length)
    # Neighbouring hits ask for much the same windows: join their ranges before listing them.
    order = np.lexsort((low, length))
    low, high, length = low[order], high[order], length[order]
    if not len(low):
        return low, length
    key = length.astype(np.int64) << np.int64(40)
    reach = np.maximum.accumulate(high + key)
    first = np.r_[True, low[1:] + key[1:] > reach[:-1] + 1]
    start = np.flatnonzero(first)
    end = np.r_[reach[start[1:] - 1], reach[-1]] - key[start]
    counts = end - low[start] + 1
    return W.spread(low[start], counts), np.repeat(length[start], counts)


def _near_items(items: Items, shingle: np.ndarray, start: np.ndarray, length: np.ndarray, longest: np.ndarray):
    """Windows and items whose fingerprints lie within the radius.

    An item is as long as the window, or longer but at most ``longest``.
    """
    places, back = np.unique(W.spread(start, length), return_inverse=True)
    sums = np.zeros((len(places) + 1, BITS), np.int32)
    np.cumsum(_bits(shingle[places]), axis=0, out=sums[1:], dtype=np.int32)
    ends = np.cumsum(length)
    prints = np.packbits(sums[back[ends - 1] + 1] - sums[back[ends - length]] > 0, axis=1)
    keys = prints.astype(np.int64) + 256 * np.arange(8)
    counts = items.index_at[keys + 1] - items.index_at[keys]
    item = items.index[W.spread(items.index_at[keys].ravel(), counts.ravel())]
    window = np.repeat(np.arange(len(start)), counts.sum(axis=1))
    fits = (items.lengths[item] >= length[window]) & (items.lengths[item] <= longest[window])
    pair = np.unique(window[fits] * len(items.ids) + item[fits])
    window, item = pair // len(items.ids), pair % len(items.ids)
    near = np.bitwise_count(prints[window] ^ items.prints[item]).sum(axis=1) <= RADIUS
    return window[near], item[near]


def _overlap(one: np.ndarray, two: np.ndarray) -> float:
    """Shared occurrences of shingles over all occurrences."""
    a, n = np.unique(one, return_counts=True)
    b, m = np.unique(two, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return shared / (len(one) + len(two) - shared)


def _find(batches: Iterator[pa.RecordBatch], items: Items, similarity: float, size: int) -> Iterator[pa.RecordBatch]:
    for rows in W.slices(batches):
        found = W.split(rows.column("text"))
        shingle, begins = W.shingles(W.hashes(found.data, found.start, found.end), found.first, size)
        start, length = _windows(items, shingle, begins)
        # A whole text can also match items that are longer, as far as the similarity allows.
        whole = length == np.diff(begins)[np.searchsorted(begins, start, "right") - 1]
        longest = np.where(whole, length / similarity + 1e-6, length) if similarity > 0 else np.where(whole, np.inf, length)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for part in np.array_split(np.arange(len(start)), len(start) // 20_000 + 1):
            if not len(part):
                continue
            window, item = _near_items(items, shingle, start[part], length[part], longest[part])
            for w, k in zip(part[window].tolist(), item.tolist()):
                at = int(start[w])
                share = _overlap(shingle[at:at + length[w]], items.shingles[items.begins[k]:items.begins[k + 1]])
                text = int(np.searchsorted(begins, at, "right")) - 1
                if share >= similarity and (share, -at) > best.get((text, k), (0.0, 0)):
                    best[text, k] = (share, -at)
        ids = rows.column("doc_id").to_pylist()
        out = [(ids[t], int(items.ids[k]), int(-at - begins[t]), int(min(found.counts[t], -at - begins[t] + items.lengths[k] + size - 1)), share)
               for (t, k), (share, at) in sorted(best.items())]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("doc_id", "item_id", "start", "end", "similarity"), r)) for r in out],
            pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("similarity", pa.float64())]))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, size: int = W.SHINGLE) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat an item of ``items`` (item_id, text).

    One row for each document and item with a window of the item's size (or the whole document, if
    it is shorter) whose ``size``-word
    shingles overlap by ``similarity`` or more: doc_id, item_id, start and end (words of the
    best window, end exclusive, the first of equals) and similarity.

    Items are taken in blocks of ``ITEMS``, so what a task holds is bounded however many there
    are. Items and texts that are null or have no words match nothing; items without an id are
    left out; repeated documents each give their rows; a null doc_id is kept. Other columns are
    not read. Without items or documents the result is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, start long, end long, similarity double"
    result, block = None, []

    def search(rows: list) -> DataFrame:
        own = Items([r[0] for r in rows], [r[1] for r in rows], size)
        return docs.mapInArrow(partial(_find, items=own, similarity=similarity, size=size), schema)

    usable = items.where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    for row in usable.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        block.append(row)
        if len(block) == ITEMS:
            result, block = search(block) if result is None else result.unionByName(search(block)), []
    if block:
        result = search(block) if result is None else result.unionByName(search(block))
    return result if result is not None else docs.sparkSession.createDataFrame([], schema)
