"""Token ids of whole texts from the ids of their distinct units.

Byte-level tokenizers split text into pieces before they merge bytes, and some borders show in
the bytes: white space after a non-space starts a piece, and so does a mark after a letter. Texts
are cut there into units, every distinct unit is encoded once per worker, and the ids of a text
are put together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from firstseen.llm import words as W

# Bytes that may end a white-space character, after which a space may belong to the same run.
_MAYBE_SPACE = W.byte_set((0x09, 0x0D), (0x1C, 0x20), (0x80, 0x8A), (0x9F, 0xA0), (0xA8, 0xA9), (0xAF, 0xAF))
_BREAK = W.byte_set((0x0A, 0x0A), (0x20, 0x20))
_LETTER = W.byte_set((0x41, 0x5A), (0x61, 0x7A))
_MARK = W.byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
KEPT = 1_500_000
JOINED = 64  # units encoded as one text, at most


def cut(column: pa.Array) -> W.Words:
    """The units of every text; together they hold every byte."""
    raw, offsets = W.utf8(column)
    # Characters that begin with C3 are letters but for two signs, and none is white space.
    latin = np.zeros(len(raw), bool)
    latin[1:] = (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    begins = _BREAK[raw]
    begins[1:] &= ~_MAYBE_SPACE[raw[:-1]] | latin[:-1]
    letter = _LETTER[raw]
    # A lone line break is a piece of its own, and marks never join the letters before them.
    begins[2:] |= letter[2:] & (raw[1:-1] == 0x0A) & begins[1:-1]
    begins[1:] |= (letter | latin)[:-1] & _MARK[raw[1:]]
    begins[offsets[:-1][offsets[:-1] < len(raw)]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(raw)) if len(start) else start
    return W.Words(raw, offsets, start, end, np.searchsorted(start, offsets))


class UnitTable:
    """Ids of the units seen so far.

    ``encode`` turns a list of texts into a list of ids for each; ``widths`` are the bytes of every id;
    ``cut`` finds the units of a column of texts.
    """

    def __init__(self, encode: Callable[[list[str]], list], widths: np.ndarray, cut: Callable[[pa.Array], W.Words] = cut):
        self.encode, self.widths, self.cut = encode, widths, cut
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some units in a row, and how many each unit has.

        A unit that begins with a space can follow one that does not end with white space, so such
        units are encoded as one text, which costs less than a text for each.
        """
        size = end - start
        ends = np.cumsum(size)
        raw = data[W.spread(start, size)].tobytes()
        alone = np.ones(len(start), bool)
        alone[1:] = (data[start[1:]] != 0x20) | _MAYBE_SPACE[data[end[:-1] - 1]]
        alone[::JOINED] = True
        cuts = [*(ends - size)[alone].tolist(), len(raw)]
        ids = np.concatenate([np.asarray(x, np.int32) for x in self.encode([raw[i:j].decode() for i, j in zip(cuts, cuts[1:])])])
        reached = np.cumsum(self.widths[ids])
        if reached[-1] != len(raw):
            raise ValueError("the tokenizer does not keep every byte of a text")
        return ids, np.diff(np.searchsorted(reached, ends, "right"), prepend=0)

    def find(self, units: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """For every unit, where its ids begin in ``ids`` and how many they are."""
        key = W.hashes(units.data, units.start, units.end)
        distinct, first, back = np.unique(key, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            begins, ends = units.start[first[new]], units.end[first[new]]
            # Units that can follow each other come first.
            order = np.argsort((units.data[begins] != 0x20) | _MAYBE_SPACE[units.data[ends - 1]], kind="stable")
            found, counts = self._encode(units.data, begins[order], ends[order])
            sizes, begin = np.empty(len(new), np.int64), np.empty(len(new), np.int64)
            sizes[order], begin[order] = counts, len(self.ids) + np.cumsum(counts) - counts
            self.ids = np.concatenate([self.ids, found])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.at = np.insert(self.at, at[new], begin)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            at = np.searchsorted(self.keys, distinct)
        return self.at[at][back], self.sizes[at][back]

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin."""
        units = self.cut(column)
        at, sizes = self.find(units)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[W.spread(at, sizes)], ends[units.first]
