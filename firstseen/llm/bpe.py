"""Byte-level BPE in numpy: encode texts by a file of token ranks, and decode them again.

Pieces of text are padded into matrices by length. In each round every row merges its leftmost
pair of smallest rank; pair ranks come from a hash table, and rows without a pair left are moved
out. A few very long pieces are merged one by one from a heap.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W
from firstseen.llm.units import UnitTable

# The tokenizer's split pattern; white space is Unicode's.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LONG = 64
_NONE = np.int32(2 ** 31 - 1)


class Ranks:
    """The tokens of a rank file, with the pairs that merge into each."""

    def __init__(self, file: bytes):
        pairs = (line.split() for line in file.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.bytes = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        merges = [(self.rank[t[:k]], self.rank[t[k:]], r) for t, r in self.rank.items()
                  for k in range(1, len(t)) if t[:k] in self.rank and t[k:] in self.rank]
        self.merge = {(a, b): r for a, b, r in merges}
        left, right, rank = np.array(merges, np.int64).reshape(-1, 3).T
        key = left << 32 | right
        slot = self._slot(key)
        order = np.argsort(slot, kind="stable")
        slot, begin = slot[order], np.searchsorted(slot[order], slot[order])
        depth = np.arange(len(slot)) - begin
        self.keys = np.full((int(depth.max(initial=0)) + 1, 1 << 20), -1, np.int64)
        self.values = np.full(self.keys.shape, _NONE, np.int32)
        self.keys[depth, slot] = key[order]
        self.values[depth, slot] = rank[order]
        self.pattern = regex.compile(PATTERN)
        size = max(self.token) + 1
        self.spelled = Strings([self.token.get(k, b"") for k in range(size)])
        self.digits = Strings([b"%d," % k for k in range(size)])
        self.units = UnitTable(self.encode, self.spelled.sizes)

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (W.mix(key.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)

    def pair_ranks(self, table: np.ndarray) -> np.ndarray:
        """The rank that each pair of neighbours merges into; padding is negative."""
        left, right = table[:, :-1].astype(np.int64), table[:, 1:].astype(np.int64)
        key = np.where(right >= 0, left << 32 | right, -2)
        slot, out = self._slot(key), np.full(key.shape, _NONE, np.int32)
        for keys, values in zip(self.keys, self.values):
            np.copyto(out, values[slot], where=keys[slot] == key)
        return out

    def _merge_rows(self, table: np.ndarray) -> list[np.ndarray]:
        """The tokens of each row, whose bytes are given as tokens padded with -1."""
        done: list = [None] * len(table)
        rows = np.arange(len(table))
        while len(rows):
            if table.shape[1] > 1:
                ranks = self.pair_ranks(table)
                at = ranks.argmin(axis=1)
                least = ranks[np.arange(len(rows)), at]
            else:
                least = np.full(len(rows), _NONE)
            for k in np.flatnonzero(least == _NONE).tolist():
                done[rows[k]] = table[k][table[k] >= 0]
            live = least != _NONE
            rows, table = rows[live], table[live]
            if len(rows):
                at, least = at[live], least[live]
                places = np.arange(table.shape[1] - 1)
                table = np.where(places <= at[:, None], table[:, :-1], table[:, 1:])
                table[np.arange(len(rows)), at] = least
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        tokens = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap = [(self.merge[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merge]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if tokens[i] < 0 or j >= len(tokens) or self.merge.get((tokens[i], tokens[j])) != rank:
                continue
            tokens[i], tokens[j], after[i] = rank, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
                if (r := self.merge.get((rank, tokens[after[i]]))) is not None:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := self.merge.get((tokens[before[i]], rank))) is not None:
                heapq.heappush(heap, (r, before[i]))
        return np.array([t for t in tokens if t >= 0], np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; every match of the split pattern is encoded by itself."""
        split = [[p.encode() for p in self.pattern.findall(t)] for t in texts]
        found: dict[bytes, np.ndarray | None] = dict.fromkeys(p for pieces in split for p in pieces)
        by_size: dict[int, list[bytes]] = {}
        for piece in found:
            if piece in self.rank:
                found[piece] = np.array([self.rank[piece]], np.int32)
            elif len(piece) > LONG:
                found[piece] = self._merge_long(piece)
            else:
                by_size.setdefault((len(piece) + 3) // 4 * 4, []).append(piece)
        for width, pieces in by_size.items():
            for start in range(0, len(pieces), 50_000):
                part = pieces[start:start + 50_000]
                sizes = np.array([len(p) for p in part])
                data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in part), np.uint8).reshape(-1, width)
                table = np.where(np.arange(width) < sizes[:, None], self.bytes[data], -1)
                found.update(zip(part, self._merge_rows(table)))
        none = np.zeros(0, np.int32)
        return [np.concatenate([found[p] for p in pieces]) if len(pieces) > 1 else found[pieces[0]] if pieces else none
                for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.spelled.join(ids)[0].tobytes()


class Strings:
    """Byte strings by number, joined with array operations."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.array([len(s) for s in strings])
        self.at = np.cumsum(self.sizes) - self.sizes

    def join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined strings, and where each begins and the last ends."""
        sizes = self.sizes[numbers]
        return self.data[W.spread(self.at[numbers], sizes)], np.concatenate([[0], np.cumsum(sizes)])


_LOADED: dict[bytes, Ranks] = {}


def ranks(file: bytes) -> Ranks:
    """The ranks of a file's content, built once per worker."""
    key = hashlib.sha256(file).digest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Ranks(file)
    return _LOADED[key]


def _round_trip(batches: Iterator[pa.RecordBatch], file: bytes) -> Iterator[pa.RecordBatch]:
    own = ranks(file)
    for rows in W.slices(batches, size=1_000_000):
        ids, at = own.units.texts(rows.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
        digits, digits_at = own.digits.join(ids)
        decoded, decoded_at = own.spelled.join(ids)
        spans = list(zip(at[:-1].tolist(), at[1:].tolist()))
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), lists,
            pa.array([hashlib.sha256(digits[digits_at[i]:max(digits_at[i], digits_at[j] - 1)]).hexdigest() for i, j in spans], pa.string()),
            pa.array([hashlib.sha256(decoded[decoded_at[i]:decoded_at[j]]).hexdigest() for i, j in spans], pa.string()),
        ], ["doc_id", "ids", "ids_sha256", "decoded_sha256"])


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text), and digests of both directions.

    Returns doc_id, ids, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of
    the bytes that the ids decode to, which equal the text's). ``rank_file`` is a local file of
    base64 tokens and ranks; its content is sent to the workers.

    Null and empty texts have no ids; a null doc_id is kept; repeated rows give a row each; other
    columns are not read; an empty table gives an empty result.
    """
    with open(rank_file, "rb") as f:
        file = f.read()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_round_trip, file=file),
        "doc_id long, ids array<int>, ids_sha256 string, decoded_sha256 string")
