"""Restaurants for the word that follows each word, seated and looked up over the cluster.

The restaurant of a context serves the next word, and the word restaurant serves its new tables. So
a text scores higher with its words in an order that the training texts have. Words that are too
rare for the vocabulary share one entry: contexts say how likely some rare word is, and the word
restaurant says which.

Pairs of neighbouring words are dealt to shards by their context, as packed arrays: one row for each
slice of texts and shard. A context with very many customers has several rooms, each with a restaurant
of its own for a part of the words, so no shard has to hold all that follows a very common word. The
answer for a pair goes back once to each slice, which knows the texts that hold the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W

STRENGTH = 1.0
SWEEPS = 3
DISCOUNT = 0.7
ROOM = 1_000_000   # customers of a context for each of its rooms, about
SHARD = 3_000_000  # pairs in a shard, about
ASKS = "array<struct<shard: int, before: binary, word: binary>>"
_LOW = (1 << 32) - 1


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, all first bytes before all second ones, compressed behind their number."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Vocabulary(NamedTuple):
    """Words that contexts tell apart, the most frequent first; the last number stands for all others."""

    keys: np.ndarray    # sorted hashes
    number: np.ndarray  # the number of each hash's word
    chance: np.ndarray  # by number: probability in the word restaurant
    count: np.ndarray   # by number: occurrences in training texts
    shards: int

    @classmethod
    def of(cls, keys: np.ndarray, count: np.ndarray, chance: np.ndarray, total: int) -> Vocabulary:
        """From the words' hashes, counts and probabilities, and the number of all training tokens."""
        order, ranked = np.argsort(keys), np.argsort(-count, kind="stable")
        number = np.empty(len(keys), np.int64)
        number[ranked] = np.arange(len(keys))
        others = max(1 - chance.sum(), 1 / (total + 1))
        return cls(keys[order], number[order], np.append(chance[ranked], others),
                   np.append(count[ranked], total - count.sum()), total // SHARD + 1)

    def find(self, key: np.ndarray) -> np.ndarray:
        """The numbers of words given by their hashes."""
        if not len(self.keys):
            return np.zeros(len(key), np.int64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.number[at], len(self.keys))

    def rooms(self, before: np.ndarray) -> np.ndarray:
        return 1 << np.ceil(np.log2(np.maximum(self.count[before] / ROOM, 1))).astype(np.int64)

    def restaurant(self, pair: np.ndarray) -> np.ndarray:
        """The context and room of each pair, whose halves are the numbers of its words."""
        before = pair >> 32
        return before << 32 | W.mix((pair & _LOW).astype(np.uint64)).astype(np.int64) & self.rooms(before) - 1

    def share(self, restaurant: np.ndarray) -> np.ndarray:
        """How much of the word restaurant's probability lies on the words of each restaurant's room."""
        rooms, out = self.rooms(restaurant >> 32), np.ones(len(restaurant))
        spread = W.mix(np.arange(len(self.chance), dtype=np.uint64)).astype(np.int64)
        for n in np.unique(rooms[rooms > 1]).tolist():
            own = rooms == n
            out[own] = np.bincount(spread & n - 1, self.chance, n)[restaurant[own] & _LOW]
        return out


class Pairs(NamedTuple):
    """Distinct pairs of neighbouring words of a slice, by shard."""

    pair: np.ndarray
    count: np.ndarray
    text: np.ndarray   # the texts that hold the first pair, then those of the second, ...
    shard: np.ndarray

    def blocks(self) -> Iterator[tuple[int, slice, bytes, bytes]]:
        """For each shard: its number, its part of the pairs, and their packed contexts and words."""
        edges = np.flatnonzero(np.diff(self.shard, prepend=-1, append=-1))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            pair = self.pair[low:high]
            before = np.diff(pair >> 32, prepend=0).astype(np.int32)
            yield int(self.shard[low]), slice(low, high), pack(before), pack((pair & _LOW).astype(np.int32))


def find_pairs(found: W.Words, number: np.ndarray, vocabulary: Vocabulary) -> Pairs:
    """Pairs in some texts, given their words' numbers; an end stands before and after each text."""
    n = len(found.first) - 1
    flow = np.full(len(number) + n, vocabulary.find(np.array([W.hash_word("")], np.uint64))[0])
    flow[np.arange(len(number)) + found.text] = number
    pair, back, count = np.unique(np.roll(flow, 1) << 32 | flow, return_inverse=True, return_counts=True)
    shard = (W.mix(vocabulary.restaurant(pair).astype(np.uint64)) % np.uint64(vocabulary.shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    text = np.repeat(np.arange(n, dtype=np.int32), found.counts + 1)
    return Pairs(pair[order], count[order], text[np.argsort(rank[back], kind="stable")], shard[order])


def ask(pairs: Pairs) -> tuple[list[dict], bytes, bytes]:
    """A slice's questions to the shards, and what it keeps: each pair's count and texts."""
    asks = [{"shard": shard, "before": before, "word": word} for shard, _, before, word in pairs.blocks()]
    return asks, pack(pairs.count.astype(np.int32)), pack(pairs.text)


def _train(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """The training texts' pairs and their counts."""
    for rows in W.slices(batches):
        found = W.split(rows.column("text"), W.NOT_SPACE)
        pairs = find_pairs(found, vocabulary.value.find(W.hashes(found.data, found.start, found.end)), vocabulary.value)
        blocks = [(shard, before, word, pack(pairs.count[own].astype(np.int32))) for shard, own, before, word in pairs.blocks()]
        shard, before, word, count = zip(*blocks)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(blocks), pa.int64()), pa.array(shard, pa.int32()), pa.array(before), pa.array(word), pa.array(count)],
            ["row", "shard", "before", "word", "count"])


def _unpack_pairs(rows: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(unpack(before, np.int32), dtype=np.int64) << 32 | unpack(word, np.int32)
            for before, word in zip(rows["before"].to_pylist(), rows["word"].to_pylist())]


def seat_contexts(pair: np.ndarray, count: np.ndarray, vocabulary: Vocabulary, seat, seed: int = 0):
    """Seat the customers of whole restaurants; ``pair`` is sorted and distinct.

    Returns how many times likelier each pair's word is after its context than by itself, the
    restaurants, and how many times likelier a word is that its restaurant has not served.
    """
    own, at = np.unique(vocabulary.restaurant(pair), return_inverse=True)
    customers, kinds = np.bincount(at, count, len(own)), np.bincount(at, minlength=len(own))
    share, chance = vocabulary.share(own), vocabulary.chance[pair & _LOW]
    # A customer first chooses a room, then a dish there.
    enter = (customers + STRENGTH * share) / (vocabulary.count[own >> 32] + STRENGTH)
    once, twice = int((count == 1).sum()), int((count == 2).sum())
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else DISCOUNT
    rng, tables = np.random.default_rng(seed), kinds
    served, new = np.zeros(len(pair)), np.zeros(len(own))
    for sweep in range(SWEEPS):
        taken = seat(count, (STRENGTH + discount * tables[at]) * chance / share[at], rng, discount)
        tables = np.bincount(at, taken, len(own))
        if sweep:  # averaged over the sweeps after the first
            served += (count - discount * taken) / (SWEEPS - 1)
            new += (STRENGTH + discount * tables) / (SWEEPS - 1)
    room = enter / (customers + STRENGTH)
    unseen = room * new / share
    return room[at] * served / chance + unseen[at], own, unseen


def _answer(rows: pa.Table, vocabulary, seat) -> pa.Table:
    """One shard: seat what the training texts hold, then answer every slice for its pairs."""
    words, trained = vocabulary.value, rows.filter(rows["row"].is_null())
    asked = rows.filter(rows["row"].is_valid())
    nothing = np.zeros(0, np.int64)
    pair, back = np.unique(np.concatenate([nothing, *_unpack_pairs(trained)]), return_inverse=True)
    counts = np.concatenate([nothing, *(unpack(c, np.int32) for c in trained["count"].to_pylist())])
    count = np.bincount(back, counts, len(pair)).astype(np.int64)
    ratio, own, unseen = seat_contexts(pair, count, words, seat, rows["shard"][0].as_py())
    lists = _unpack_pairs(asked)
    wanted = np.concatenate([nothing, *lists])
    out = STRENGTH / (words.count[wanted >> 32] + STRENGTH)
    for keys, values, of in ((own, unseen, words.restaurant(wanted)), (pair, ratio, wanted)):
        if len(keys):
            at = np.minimum(np.searchsorted(keys, of), len(keys) - 1)
            np.copyto(out, values[at], where=keys[at] == of)
    parts = np.split(np.log10(out).astype(np.float16), np.cumsum([len(x) for x in lists])[:-1]) if lists else []
    return pa.table({"row": asked["row"], "shard": asked["shard"], "value": pa.array([pack(x) for x in parts], pa.binary()),
                     "count": pa.nulls(len(parts), pa.binary())})


def _add(rows: pa.Table) -> pa.Table:
    """One slice: add up its texts' answers. The row of shard -1 holds the pairs' counts and texts."""
    rows = rows.sort_by("shard")
    kept, *answers = rows["value"].to_pylist()
    text, count = unpack(kept, np.int32), unpack(rows["count"][0].as_py(), np.int32)
    sums = np.bincount(text, np.repeat(np.concatenate([unpack(x, np.float16) for x in answers]).astype(float), count))
    return pa.table({"row": rows["row"][0].as_py() + np.arange(len(sums)), "more_context": sums})


def context_scores(asks: DataFrame, train: DataFrame, vocabulary, seat) -> DataFrame:
    """For each text (row), the log10 of how much likelier its words are in their contexts than alone.

    ``asks`` has a row for each slice: the number of its first text, and what ``ask`` returned.
    """
    trained = train.select(F.col("text").cast("string")).mapInArrow(
        partial(_train, vocabulary=vocabulary), "row long, shard int, before binary, word binary, count binary")
    asked = asks.select("row", F.explode("asks").alias("a")).select("row", "a.*", F.lit(None).cast("binary").alias("count"))
    answers = trained.unionByName(asked).groupBy("shard").applyInArrow(
        lambda rows: _answer(rows, vocabulary, seat), "row long, shard int, value binary, count binary")
    kept = asks.select("row", F.lit(-1).alias("shard"), F.col("texts").alias("value"), F.col("counts").alias("count"))
    return answers.unionByName(kept).groupBy("row").applyInArrow(_add, "row long, more_context double")
