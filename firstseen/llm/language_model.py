"""Score texts with a hierarchical Pitman-Yor model of words, the words before them and their spelling.

The word after each word is served by that context's restaurant (``word_contexts``), whose new tables
are served by the word restaurant. That one seats every occurrence, not one customer for each table of
the contexts, so it is the same with and without them. Its new tables are served by a spelling model: restaurants for the
next byte after up to four bytes, each with the restaurant of one byte less as its parent. Gibbs
sweeps seat the customers anew; each table of a word sends one customer, the word's spelling, to
the restaurants below. Predictive probabilities are averaged over the sweeps after the first.

Customers of one dish are seated in growing groups, within which the chance of a new table stays
fixed, so a sweep costs little however frequent a word is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import word_contexts
from firstseen.llm import words as W
from firstseen.llm.store import stored

DISCOUNT = 0.7
STRENGTH = 10.0
SWEEPS = 3
# A word with at least this share of all tokens is held by every worker; so at most 2,000,000 are.
FREQUENT = 1 / 2_000_000
# A context opens a restaurant of its own with this share of all bytes, so at most 20,000 of a length do.
OPEN = 1 / 20_000
DEPTH = 4
_ASKS = pa.list_(pa.struct([("shard", pa.int32()), ("before", pa.binary()), ("word", pa.binary())]))
_STOP = 0x20  # ends a word's spelling, and stands before its first byte


def seat(counts: np.ndarray, fresh: np.ndarray, rng: np.random.Generator, discount: float) -> np.ndarray:
    """Tables taken by ``counts`` customers of each dish; ``fresh`` is the pull of a new table."""
    tables, seated = np.minimum(counts, 1), np.minimum(counts, 1)
    left = np.flatnonzero(counts > 1)
    while len(left):
        now = seated[left]
        group = np.minimum(counts[left] - now, np.maximum(1, now // 4))
        chance = fresh[left] / (fresh[left] + now - discount * tables[left])
        tables[left] += rng.binomial(group, np.clip(chance, 0, 1))
        seated[left] = now + group
        left = left[seated[left] < counts[left]]
    return tables


class Contexts:
    """The open restaurants: the root, and contexts of 1 to ``DEPTH`` bytes with their parents."""

    def __init__(self, contexts: list[np.ndarray]):
        self.levels = [np.zeros(1, np.int64), *map(np.sort, contexts)]
        self.first = np.cumsum([0, *map(len, self.levels)])
        self.parent = np.concatenate([np.zeros(1, np.int64), *(
            self.first[k] + np.searchsorted(self.levels[k], own & ((1 << 8 * k) - 1))
            for k, own in enumerate(self.levels[1:]))])

        # The restaurant of a context with one more byte in front, or 0.
        self.child = np.zeros((self.first[-1], 256), np.int32)
        for k, own in enumerate(self.levels[1:]):
            rows = np.arange(self.first[k + 1], self.first[k + 2])
            self.child[self.parent[rows], own >> 8 * k] = rows

    def find(self, before: np.ndarray) -> np.ndarray:
        """The restaurant of the longest open context that ends the given four bytes."""
        out, live = np.zeros(len(before), np.int32), np.ones(len(before), bool)
        for k in range(DEPTH):
            longer = self.child[out, before >> 8 * k & 255]
            live &= longer > 0
            np.copyto(out, longer, where=live)
        return out


class Spelling(NamedTuple):
    """Log probabilities of the next byte in every restaurant."""

    contexts: Contexts
    table: np.ndarray

    @classmethod
    def fit(cls, contexts: Contexts, codes: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> Spelling:
        """``codes`` are a restaurant's number and a byte, ``counts`` the customers who ask for it there."""
        size = contexts.first[-1]
        came = np.bincount(codes, counts, 256 * size).reshape(size, 256)
        guess = np.tile((came.sum(axis=0) + 1) / (came.sum() + 256), (size, 1))
        for _ in range(2):  # seat upwards with the chances known so far, then predict downwards
            n, tables = came.copy(), np.zeros((size, 256))
            for k in range(len(contexts.levels) - 1, -1, -1):
                own = slice(contexts.first[k], contexts.first[k + 1])
                row, dish = np.nonzero(n[own])
                kinds = np.bincount(row, minlength=own.stop - own.start)
                above = guess[contexts.parent[own]][row, dish] if k else np.full(len(row), 1 / 256)
                taken = seat(n[own][row, dish].astype(np.int64), (1 + DISCOUNT * kinds[row]) * above, rng, DISCOUNT)
                tables[own][row, dish] = taken
                if k:
                    np.add.at(n, (contexts.parent[own][row], dish), taken)
            for k in range(len(contexts.levels)):
                own = slice(contexts.first[k], contexts.first[k + 1])
                above = guess[contexts.parent[own]] if k else 1 / 256
                new = 1 + DISCOUNT * tables[own].sum(axis=1, keepdims=True)
                guess[own] = (n[own] - DISCOUNT * tables[own] + new * above) / (n[own].sum(axis=1, keepdims=True) + 1)
        return cls(contexts, np.log(guess).astype(np.float32))


def _bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of each word and its end: the four bytes before, the byte, and where words begin."""
    size = end - start + 1
    first = np.cumsum(size) - size
    spelled = np.full(int(size.sum()), _STOP, np.int64)
    spelled[W.spread(first, size - 1)] = data[W.spread(start, size - 1)]
    place = np.arange(len(spelled)) - np.repeat(first, size)
    before = np.zeros(len(spelled), np.int64)
    for k in range(1, DEPTH + 1):
        before[k:] |= np.where(place[k:] >= k, spelled[:-k], _STOP) << 8 * (k - 1)
        before[:k] |= _STOP << 8 * (k - 1)
    return before, spelled, first


class Sample(NamedTuple):
    """A state of the sampler: the pull of the words' new tables, and the spelling model."""

    fresh: float
    discount: float
    spelling: Spelling | None
    seed: int


def pull(samples: list[Sample], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """For each sample, the pull of a new table that serves each word: its spelling's probability."""
    if not len(start) or samples[0].spelling is None:
        return [s.fresh * np.exp(-5.0 * (end - start + 1)) for s in samples]
    before, byte, first = _bytes(data, start, end)
    place = samples[0].spelling.contexts.find(before).astype(np.int64) * 256 + byte
    return [s.fresh * np.exp(np.add.reduceat(s.spelling.table.ravel()[place], first, dtype=float)) for s in samples]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct word of some texts and its count; the empty word stands for their ends."""
    for rows in W.slices(batches):
        found = W.split(rows.column("text"), W.NOT_SPACE)
        _, at, n = np.unique(W.hashes(found.data, found.start, found.end), return_index=True, return_counts=True)
        size = found.end[at] - found.start[at]
        ends = np.concatenate([[0], np.cumsum(size), [size.sum()]]).astype(np.int32)
        data = found.data[W.spread(found.start[at], size)]
        word = pa.Array.from_buffers(pa.string(), len(at) + 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([word, pa.array(np.append(n, rows.num_rows))], ["word", "n"])


def _words(batch: pa.RecordBatch):
    data, at = W.utf8(batch.column("word"))
    start, end = at[:-1], at[1:]
    return data, start, end, batch.column("n").to_numpy(zero_copy_only=False)


def _tables(data, start, end, n, samples: list[Sample]) -> list[np.ndarray]:
    """The words' tables under each sample; the same words always get the same tables."""
    seed = int(np.bitwise_xor.reduce(W.hashes(data, start, end), initial=np.uint64(0)))
    return [seat(n, fresh, np.random.default_rng([seed, s.seed]), s.discount)
            for s, fresh in zip(samples, pull(samples, data, start, end))]


def _sums(code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    own, back = np.unique(code, return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.bincount(back, n, len(own)).astype(np.int64))], ["code", "n"])


def _find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each context of 1 to 4 bytes stands in the distinct words; the length leads its code."""
    for batch in batches:
        before, _, _ = _bytes(*_words(batch)[:3])
        codes = [before & ((1 << 8 * k) - 1) | k << 40 for k in range(1, DEPTH + 1)]
        yield _sums(np.concatenate([*codes, np.zeros(len(before), np.int64)]), np.ones(len(before) * (DEPTH + 1)))


def _spell(batches: Iterator[pa.RecordBatch], sample: Sample, contexts: Contexts) -> Iterator[pa.RecordBatch]:
    """Customers of the spelling restaurants: restaurants and bytes of the words, once a table."""
    for batch in batches:
        data, start, end, n = _words(batch)
        tables = _tables(data, start, end, n, [sample])[0]
        before, byte, _ = _bytes(data, start, end)
        # Code -1 holds the number of tables.
        yield _sums(np.append(contexts.find(before) * 256 + byte, -1), np.append(np.repeat(tables, end - start + 1), tables.sum()))


def _weigh(batches: Iterator[pa.RecordBatch], samples: list[Sample]) -> Iterator[pa.RecordBatch]:
    """Each word's hash, count, its count less the discount of its tables, and the pull of a new table."""
    for batch in batches:
        data, start, end, n = _words(batch)
        tables = np.mean(_tables(data, start, end, n, samples), axis=0)
        fresh = np.mean(pull(samples, data, start, end), axis=0)
        key = W.hashes(data, start, end).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.array(n - samples[0].discount * tables), pa.array(fresh)],
                                         ["word", "n", "own", "fresh"])


def _score(batches, samples: list[Sample], frequent, vocabulary, total: int, kinds: int):
    """Sums over the frequent words of each text, and a list of its other words.

    The first text of a slice also has the slice's questions about pairs of words.
    """
    keys, counts, weights = frequent.value
    number = TaskContext.get().partitionId() << 33
    for rows in W.slices(batches):
        found = W.split(rows.column("text"), W.NOT_SPACE)
        key, first, back = np.unique(W.hashes(found.data, found.start, found.end), return_index=True, return_inverse=True)
        fresh = np.mean(pull(samples, found.data, found.start[first], found.end[first]), axis=0)
        nothing = np.zeros(1, np.int64)
        end_fresh = float(np.mean(pull(samples, found.data, nothing, nothing)))
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        known = keys[at] == key
        base = np.where(known, np.log10((counts[at] + 1) / (total + kinds + 1)), 0)
        score = np.where(known, np.log10((weights[at] + fresh) / (total + STRENGTH)), 0)
        text, n = found.text, rows.num_rows
        rare = np.flatnonzero(~known[back])
        pair, times = np.unique(text[rare] * len(key) + back[rare], return_counts=True)
        lists = np.searchsorted(pair, np.arange(n + 1) * max(1, len(key))).astype(np.int32)
        word = pair % max(1, len(key))
        asks, pair_counts, texts = word_contexts.ask(
            word_contexts.find_pairs(found, vocabulary.value.find(key)[back], vocabulary.value))
        later = [None] * (n - 1)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(number, number + n)), pa.array([asks, *later], _ASKS),
            pa.array([pair_counts, *later], pa.binary()), pa.array([texts, *later], pa.binary()), rows.column("doc_id"), pa.array(found.counts + 1), pa.array(np.bincount(text, known[back], n).astype(np.int64)),
            pa.array(np.bincount(text, base[back], n).astype(float)), pa.array(np.bincount(text, score[back], n).astype(float)),
            pa.array(np.full(n, end_fresh)),
            pa.ListArray.from_arrays(pa.array(lists), pa.StructArray.from_arrays(
                [pa.array(key[word].view(np.int64)), pa.array(times), pa.array(fresh[word].astype(np.float32))], ["word", "times", "fresh"])),
        ], ["row", "asks", "counts", "texts", "doc_id", "n_tokens", "n_known", "base_score", "score", "end_fresh", "rare"])
        number += n


def score_texts(docs: DataFrame, train: DataFrame, sweeps: int = SWEEPS) -> DataFrame:
    """Log10 probabilities of every whole text of ``docs`` (doc_id, text), learnt from ``train`` (text).

    Tokens are words between white space, A-Z lower-cased, and one end for each text. Returns
    doc_id, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (from word
    counts with one added) and score (from the model); perplexity is 10 ** (-score / n_tokens).

    All training texts are counted. Null and empty texts have an end only; a null doc_id is kept;
    repeated rows give a row each. Without training texts every word is as likely as its length
    makes it. Other columns are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    words = (train.select(F.col("text").cast("string")).mapInArrow(_count_words, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")))
    words = stored(words, "word-counts")
    total, kinds, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    # The usual estimate of the discount from words seen once and twice.
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else DISCOUNT
    seen = words.mapInArrow(_find_contexts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    letters = seen.where("code = 0").first()
    found = seen.where(F.col("code") > 0).where(F.col("n") >= (letters["n"] if letters else 0) * OPEN).toPandas().code.to_numpy(np.int64)
    contexts = Contexts([found[found >> 40 == k] & ((1 << 40) - 1) for k in range(1, DEPTH + 1)])
    samples = [Sample(STRENGTH + discount * kinds, discount, None, 0)]
    for sweep in range(1, sweeps + 1):
        sent = (words.mapInArrow(partial(_spell, sample=samples[-1], contexts=contexts), "code long, n long")
                .groupBy("code").agg(F.sum("n").alias("n")).toPandas().sort_values("code"))
        tables, sent = int(sent.n[sent.code < 0].sum()), sent[sent.code >= 0]
        spelling = Spelling.fit(contexts, sent.code.to_numpy(np.int64), sent.n.to_numpy(np.int64), np.random.default_rng(sweep))
        samples.append(Sample(STRENGTH + discount * tables, discount, spelling, sweep))
    samples = samples[2:] or samples[-1:]
    weighed = stored(words.mapInArrow(partial(_weigh, samples=samples), "word long, n long, own double, fresh double"), "word-weights")
    end = weighed.where(F.col("word") == F.lit(int(np.uint64(W.hash_word("")).view(np.int64)))).first()
    held = weighed.where(F.col("n") >= math.ceil(total * FREQUENT)).toPandas()
    keys = held.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    arrays = [np.append(a[order], last) for a, last in ((keys, np.uint64(2 ** 64 - 1)), (held.n.to_numpy(float), 0.0), (held.own.to_numpy(float), 0.0))]
    frequent = spark.sparkContext.broadcast(arrays)
    chance = (held.own + held.fresh).to_numpy(float) / (total + STRENGTH)
    vocabulary = spark.sparkContext.broadcast(word_contexts.Vocabulary.of(keys, held.n.to_numpy(np.int64), chance, total))
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_score, samples=samples, frequent=frequent, vocabulary=vocabulary, total=total, kinds=kinds),
        f"row long, asks {word_contexts.ASKS}, counts binary, texts binary, doc_id long, n_tokens long, n_known long, base_score double, score double, end_fresh double, "
        "rare array<struct<word: long, times: long, fresh: float>>")
    scored = stored(scored, "text-scores")
    size, room = F.lit(float(total + kinds + 1)), F.lit(total + STRENGTH)
    n, own = F.coalesce("n", F.lit(0)), F.coalesce("own", F.lit(0.0))
    rare = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(weighed.drop("fresh"), "word", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((n + 1) / size)).alias("more_base"),
        F.sum(F.col("times") * F.log10((own + F.col("fresh")) / room)).alias("more_score")))
    contexts = word_contexts.context_scores(scored.where("asks IS NOT NULL"), train, vocabulary, seat)
    ends, ends_own = (end["n"], end["own"]) if end else (0, 0.0)
    return scored.drop("rare", "asks", "counts", "texts").join(rare, "row", "left").join(contexts, "row").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0)) + F.log10((F.lit(ends) + 1) / size)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0)) + F.col("more_context") + F.log10((F.lit(ends_own) + F.col("end_fresh")) / room)).alias("score"))
