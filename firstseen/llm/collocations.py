"""Phrases whose words occur together more often than apart, from suffix trees built in parts.

The suffixes of all texts, cut after a few words, are dealt out by their first words, so that each
part fits the memory of one task. A part sorts its suffixes; equal beginnings then stand together
and form the nodes of a tree, and the leaves below a node add up to the count of its phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstseen.llm import words as W
from firstseen.llm.store import stored

SLOTS = 1 << 16        # ranges of first words whose suffixes are counted
BUDGET = 2_000_000     # suffixes of a part
_WORD = ~W.byte_set((0x09, 0x0D), (0x20, 0x20), *((ord(c),) * 2 for c in ".,;:!?"))
_STOP = W.byte_set((0x0A, 0x0D), *((ord(c),) * 2 for c in ".,;:!?"))
_PARTS = "part long, n int, words binary, counts binary"


def _words(rows: pa.RecordBatch, seed: int) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """The words of all texts, their ids, and for each the number of the piece that holds it.

    The same word has another id in another language.
    """
    found = W.split(rows.column("text"), _WORD)
    langs = rows.column("lang").dictionary_encode()
    own = np.array([W.hash_word(f"{seed} {lang}") for lang in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    ids = W.mix(W.hashes(found.data, found.start, found.end, seed) ^ own[found.text])
    stops = np.cumsum(_STOP[found.data])
    return found, ids, (stops[found.start] if len(found.start) else found.start) + found.text


def _count_words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for rows in W.slices(batches, size=4_000_000):
        found, ids, _ = _words(rows, seed)
        distinct, first, n = np.unique(ids, return_index=True, return_counts=True)
        data, start, end = found.data.tobytes(), found.start[first].tolist(), found.end[first].tolist()
        yield pa.RecordBatch.from_arrays([
            rows.column("lang").take(pa.array(found.text[first])), pa.array(distinct.view(np.int64)),
            pa.array([data[i:j].decode() for i, j in zip(start, end)], pa.string()), pa.array(n)], ["lang", "id", "word", "n"])


def plan_parts(counts: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """For every slot of first words, its part and over how many parts it is spread.

    Neighbouring slots share a part while their suffixes fit the budget; a slot over it gets parts of
    its own, among which the second word decides.
    """
    spread = np.maximum(1, -(-counts // budget))
    part, own, held = np.empty(len(counts), np.int64), -1, budget + 1
    for slot, (n, k) in enumerate(zip(counts.tolist(), spread.tolist())):
        if k > 1 or held + n > budget:
            own, held = own + 1, 0
        part[slot] = own
        held += n
        if k > 1:
            own, held = own + k - 1, budget + 1
    return part, spread


def _distinct(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes (columns of ``words``) in order, equal ones added up."""
    order = np.lexsort(words[::-1])
    words = words[:, order]
    new = np.flatnonzero(np.concatenate([[True], (words[:, 1:] != words[:, :-1]).any(axis=0)])) if len(order) else order
    return words[:, new], np.add.reduceat(counts[order], new) if len(new) else counts


def _deal(batches: Iterator[pa.RecordBatch], seed: int, longest: int, part: np.ndarray, spread: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The suffixes of two words and more, by part; words past the end of a piece are 0."""
    for rows in W.slices(batches, size=4_000_000):
        _, ids, piece = _words(rows, seed)
        words = np.zeros((longest, len(ids)), np.uint64)
        for k in range(min(longest, len(ids))):
            n = len(ids) - k
            words[k, :n] = np.where(piece[:n] == piece[k:], ids[k:], 0)
        words, counts = _distinct(words[:, words[1] != 0], np.ones(np.count_nonzero(words[1]), np.int64))
        slot = (words[0] >> np.uint64(48)).astype(np.int64)
        home = part[slot] + (W.mix(words[1]) % spread[slot].astype(np.uint64)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        words, counts, home = words[:, order], counts[order], home[order]
        cuts = [*np.flatnonzero(np.diff(home, prepend=-1)).tolist(), len(home)]
        spans = list(zip(cuts, cuts[1:]))
        # Words of a part repeat a lot, so they take little room once compressed.
        yield pa.RecordBatch.from_arrays([
            pa.array([int(home[i]) for i, _ in spans], pa.int64()), pa.array([j - i for i, j in spans], pa.int32()),
            *[pa.array([pa.compress(x[..., i:j].tobytes(), codec="zstd", asbytes=True) for i, j in spans], pa.binary())
              for x in (words, counts.astype(np.int32))]], ["part", "n", "words", "counts"])


def tree_nodes(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of two words and more, with their counts, from suffixes in order; depth by depth."""
    for size in range(2, len(words) + 1):
        deep = words[size - 1] != 0
        own, leaves = words[:size, deep], counts[deep]
        if len(leaves):
            begins = np.flatnonzero(np.concatenate([[True], (own[:, 1:] != own[:, :-1]).any(axis=0)]))
            totals = np.add.reduceat(leaves, begins)
            often = totals >= least
            yield own[:, begins[often]], totals[often]


def _grow(batches: Iterator[pa.RecordBatch], longest: int, least: int) -> Iterator[pa.RecordBatch]:
    """The phrases of every part that occur often enough; the rows of a part follow each other."""
    part, held, size = None, [], 0

    def nodes() -> Iterator[pa.RecordBatch]:
        for words, totals in tree_nodes(*_merged(held), least):
            ends = np.arange(len(totals) + 1) * len(words)
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.T.ravel().view(np.int64))), pa.array(totals)], ["phrase", "n"])

    for batch in batches:
        for row in range(batch.num_rows):
            home, n = batch.column("part")[row].as_py(), batch.column("n")[row].as_py()
            if home != part and held:
                yield from nodes()
                held, size = [], 0
            part = home
            words, counts = (pa.decompress(batch.column(k)[row].as_buffer(), n * w, "zstd") for k, w in (("words", 8 * longest), ("counts", 4)))
            held.append((np.frombuffer(words, np.uint64).reshape(longest, n), np.frombuffer(counts, np.int32).astype(np.int64)))
            size += n
            if size > 2 * BUDGET:  # equal suffixes of many texts take up room only until they are added up
                held = [_merged(held)]
                size = len(held[0][1])
    if held:
        yield from nodes()


def _merged(held: list) -> tuple[np.ndarray, np.ndarray]:
    return _distinct(np.concatenate([w for w, _ in held], axis=1), np.concatenate([c for _, c in held]))


def _word_table(docs: DataFrame) -> tuple[DataFrame, int]:
    """Every word of each language with its id and count, and the seed under which no two share an id."""
    seed = 0
    while True:
        words = stored(docs.mapInArrow(partial(_count_words, seed=seed), "lang string, id long, word string, n long")
                       .groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed
        seed += 1


def find_collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, budget: int = BUDGET) -> DataFrame:
    """The phrases of each language whose words attract each other most, from ``docs`` (lang, text).

    A-Z count as lower case. Marks ``.,;:!?`` and line breaks end a piece of text; words stand
    between spaces and tabs, and phrases of 2 to ``longest`` words inside pieces. A phrase needs
    ``least`` occurrences (a). It is cut in two where that gives the lowest score, a * a in millionths
    of l * r, the counts of both parts. Phrases that a longer one covers in half of their places or more
    are left out. Returns for each language its first ``top`` phrases: lang, rank, phrase, a, l, r, n (all
    words of the language) and score. Equal scores are ordered by a, then by the phrase's bytes.

    A null lang is ``und``; null and empty texts have no words; repeated rows all count; other
    columns are not read; an empty table gives an empty result. ``budget`` is how many suffixes a
    task should hold at once.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words, seed = _word_table(docs)
    slots = words.groupBy(F.shiftrightunsigned("id", 48).alias("slot")).agg(F.sum("n").alias("n")).collect()  # SLOTS rows at most
    counts = np.zeros(SLOTS, np.int64)
    counts[[r["slot"] for r in slots]] = [r["n"] for r in slots]
    part, spread = plan_parts(counts, budget)
    tasks = min(int((part + spread).max()), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    phrases = stored(
        docs.mapInArrow(partial(_deal, seed=seed, longest=longest, part=part, spread=spread), _PARTS)
        .repartitionById(tasks, (F.col("part") % tasks).cast("int")).sortWithinPartitions("part")
        .mapInArrow(partial(_grow, longest=longest, least=least), "phrase array<long>, n long"), "phrases")
    often = words.where(F.col("n") >= least)
    nodes = phrases.unionByName(often.select(F.array("id").alias("phrase"), "n"))

    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), s -> transform(sequence(1, size(phrase) - s + 1), i -> slice(phrase, i, s))))")
    covered = (phrases.where("size(phrase) > 2").select(F.explode(inner).alias("phrase"), "n")
               .groupBy("phrase").agg(F.max("n").alias("cover")))
    kept = phrases.join(covered, "phrase", "left").where("cover is null or 100 * cover < 50 * n")

    cuts = (kept.select("phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
            .withColumns({"left": F.expr("slice(phrase, 1, k)"), "right": F.expr("slice(phrase, k + 1, size(phrase))")})
            .join(nodes.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
            .join(nodes.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right"))
    a, l, r = (f"cast({name} as decimal(14, 0))" for name in "alr")
    scored = (cuts.withColumn("score", F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})"))
              .groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("phrase", "a", "cut.l", "cut.r", "cut.score"))

    # Phrases are ranked in slices of each language first, so no task sees all of one language.
    order = [F.desc("score"), F.desc("a")]
    some = Window.partitionBy("lang", F.pmod(F.hash("ids"), F.lit(64)))
    first = scored.withColumnRenamed("phrase", "ids").join(often.select("lang", F.col("id").alias("first")), F.col("first") == F.col("ids")[0]).drop("first")
    first = first.withColumn("rank", F.rank().over(some.orderBy(*order))).where(F.col("rank") <= top).drop("rank")
    spelled = (first.select("*", F.posexplode("ids").alias("place", "id")).join(often.select("id", "word"), "id")
               .groupBy("lang", "ids", "a", "l", "r", "score")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    for window in (some, Window.partitionBy("lang")):
        spelled = spelled.withColumn("rank", F.row_number().over(window.orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
