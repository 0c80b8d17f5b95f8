"""Join of texts whose word shingles overlap, found by a chosen-path join.

Each text is a set of shingles, described by a sketch of minimum hashes. A run splits the texts
on sampled sketch places: texts that share the value at a place go to the same bucket, and
buckets that are still large are split again. Small buckets are compared by brute force. Every
run samples other places, and runs repeat until a pair at the threshold is found with the wanted
probability. Linked texts form candidate groups, inside which every pair is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm import words as W
from firstseen.llm.groups import components, local_components

PLACES = 64       # minimum hashes in a sketch
BUCKET = 1000     # larger buckets are split again
DEPTH = 4         # splits after which a bucket's texts share so much that they form one candidate group
BLOCK = 2_000_000  # shingles of a block in the exact comparison

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(1, 1 << 32, PLACES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, PLACES, dtype=np.uint64).astype(np.uint32)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """For each text with words: its id, two hashes of its word sequence, and its sketch."""
    for rows in W.slices(batches):
        found = W.split(rows.column("text"))
        word = W.hashes(found.data, found.start, found.end)
        shingle, begins = W.shingles(word, found.first, size)
        full = np.flatnonzero(found.counts)
        if not len(full):
            continue
        place = (np.arange(len(word)) - np.repeat(found.first[:-1], found.counts)).astype(np.uint64)
        one = np.add.reduceat(W.mix(word + place * np.uint64(0x9E3779B97F4A7C15)), found.first[full])
        two = np.add.reduceat(W.mix(word ^ W.mix(place + np.uint64(1))), found.first[full])
        short = (shingle >> np.uint64(32)).astype(np.uint32)
        sketch = np.empty((len(full), PLACES), np.uint32)
        for k in range(PLACES):
            sketch[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], begins[full])
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id").take(pa.array(full)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
            _binary(sketch)], ["doc_id", "one", "two", "sketch"])


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    offsets = (np.arange(len(rows) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _sketch_rows(column: pa.Array) -> np.ndarray:
    return W.utf8(column.cast(pa.binary()))[0].view(np.uint32).reshape(-1, PLACES) if len(column) else np.zeros((0, PLACES), np.uint32)


def _split(path: np.ndarray, sketch: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and their next buckets: one sampled place, and a second in as many buckets as keeps
    the expected number of shared places at the threshold at one."""
    first = W.mix(path)
    again = np.flatnonzero((W.mix(path + np.uint64(7)) >> np.uint64(40)).astype(float) / (1 << 24) < 1 / similarity - 1)
    row = np.concatenate([np.arange(len(path)), again])
    place = np.concatenate([first % np.uint64(PLACES), (first[again] + np.uint64(1) + (first[again] >> np.uint64(32)) % np.uint64(PLACES - 1)) % np.uint64(PLACES)])
    value = sketch[row, place.astype(np.int64)].astype(np.uint64)
    return row, W.mix(path[row] ^ W.mix(value * np.uint64(PLACES) + place + np.uint64(1)))


def _first_buckets(batches, runs: int, similarity: float):
    for batch in batches:
        sketch, ids = _sketch_rows(batch.column("sketch")), batch.column("id").to_numpy(zero_copy_only=False)
        for run in range(runs):
            start = W.mix(np.full(len(ids), run + 1, np.uint64))
            row, path = _split(start, sketch, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(ids[row])], ["path", "id"])


def _next_buckets(batches, similarity: float):
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        path = batch.column("path").to_numpy(zero_copy_only=False).view(np.uint64)
        row, path = _split(path, _sketch_rows(batch.column("sketch")), similarity)
        yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(ids[row])], ["path", "id"])


def _compare_buckets(batches, least: int):
    """Links between a bucket's texts whose sketches agree in ``least`` places or more."""
    for batch in batches:
        members = batch.column("members")
        at = members.offsets.to_numpy() - members.offsets[0].as_py()
        ids = members.flatten().field("id").to_numpy(zero_copy_only=False)
        sketch = _sketch_rows(members.flatten().field("sketch"))
        a, b = [], []
        for k in range(1, int(np.diff(at).max(initial=1))):  # rows k apart in the same bucket
            i = W.spread(at[:-1], np.maximum(np.diff(at) - k, 0))
            for part in np.array_split(i, len(i) // 100_000 + 1):
                same = part[np.count_nonzero(sketch[part] == sketch[part + k], axis=1) >= least]
                a.append(same)
                b.append(same + k)
        if a:
            root = local_components(len(ids), np.concatenate(a), np.concatenate(b))
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _runs(similarity: float, recall: float) -> int:
    """Runs that find a pair at the threshold with probability ``recall``, though its buckets are split to the end."""
    places = np.arange(PLACES + 1)
    ways = np.array([math.comb(PLACES, k) for k in places], float)
    chance = ways * similarity ** places * (1 - similarity) ** (PLACES - places)  # of so many equal places
    together, again = np.ones(PLACES + 1), 1 / similarity - 1
    for _ in range(DEPTH + 1):
        apart = 1 - places / PLACES * together
        together = 1 - (1 - again) * apart - again * apart ** 2
    runs = 1
    while chance @ (1 - together) ** runs > 1 - recall:
        runs += 1
    return runs


def _candidates(sketches: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (a, b) that join every text to those whose sketches look similar."""
    runs = _runs(similarity, recall)
    # Four standard deviations below the threshold, so that a sketch seldom hides a similar pair.
    least = math.floor(PLACES * similarity - 4 * math.sqrt(PLACES * similarity * (1 - similarity)))
    schema = "path long, id long"
    buckets = sketches.mapInArrow(partial(_first_buckets, runs=runs, similarity=similarity), schema)
    small = links = None
    for depth in range(DEPTH + 1):
        sizes = buckets.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
        sized = buckets.join(sizes, "path").checkpoint()
        own, large = sized.where(F.col("n") <= BUCKET).select("path", "id"), sized.where(F.col("n") > BUCKET)
        small = own if small is None else small.unionByName(own)
        if large.isEmpty():
            break
        if depth == DEPTH:
            links = large.select(F.col("id").alias("a"), F.col("least").alias("b"))
        else:
            buckets = large.join(sketches, "id").select("path", "id", "sketch").mapInArrow(
                partial(_next_buckets, similarity=similarity), schema)
    compared = (small.join(sketches, "id").groupBy("path").agg(F.collect_list(F.struct("id", "sketch")).alias("members"))
                .select("members").mapInArrow(partial(_compare_buckets, least=least), "a long, b long"))
    return compared if links is None else compared.unionByName(links)


def _sets(batches, size: int):
    """The distinct shingles of each text, sorted."""
    for rows in W.slices(batches):
        found = W.split(rows.column("text"))
        shingle, begins = W.shingles(W.hashes(found.data, found.start, found.end), found.first, size)
        sets = [np.unique(shingle[i:j]).view(np.int64) for i, j in zip(begins[:-1], begins[1:])]
        at = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            rows.column("id"), rows.column("component"), rows.column("copies"),
            pa.ListArray.from_arrays(at, pa.array(np.concatenate(sets)))], ["id", "component", "copies", "items"])


def _compare_sets(batches, similarity: float):
    """Exact links inside a block of texts, or between two blocks."""
    for batch in batches:
        left, right, members = batch.column("i").to_pylist(), batch.column("j").to_pylist(), batch.column("members")
        for k in range(batch.num_rows):
            own = members[k].values
            ids = own.field("id").to_numpy(zero_copy_only=False)
            copies = own.field("copies").to_numpy(zero_copy_only=False)
            block = own.field("block").to_numpy(zero_copy_only=False)
            sizes = own.field("items").value_lengths().to_numpy(zero_copy_only=False)
            item = np.unique(own.field("items").flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(len(ids)), sizes)
            a, b = np.flatnonzero(block == left[k]), np.flatnonzero(block == right[k])
            common = np.zeros((len(a), len(b)), np.float32)
            # Only items of two texts or more can be common; take them in runs of columns.
            shared = np.cumsum(item[2] > 1) - 1
            keep = item[2][item[1]] > 1
            row, column = row[keep], shared[item[1][keep]]
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            width = max(1, 16_000_000 // len(ids))
            for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                i, j = np.searchsorted(column, [start, start + width])
                table = np.zeros((len(ids), min(width, int(column[-1]) + 1 - start)), np.float32)
                table[row[i:j], column[i:j] - start] = 1
                common += table[a] @ table[b].T
            link = common >= similarity * (sizes[a][:, None] + sizes[b][None, :] - common) - 1e-6
            if left[k] == right[k]:
                np.fill_diagonal(link, False)
            n = np.zeros(len(ids), np.int64)
            n[a] = link @ copies[b]
            if left[k] != right[k]:
                n[b] = copies[a] @ link
            i, j = np.nonzero(link)
            root = local_components(len(ids), a[i], b[j])
            linked = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(n[linked]), pa.array(ids[root[linked]])], ["id", "n", "root"])


def near_copies(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99, size: int = W.SHINGLE) -> DataFrame:
    """For each document (doc_id, text): its group of near copies and its number of links.

    Two documents are linked when their sets of ``size``-word shingles have a Jaccard similarity
    of ``similarity`` or more. Returns doc_id, class_id (smallest doc_id with the same words in
    the same order), n_links (other documents linked directly, copies included) and component_id
    (smallest doc_id reachable over links, its own included). A pair at the threshold is found
    with probability ``recall`` at least; pairs found have the stated similarity exactly.

    Documents without words (null, empty, only punctuation) link with nothing. Rows without a
    doc_id are left out. Rows that repeat a doc_id count as copies and give a row each. Other
    columns are not read; an empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = docs.mapInArrow(partial(_sketches, size=size), "doc_id long, one long, two long, sketch binary").checkpoint()
    classes = described.groupBy("one", "two").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.any_value("sketch").alias("sketch")).checkpoint()
    sketches = classes.select("id", "sketch")
    groups = components(_candidates(sketches, similarity, recall))
    members = groups.join(classes.select("id", "copies"), "id")
    texts = members.join(docs.withColumnRenamed("doc_id", "id"), "id").dropDuplicates(["id"])
    sets = texts.select("id", "component", "copies", "text").mapInArrow(
        partial(_sets, size=size), "id long, component long, copies long, items array<long>").checkpoint()
    blocks = sets.groupBy("component").agg(F.ceil(F.sum(F.size("items")) / BLOCK).cast("int").alias("blocks"))
    placed = sets.join(blocks, "component").withColumn("block", F.pmod(F.hash("id"), "blocks"))
    pairs = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .agg(F.collect_list(F.struct("id", "copies", "block", "items")).alias("members")))
    found = pairs.select("i", "j", "members").mapInArrow(
        partial(_compare_sets, similarity=similarity), "id long, n long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    linked = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = (classes.select("one", "two", "id", "copies").join(links, "id", "left").join(linked, "id", "left")
              .select("one", "two", F.col("id").alias("class_id"), F.coalesce("component", "id").alias("component_id"),
                      (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    with_words = (described.select("doc_id", "one", "two").join(result, ["one", "two"]).groupBy("doc_id")
                  .agg(F.min(F.struct("component_id", "class_id", "n_links")).alias("own")))
    return docs.select("doc_id").join(with_words, "doc_id", "left").select(
        "doc_id", F.coalesce("own.class_id", "doc_id").alias("class_id"),
        F.coalesce("own.n_links", F.lit(0)).alias("n_links"),
        F.coalesce("own.component_id", "doc_id").alias("component_id"))
