"""Near-duplicate vectors through a pivot-permutation index.

Reference points (pivots) are drawn from the vectors and thinned, so that a dense group has few of
its own and its vectors share them. Each vector is described by its nearest pivots in order and
stands in their inverted lists. Two vectors that share enough pivots are
compared exactly, in the list of the first pivot they share, so each pair counts once. Lists are
worked through in blocks, and only counts and group links leave a task.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.llm.groups import components, local_components

NEAREST = 12   # pivots that describe a vector
SHARED = 2    # pivots that two vectors share to be compared
BLOCK = 2000  # vectors of a list that meet at once


def _thinned(pivots: np.ndarray, cosine: float) -> np.ndarray:
    """The pivots without those that have a cosine of ``cosine`` or more with one kept before."""
    kept, n = np.zeros_like(pivots), 0
    for own in pivots:
        if not n or (kept[:n] @ own).max() < cosine:
            kept[n] = own
            n += 1
    return kept[:n]


def _describe(batches, pivots: np.ndarray, nearest: int):
    """Each vector with its nearest pivots, nearest first."""
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        found: list = [None] * len(vectors)
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):  # vectors of another length use the components they have
            rows = np.flatnonzero(sizes == size)
            table = np.array([vectors[r] for r in rows])
            width = min(size, pivots.shape[1])
            near = -(table[:, :width] @ pivots[:, :width].T)
            few = np.argpartition(near, nearest - 1, axis=1)[:, :nearest] if nearest < len(pivots) else np.tile(np.arange(len(pivots)), (len(rows), 1))
            order = np.take_along_axis(few, np.argsort(np.take_along_axis(near, few, axis=1), axis=1, kind="stable"), axis=1)
            for r, own in zip(rows.tolist(), order.tolist()):
                found[r] = own
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copies"), batch.column("vector"), pa.array(found, pa.list_(pa.int32()))],
            ["id", "copies", "vector", "pivots"])


def _holds(pivots: np.ndarray, among: np.ndarray) -> np.ndarray:
    """1 where a row holds a pivot of ``among`` (sorted), else 0."""
    table = np.zeros((len(pivots), len(among)), np.float32)
    row, place = np.nonzero(np.isin(pivots, among))
    table[row, np.searchsorted(among, pivots[row, place])] = 1
    return table


def _compare(batches, cosine: float, shared: int):
    """For vectors of a list: how many they link to here, and the smallest row they reach."""
    for batch in batches:
        lists, left, right = (batch.column(k).to_pylist() for k in ("pivot", "i", "j"))
        for row, (pivot, i, j) in enumerate(zip(lists, left, right)):
            own = batch.column("members")[row].values
            ids, copies, block = (own.field(k).to_numpy(zero_copy_only=False) for k in ("id", "copies", "block"))
            vectors = own.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            pivots = own.field("pivots").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
            link = units[a] @ units[b].T >= cosine
            if i == j:
                link = np.triu(link, 1)
            # Only rows that link need their pivots compared, as tables of rows and pivots.
            rows, columns = np.flatnonzero(link.any(axis=1)), np.flatnonzero(link.any(axis=0))
            link, a, b = link[np.ix_(rows, columns)], a[rows], b[columns]
            common = np.intersect1d(pivots[a], pivots[b])
            one, two = _holds(pivots[a], common), _holds(pivots[b], common)
            link &= one @ two.T >= shared
            before = np.searchsorted(common, pivot)
            link &= one[:, :before] @ two[:, :before].T == 0
            x, y = np.nonzero(link)
            x, y = a[x], b[y]
            n = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
            root = local_components(len(ids), x, y)
            linked = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(n[linked].astype(np.int64)), pa.array(ids[root[linked]])], ["id", "n", "root"])


def near_vectors(vectors: DataFrame, cosine: float = 0.9, nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """Links between rows of ``vectors`` (vec_id, embedding) of cosine ``cosine`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable over links, its own included). Every link found has the stated cosine in double
    precision; a pair that shares fewer than ``shared`` of ``nearest`` pivots is not found. The
    index is fitted on a sample of four times the square root of the number of distinct vectors,
    less those near another of the sample; all vectors are indexed and all are queries.

    Vectors that are null, empty or zero, or hold a null or a non-finite component, link with
    nothing, and vectors of different lengths do not link. Rows without a vec_id are left out;
    repeated rows count as copies and give a row each. Other columns are not read; an empty table
    gives an empty result.
    """
    vectors = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = "size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    classes = (vectors.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
               .select("id", "copies", "vector").checkpoint())
    n = classes.count()
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(4 * math.isqrt(n) + 1).select("vector").collect()
    width = max((len(r[0]) for r in sample), default=1)
    pivots = np.array([r[0] + [0.0] * (width - len(r[0])) for r in sample]).reshape(-1, width)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)
    # Twice the squared distance of a link, so that groups just too wide to link throughout are thinned too.
    pivots = _thinned(pivots, 2 * cosine - 1)
    described = classes.mapInArrow(partial(_describe, pivots=pivots, nearest=nearest),
                                   "id long, copies long, vector array<double>, pivots array<int>")
    listed = described.withColumn("pivot", F.explode("pivots")).withColumn("size", F.size("vector"))
    # One row for each pivot and vector length.
    sizes = described.select(F.explode("pivots").alias("pivot"), F.size("vector").alias("size")).groupBy("pivot", "size").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = listed.join(sizes, ["pivot", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .groupBy("pivot", "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
           .agg(F.collect_list(F.struct("id", "copies", "block", "vector", "pivots")).alias("members")))
    found = met.select("pivot", "i", "j", "members").mapInArrow(
        partial(_compare, cosine=cosine, shared=min(shared, len(pivots))), "id long, n long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    linked = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = classes.join(links, "id", "left").join(linked, "id", "left").select(
        "vector", F.coalesce("component", "id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    return vectors.withColumn("vector", F.when(F.expr(usable), F.col("vector"))).join(result, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
