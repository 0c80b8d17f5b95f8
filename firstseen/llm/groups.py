"""Connected groups of linked rows, over the cluster and inside one batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Columns id and component, the smallest id reachable over ``links`` (columns a and b).

    Alternates two steps until nothing changes: every row passes its larger neighbours, then its
    smaller ones, on to its smallest neighbour. Smallest neighbours are found by a combined
    aggregation, so a row with very many links is no burden to one task. Ids without a link to
    another id are not returned; links with a null end are ignored.
    """
    links = _down(links.select("a", "b")).checkpoint()
    seen = _mark(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _down(moved.unionByName(least.withColumnRenamed("least", "b"))).checkpoint()
        now = _mark(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first())


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n - 1 linked in pairs, the smallest row each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        now = label.copy()
        np.minimum.at(now, a, low)
        np.minimum.at(now, b, low)
        np.minimum.at(now, label[a], low)
        np.minimum.at(now, label[b], low)
        now = now[now]
        if (now == label).all():
            return label
        label = now
