"""Approximate summaries of keys with small, fixed memory per topic.

All of them are mergeable aggregates, so each task summarises its own rows and
only the small summaries are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen import UNPARSED
from firstseen.operators.labels import readable

# log2 of the distinct-count sketch's register count: 2^16 registers give a relative
# standard error of about 0.4% (2% is five errors) in 32 kB per topic.
DISTINCT_LG_K = 16
PERCENTILES = (0.5, 0.9, 0.99, 0.999)
# Rank accuracy of the percentile sketch: rank error at most 1/accuracy of the keys.
PERCENTILE_ACCURACY = 10_000


# The most keys that Spark's frequent-items sketch tracks.
MOST_TRACKED = 1_000_000


def approx_distinct_keys(keyed: DataFrame) -> DataFrame:
    """Estimated number of distinct readable keys per topic (a mergeable HyperLogLog sketch).

    Every topic with records gets a row; one holding only unparsed records has 0.
    """
    key = F.when(F.col("msg_key") != UNPARSED, F.col("msg_key"))
    return (keyed.groupBy("topic")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, DISTINCT_LG_K)).cast("double").alias("estimate")))


def approx_top_repeated_keys(keyed: DataFrame, s: float = 0.01) -> DataFrame:
    """Keys carried by at least a share ``s`` of a topic's readable records, with estimated counts.

    A frequent-items sketch per topic tracks enough items that its count error
    stays below 5% of s*N. Keys are reported when their estimate reaches
    0.75*s*N, which includes every key at s*N or above and no key below s*N/2.
    """
    if not 0 < s < 1:
        raise ValueError("s must lie between 0 and 1")
    k = math.ceil(2 / s)
    tracked = max(10_000, math.ceil(70 / s))
    if tracked > MOST_TRACKED:
        raise ValueError(f"s must be at least {70 / MOST_TRACKED}: the sketch tracks {MOST_TRACKED} keys at most")
    per_topic = readable(keyed).groupBy("topic").agg(
        F.expr(f"approx_top_k(msg_key, {k}, {tracked})").alias("_items"),
        F.count(F.lit(1)).alias("_n"))
    items = per_topic.select("topic", "_n", F.explode("_items").alias("_i"))
    return (items.filter(F.col("_i.count") >= 0.75 * s * F.col("_n"))
            .select("topic", F.col("_i.item").alias("msg_key"),
                    F.col("_i.count").cast("double").alias("records_estimate")))


def approx_occurrence_percentiles(keyed: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """Per topic, approximate percentiles of the number of records per readable key.

    Per-key counts come from a map-side combined aggregation; their
    distribution per topic is summarised by a quantile sketch instead of a sort.
    """
    per_key = readable(keyed).groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("records"))
    ps = list(percentiles)
    q = per_key.groupBy("topic").agg(
        F.percentile_approx("records", ps, PERCENTILE_ACCURACY).alias("_q"))
    return q.select("topic", F.posexplode("_q").alias("_i", "value")).select(
        "topic", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("double"))


def sampled_duplicate_rate(keyed: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Share of repeated readable records per topic, estimated from a sample of keys.

    A key is sampled by a hash of (topic, key, seed), so every record of a
    sampled key is kept and repetition within a key is seen whole; the rate is
    (records - keys) / records over the sampled keys.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    buckets = 1 << 20
    bucket = F.pmod(F.xxhash64(F.lit(seed), "topic", "msg_key"), F.lit(buckets))
    sampled = readable(keyed).filter(bucket < F.lit(int(fraction * buckets)))
    per_key = sampled.groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("c"))
    per_topic = per_key.groupBy("topic").agg(F.sum("c").alias("sampled_records"),
                                             F.count(F.lit(1)).alias("sampled_keys"))
    return per_topic.select(
        "topic", F.lit(float(fraction)).alias("fraction"),
        F.col("sampled_records").cast("long"), F.col("sampled_keys").cast("long"),
        ((F.col("sampled_records") - F.col("sampled_keys")) / F.col("sampled_records"))
        .cast("double").alias("duplicate_rate"))
