"""Reports on keys and repetition, built on keyed records.

Each function takes keyed records (one row per position with msg_key) and
returns a small report. Aggregations combine on the map side, so a hot key
costs one row per task before any shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstseen import NON_UNIQUE, UNIQUE, UNPARSED
from firstseen.operators.labels import readable
from firstseen.operators.windows import window_counts_from_labels


def key_counts(keyed: DataFrame) -> DataFrame:
    """Records per topic and readable key."""
    return readable(keyed).groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("records"))


def top_repeated_keys(keyed: DataFrame, k: int = 20) -> DataFrame:
    """Each topic's k most repeated readable keys; ties go to the key whose UTF-8 bytes sort first.

    Two levels, so no task ranks all keys of a topic: per-key counts (map-side
    combined) are spread over hash buckets of the key, each bucket keeps its own
    top k, and only those k rows per bucket are ranked per topic.
    """
    counts = key_counts(keyed)
    buckets = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("records").desc(), F.col("msg_key").cast("binary")]
    bucketed = counts.withColumn("_bucket", F.pmod(F.xxhash64("msg_key"), F.lit(buckets)))
    local = (bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_bucket").orderBy(*order)))
             .filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)).cast("int"))
    return (ranked.filter(F.col("rank") <= k)
            .select("topic", "rank", "msg_key", F.col("records").cast("long")))


def repeat_histogram(keyed: DataFrame) -> DataFrame:
    """Per topic and repeat count, the number of readable keys carried by exactly that many records."""
    return (key_counts(keyed).groupBy("topic", "records")
            .agg(F.count(F.lit(1)).alias("keys")))


def duplicate_rate_by_window(labelled: DataFrame, configs) -> DataFrame:
    """Per topic and window: readable records, non_unique records and their ratio."""
    counts = window_counts_from_labels(labelled.filter(F.col("label") != UNPARSED), configs)
    per_window = counts.groupBy("topic", "window_end").agg(
        F.sum("n").alias("readable"),
        F.sum(F.when(F.col("type") == NON_UNIQUE, F.col("n")).otherwise(0)).alias("non_unique"))
    return per_window.select("topic", "window_end", F.col("readable").cast("long"),
                             F.col("non_unique").cast("long"),
                             (F.col("non_unique") / F.col("readable")).cast("double").alias("rate"))


def key_collisions(keyed_with_components: DataFrame) -> DataFrame:
    """Readable keys reached by two or more distinct component lists (':' is not escaped)."""
    r = readable(keyed_with_components)
    per_variant = r.groupBy("topic", "msg_key", "components").agg(F.count(F.lit(1)).alias("c"))
    per_key = per_variant.groupBy("topic", "msg_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("c").alias("records"))
    return (per_key.filter(F.col("variants") > 1)
            .select("topic", "msg_key", F.col("variants").cast("long"), F.col("records").cast("long")))


@F.pandas_udf(T.StringType())
def normal_key(components: pd.Series) -> pd.Series:
    """Components in NFC form, stripped of surrounding white space, lower-cased, joined by ':'.

    Unicode normalisation has no built-in Spark function, so this small helper
    runs vectorised over Arrow batches, only on readable records.
    """
    return components.map(lambda parts: ":".join(
        unicodedata.normalize("NFC", p).strip().lower() for p in parts))


def near_duplicate_keys(keyed_with_components: DataFrame) -> DataFrame:
    """Normalised keys shared by two or more distinct exact keys, with the keys and their records."""
    r = readable(keyed_with_components).withColumn("normal_key", normal_key(F.col("components")))
    per_key = r.groupBy("topic", "normal_key", "msg_key").agg(F.count(F.lit(1)).alias("c"))
    grouped = per_key.groupBy("topic", "normal_key").agg(
        F.collect_list(F.col("msg_key").cast("binary")).alias("_keys"),
        F.sum("c").alias("records"), F.count(F.lit(1)).alias("_n"))
    return (grouped.filter(F.col("_n") > 1)
            .select("topic", "normal_key",
                    F.transform(F.array_sort("_keys"), lambda b: b.cast("string")).alias("keys"),
                    F.col("records").cast("long")))


def totals_check(monitor_rows: DataFrame, keyed: DataFrame) -> DataFrame:
    """Check published totals against order-free laws, one row per monitored topic."""
    last = (monitor_rows.groupBy("topic").pivot("type", [UNIQUE, NON_UNIQUE, UNPARSED])
            .agg(F.max_by("amount", "window_end")))
    prev = Window.partitionBy("topic", "type").orderBy("window_end")
    falls = (monitor_rows.withColumn("_prev", F.lag("amount").over(prev))
             .groupBy("topic").agg(F.sum(F.when(F.col("amount") < F.col("_prev"), 1).otherwise(0)).alias("_falls")))
    facts = keyed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(F.col("msg_key") != UNPARSED, F.col("msg_key"))).alias("distinct_keys"))
    j = facts.join(last, "topic").join(falls, "topic")
    j = j.fillna(0, [UNIQUE, NON_UNIQUE, UNPARSED])
    return j.select(
        "topic", F.col("records").cast("long"),
        F.col(UNIQUE).cast("long").alias(UNIQUE), F.col(NON_UNIQUE).cast("long").alias(NON_UNIQUE),
        F.col(UNPARSED).cast("long").alias(UNPARSED), F.col("distinct_keys").cast("long"),
        ((F.col(UNIQUE) + F.col(NON_UNIQUE) + F.col(UNPARSED)) == F.col("records")).alias("sums_ok"),
        (F.col(UNIQUE) == F.col("distinct_keys")).alias("unique_ok"),
        (F.col("_falls") == 0).alias("monotone_ok"))


def key_lifetimes(keyed: DataFrame) -> DataFrame:
    """How long readable keys keep recurring: keys per topic and lifetime bucket.

    A key's lifetime is the time from its first to its last record; buckets are
    powers of two in seconds (bucket b holds lifetimes in [2^b - 1, 2^(b+1) - 1)
    seconds, bucket 0 keys seen within one second). Per-key extremes come from a
    map-side combined aggregation; the histogram is tiny.
    """
    per_key = readable(keyed).groupBy("topic", "msg_key").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    seconds = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000)
    bucket = F.floor(F.log2(seconds + 1)).cast("int")
    return (per_key.filter(F.col("_first").isNotNull())
            .groupBy("topic", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("keys"))
            .select("topic", "bucket", (F.pow(F.lit(2), F.col("bucket")) - 1).cast("long").alias("min_seconds"),
                    F.col("keys").cast("long")))
