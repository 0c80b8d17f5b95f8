"""Uniqueness labels and running counts per message key.

A record is ``unique`` when it is the first record of its topic carrying its
message key, ``non_unique`` when a record of that key came before it, and
``unparsed`` when its key is the sentinel. "First" follows arrival order:
record time, then partition, then offset.

All operators here are skew-safe. A single key may hold a large share of a
topic (a re-sent release, or every unparsed record), so nothing groups all
records of one key into one task: first records are found with a partial
(map-side combined) aggregation and matched back by record position, and the
per-record running count ranks records after a range partitioning that splits
a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstseen import LATEST_TIME, NON_UNIQUE, UNIQUE, UNPARSED
from firstseen.sources.records import POSITION


def latest_time():
    """A time after every real record time; records without a time sort there."""
    return F.lit(LATEST_TIME).cast("timestamp")


def arrival_struct():
    """Arrival order as one comparable value: record time (missing last), partition, offset."""
    return F.struct(F.coalesce(F.col("timestamp"), latest_time()).alias("_order"),
                    "partition", "offset", "timestamp")


def readable(keyed: DataFrame) -> DataFrame:
    """Keyed records whose key is readable (not the sentinel)."""
    return keyed.filter(F.col("msg_key") != UNPARSED)


def key_stats(keyed: DataFrame) -> DataFrame:
    """Per topic and readable key: its first record, last time and record count.

    Columns: topic, msg_key, first_partition, first_offset, first_timestamp,
    last_timestamp, records.
    """
    agg = (readable(keyed)
           .groupBy("topic", "msg_key")
           .agg(F.min(arrival_struct()).alias("_first"),
                F.max("timestamp").alias("last_timestamp"),
                F.count(F.lit(1)).alias("records")))
    return agg.select("topic", "msg_key",
                      F.col("_first.partition").alias("first_partition"),
                      F.col("_first.offset").alias("first_offset"),
                      F.col("_first.timestamp").alias("first_timestamp"),
                      "last_timestamp", "records")


def label_column(first_flag) -> F.Column:
    """unparsed for the sentinel key, unique where ``first_flag`` holds, else non_unique."""
    return (F.when(F.col("msg_key") == UNPARSED, F.lit(UNPARSED))
            .when(first_flag, F.lit(UNIQUE))
            .otherwise(F.lit(NON_UNIQUE)))


def classify(keyed: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Add ``label`` to keyed records (one row per position).

    The first record of each key is found by aggregation and joined back on its
    position, which spreads evenly over tasks whatever the key skew.
    """
    stats = stats if stats is not None else key_stats(keyed)
    firsts = stats.select("topic",
                          F.col("first_partition").alias("partition"),
                          F.col("first_offset").alias("offset"),
                          F.lit(True).alias("_is_first"))
    joined = keyed.join(firsts, POSITION, "left")
    return joined.withColumn("label", label_column(F.col("_is_first").isNotNull())).drop("_is_first")


def link_to_first(keyed: DataFrame) -> DataFrame:
    """Non-unique records with the position of their key's first record.

    Built on the range-cut runs of ``running_count``, so every join is on
    (key, run) and a hot key is spread over as many tasks as it has runs.
    """
    numbered = running_count(readable(keyed), with_first=True)
    return numbered.filter(F.col("occurrence") > 1)


def running_count(keyed: DataFrame, partitions: int | None = None, with_first: bool = False) -> DataFrame:
    """Add ``occurrence``: the 1-based position of each record among its topic's records with the same key.

    Records are range-partitioned and sorted on (topic, msg_key, arrival), so a
    hot key is cut into contiguous runs over many tasks. Each run is numbered
    locally; the records of the same key in earlier runs come from a small
    per-(key, run) aggregate with a running sum, joined back on (key, run).
    With ``with_first`` each record also gets ``first_partition`` and
    ``first_offset`` of its key's first record. Needs the session's checkpoint
    folder.
    """
    order = [F.col("topic"), F.col("msg_key"), F.col("timestamp").asc_nulls_last(),
             F.col("partition"), F.col("offset")]
    spark = keyed.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = (keyed.repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .withColumn("_run", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id()))
    # Run and row ids depend on how rows were cut into tasks; materialise them
    # once (a reliable checkpoint in the shared checkpoint folder) so that both
    # uses below, and any recomputation after a lost executor, see the same ids.
    runs = runs.checkpoint(eager=True)
    per_run = (runs.groupBy("topic", "msg_key", "_run")
               .agg(F.min("_row").alias("_row0"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("topic", "msg_key").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    per_run = per_run.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = runs.join(per_run.select("topic", "msg_key", "_run", "_row0", "_before"),
                       ["topic", "msg_key", "_run"])
    occurrence = (F.col("_row") - F.col("_row0") + 1 + F.col("_before")).cast("long")
    counted = joined.withColumn("occurrence", occurrence)
    if with_first:
        # The first row of each run is known; a key's first record is the first row of
        # its earliest run. Spread over the key's runs by a window on that small table,
        # it joins back on (key, run) like the counts did.
        heads = counted.filter(F.col("_row") == F.col("_row0")).select(
            "topic", "msg_key", "_run", "partition", "offset")
        key_runs = Window.partitionBy("topic", "msg_key").orderBy("_run")
        heads = heads.select(
            "topic", "msg_key", "_run",
            F.first("partition").over(key_runs).alias("first_partition"),
            F.first("offset").over(key_runs).alias("first_offset"))
        counted = counted.join(heads, ["topic", "msg_key", "_run"])
    return counted.drop("_run", "_row", "_row0", "_before")


def label_totals(labelled: DataFrame, by: list[str]) -> DataFrame:
    """Record count per label within the given grouping columns."""
    return labelled.groupBy(*by, F.col("label").alias("type")).agg(F.count(F.lit(1)).alias("amount"))


def final_totals(keyed: DataFrame) -> DataFrame:
    """Final unique, non_unique and unparsed totals per topic, without a per-record pass.

    unique is the number of distinct readable keys, non_unique the readable
    records minus unique, unparsed the sentinel records. One aggregation by
    (topic, msg_key) with map-side combining, then a tiny one per topic.
    """
    per_key = keyed.groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("c"))
    is_sentinel = F.col("msg_key") == UNPARSED
    per_topic = per_key.groupBy("topic").agg(
        F.sum(F.when(~is_sentinel, 1).otherwise(0)).cast("long").alias(UNIQUE),
        F.sum(F.when(~is_sentinel, F.col("c") - 1).otherwise(0)).cast("long").alias(NON_UNIQUE),
        F.sum(F.when(is_sentinel, F.col("c")).otherwise(0)).cast("long").alias(UNPARSED))
    long_form = per_topic.select("topic", F.explode(F.array(
        *[F.struct(F.lit(t).alias("type"), F.col(t).alias("amount")) for t in (UNIQUE, NON_UNIQUE, UNPARSED)]
    )).alias("t")).select("topic", "t.type", "t.amount")
    return long_form.filter(F.col("amount") > 0)
