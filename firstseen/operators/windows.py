"""Tumbling windows of label counts and the cumulative totals the monitor publishes.

Windows are epoch-aligned and half-open: a record with time t falls in
[k*W, (k+1)*W) seconds after 1970-01-01 00:00 UTC and is reported at that
window's end. A label with no records in a window has no row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstseen import LATEST_TIME, NON_UNIQUE, UNIQUE, UNPARSED
from firstseen.sources.settings import TopicConfig


def window_end(ts: Column, seconds: Column) -> Column:
    """End of the epoch-aligned window of ``seconds`` holding ``ts`` (exact integer arithmetic)."""
    micros = F.unix_micros(ts)
    width = seconds.cast("long") * F.lit(1_000_000)
    start = micros - F.pmod(micros, width)
    return F.timestamp_micros(start + width)


def emit_seconds_column(configs: list[TopicConfig]) -> Column:
    """Per-record window length taken from its topic's settings."""
    expr = None
    by_width: dict[int, list[str]] = {}
    for c in configs:
        by_width.setdefault(int(c.emit_seconds), []).append(c.topic)
    for width, topics in by_width.items():
        cond = F.col("topic").isin(topics)
        expr = F.when(cond, F.lit(width)) if expr is None else expr.when(cond, F.lit(width))
    return expr


def with_window_end(keyed: DataFrame, configs: list[TopicConfig]) -> DataFrame:
    """Add ``window_end``: the end of the record's window of its topic's emit interval."""
    return keyed.withColumn("window_end", window_end(F.col("timestamp"), emit_seconds_column(configs)))


def window_label_counts(keyed: DataFrame, configs: list[TopicConfig]) -> DataFrame:
    """Count each topic's labelled records per window without labelling single records.

    1. Count records per (topic, msg_key, window): map-side combined, so a hot
       key shrinks to one row per window and task before the shuffle.
    2. A key's unique record lies in its earliest window: a window over those
       counts per key (at most one row per window for any key) marks it.
    3. Per window, unique is the number of keys first seen there, non_unique
       the other readable records and unparsed the sentinel records.
    One pass over the records: the parse and the first shuffle happen once.
    Columns: topic, window_end, type, n (only n > 0).
    """
    windowed = with_window_end(keyed, configs)
    per_key_window = (windowed.groupBy("topic", "msg_key", "window_end")
                      .agg(F.count(F.lit(1)).alias("c")))
    # Records without a time fall in a window without an end, published after all others.
    ordered_end = F.coalesce(F.col("window_end"), F.lit(LATEST_TIME).cast("timestamp"))
    first_window = F.min(ordered_end).over(Window.partitionBy("topic", "msg_key"))
    marked = per_key_window.withColumn("_first", ordered_end == first_window)
    readable = F.col("msg_key") != UNPARSED
    per_window = marked.groupBy("topic", "window_end").agg(
        F.sum(F.when(readable & F.col("_first"), 1).otherwise(0)).alias("_unique"),
        F.sum(F.when(readable, F.col("c")).otherwise(0)).alias("_readable"),
        F.sum(F.when(~readable, F.col("c")).otherwise(0)).alias("_unparsed"))
    typed = per_window.select("topic", "window_end", F.explode(F.array(
        F.struct(F.lit(UNIQUE).alias("type"), F.col("_unique").alias("n")),
        F.struct(F.lit(NON_UNIQUE).alias("type"), (F.col("_readable") - F.col("_unique")).alias("n")),
        F.struct(F.lit(UNPARSED).alias("type"), F.col("_unparsed").alias("n")),
    )).alias("t"))
    return (typed.select("topic", "window_end", "t.type", F.col("t.n").cast("long").alias("n"))
            .filter(F.col("n") > 0))


def window_counts_from_labels(labelled: DataFrame, configs: list[TopicConfig]) -> DataFrame:
    """Count already-labelled records per (topic, window, label)."""
    return (with_window_end(labelled, configs)
            .groupBy("topic", "window_end", F.col("label").alias("type"))
            .agg(F.count(F.lit(1)).alias("n")))


def cumulative(counts: DataFrame, order: str = "window_end") -> DataFrame:
    """Add ``amount``: the label's running total over windows ending at or before this one."""
    w = (Window.partitionBy("topic", "type").orderBy(F.col(order).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("amount", F.sum("n").over(w).cast("long"))
