"""Checks on the landed logs: partition extents, repeated landings, late records,
consumer-group positions and lag, and archive-versus-live reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.operators.scans import prior_max
from firstseen.sources.records import POSITION


def partition_extents(records: DataFrame) -> DataFrame:
    """Per topic partition: first offset, next offset, distinct offsets and time range."""
    return (records.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start_offset"),
        (F.max("offset") + 1).alias("log_end_offset"),
        F.count_distinct("offset").alias("records"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"))
        .select("topic", "partition", "log_start_offset", "log_end_offset",
                F.col("records").cast("long"), "min_timestamp", "max_timestamp"))


def offset_duplicates(stored: DataFrame) -> DataFrame:
    """Positions held by two or more stored rows, with the number of copies."""
    return (stored.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def out_of_order_records(records: DataFrame) -> DataFrame:
    """Records whose time is earlier than the greatest time among lower offsets of their partition.

    A running maximum along each partition's offsets, computed in range-cut runs
    so that one very large partition is spread over many tasks.
    """
    with_prior = prior_max(records.select(*POSITION, "timestamp"), ["topic", "partition"], ["offset"],
                           "timestamp", "prior_max")
    late = with_prior.filter(F.col("timestamp") < F.col("prior_max"))
    return late.select(*POSITION, "timestamp", "prior_max",
                       (F.unix_millis("prior_max") - F.unix_millis("timestamp")).alias("delay_ms"))


def group_positions(commits: DataFrame) -> DataFrame:
    """Each group's current committed position per topic partition.

    The current commit has the greatest commit_time, ties going to the greater
    offset; commits counts distinct rows. One aggregation, combined map-side.
    """
    distinct_rows = commits.dropDuplicates()
    latest = distinct_rows.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("_latest"),
        F.count(F.lit(1)).alias("commits"))
    return latest.select("group_id", "topic", "partition",
                         F.col("_latest.committed_offset").alias("committed_offset"),
                         F.col("_latest.commit_time").alias("commit_time"),
                         F.col("commits").cast("long"))


def consumer_lag(positions: DataFrame, extents: DataFrame) -> DataFrame:
    """How far each group's position trails each partition's log end, and whether it is valid."""
    j = positions.join(extents.select("topic", "partition", "log_start_offset", "log_end_offset"),
                       ["topic", "partition"])
    in_range = ((F.col("log_start_offset") <= F.col("committed_offset"))
                & (F.col("committed_offset") <= F.col("log_end_offset")))
    position = F.when(in_range, F.col("committed_offset")).otherwise(F.col("log_start_offset"))
    return j.select("group_id", "topic", "partition", "committed_offset", "log_start_offset",
                    "log_end_offset", in_range.alias("in_range"),
                    (F.col("log_end_offset") - position).alias("lag"))


def start_positions(positions: DataFrame, extents: DataFrame) -> DataFrame:
    """Per partition of the log, the offset a fresh start reads from.

    The group's committed offset when it lies within [log start, log end],
    otherwise the log start (also when the group never committed).
    """
    j = extents.select("topic", "partition", "log_start_offset", "log_end_offset").join(
        positions.select("topic", "partition", "committed_offset"), ["topic", "partition"], "left")
    valid = ((F.col("committed_offset") >= F.col("log_start_offset"))
             & (F.col("committed_offset") <= F.col("log_end_offset")))
    start = F.when(valid, F.col("committed_offset")).otherwise(F.col("log_start_offset"))
    return j.select("topic", "partition", start.alias("start_offset"))


def archive_reconciliation(archive_raw: DataFrame, live_raw: DataFrame) -> DataFrame:
    """Per topic partition: positions in the archive only, live only, both, and both but differing.

    Live bytes are read as UTF-8 with invalid bytes replaced (as the export
    does) and times compared in whole milliseconds. Keys and values are compared
    by digest, so no payload is shuffled; copies of a position count once. One
    full outer join on the position, which spreads evenly over tasks.
    """
    def digest(column):
        return F.md5(F.make_valid_utf8(F.col(column).cast("string")))

    a, live = (rows.select(*POSITION, digest("key").alias(f"{side}_key"), digest("value").alias(f"{side}_value"),
                           F.unix_millis("timestamp").alias(f"{side}_ms"), F.lit(True).alias(f"in_{side}")).distinct()
               for side, rows in (("a", archive_raw), ("l", live_raw)))
    j = a.join(live, POSITION, "full_outer")
    both = F.col("in_a").isNotNull() & F.col("in_l").isNotNull()
    differs = (~F.col("a_key").eqNullSafe(F.col("l_key")) | ~F.col("a_value").eqNullSafe(F.col("l_value"))
               | (F.col("a_ms") != F.col("l_ms")))
    return (j.groupBy("topic", "partition").agg(
        F.sum(F.when(F.col("in_a").isNotNull() & F.col("in_l").isNull(), 1).otherwise(0)).alias("archive_only"),
        F.sum(F.when(F.col("in_l").isNotNull() & F.col("in_a").isNull(), 1).otherwise(0)).alias("live_only"),
        F.sum(F.when(both, 1).otherwise(0)).alias("both"),
        F.sum(F.when(both & differs, 1).otherwise(0)).alias("mismatched"))
        .select("topic", "partition", *[F.col(c).cast("long") for c in
                                        ("archive_only", "live_only", "both", "mismatched")]))


def missing_from_archive(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Live records at positions that the archive lacks, in the archive's text form.

    Times are whole milliseconds, rounded down; each invalid part of a key or value becomes U+FFFD.
    """
    lacking = live.join(archive.select(*POSITION), POSITION, "left_anti")
    return lacking.select(*POSITION, F.unix_millis("timestamp").alias("timestamp_ms"),
                          *[F.make_valid_utf8(F.col(c).cast("string")).alias(c) for c in ("key", "value")]).distinct()


# Expected-result SQL (DuckDB, tables as views under their names) for the landing checks.
PARTITION_EXTENTS_SQL = """
SELECT topic, "partition", min("offset") AS log_start_offset, max("offset") + 1 AS log_end_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       timezone('UTC', min("timestamp")) AS min_timestamp, timezone('UTC', max("timestamp")) AS max_timestamp
FROM topic_records
GROUP BY topic, "partition"
"""

OFFSET_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS copies
FROM topic_records
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

OUT_OF_ORDER_RECORDS_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records
), prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM records
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', prior_max) AS prior_max,
       epoch_ms(prior_max) - epoch_ms("timestamp") AS delay_ms
FROM prior
WHERE "timestamp" < prior_max
"""

GROUP_POSITIONS_SQL = """
WITH commits AS (SELECT DISTINCT * FROM group_offsets)
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
       timezone('UTC', max(commit_time)) AS commit_time,
       CAST(count(*) AS BIGINT) AS commits
FROM commits
GROUP BY group_id, topic, "partition"
"""

CONSUMER_LAG_SQL = """
WITH commits AS (SELECT DISTINCT * FROM group_offsets),
positions AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM commits GROUP BY group_id, topic, "partition"
), extents AS (
  SELECT topic, "partition", min("offset") AS log_start_offset, max("offset") + 1 AS log_end_offset
  FROM topic_records GROUP BY topic, "partition"
)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.log_start_offset, e.log_end_offset,
       (e.log_start_offset <= p.committed_offset AND p.committed_offset <= e.log_end_offset) AS in_range,
       e.log_end_offset - CASE WHEN e.log_start_offset <= p.committed_offset
                                AND p.committed_offset <= e.log_end_offset
                               THEN p.committed_offset ELSE e.log_start_offset END AS lag
FROM positions p JOIN extents e USING (topic, "partition")
"""


def late_record_windows(records: DataFrame, configs) -> DataFrame:
    """Per topic and window: records, and those that arrived after their partition had moved on.

    A record is late for its window when a lower offset of the same partition
    already fell in a later window: a live monitor would have published that
    later window first, so the late record changes a total after the fact. The
    running maximum of window ends along each partition's offsets comes from
    range-cut runs, so a very large partition is spread over many tasks.
    Columns: topic, window_end, records, late, late_share.
    """
    from firstseen.operators.windows import with_window_end

    windowed = with_window_end(records.select(*POSITION, "timestamp"), configs)
    with_prior = prior_max(windowed, ["topic", "partition"], ["offset"], "window_end", "_prior_end")
    late = F.col("window_end") < F.col("_prior_end")
    per_window = with_prior.groupBy("topic", "window_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late"))
    return per_window.select("topic", "window_end", F.col("records").cast("long"), F.col("late").cast("long"),
                             (F.col("late") / F.col("records")).cast("double").alias("late_share"))
