"""Raw records: the monitor's source, read from stored topics, text archives or streams.

Every reader yields the raw-record shape

    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp

with one row per record position ``(topic, partition, offset)``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = ["topic", "partition", "offset"]
RAW_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
# Arrival order of records within a topic: record time, then partition, then offset.
ARRIVAL = ["timestamp", "partition", "offset"]
# Records that a single task may sort to find where a bounded read ends.
FEW = 10_000

TOPIC_RECORDS_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

RAW_SCHEMA = T.StructType([f for f in TOPIC_RECORDS_SCHEMA.fields if f.name in RAW_COLUMNS])


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """Read stored topic records with their declared schema (no inference)."""
    return spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived text export with its declared schema."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def _only_topics(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    topics = list(topics)
    return df.filter(F.col("topic").isin(topics))


def topic_scan(stored: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """One row per record position of the selected topics, in the raw-record shape.

    Rows stored twice at one position are copies of one record (equal in every
    column) and appear once; a distinct over the raw columns collapses them with
    a hash aggregation. Nothing is dropped for content, time or order. The topic
    filter is applied before the shuffle so it reaches the Parquet scan.
    """
    return _only_topics(stored, topics).select(*RAW_COLUMNS).distinct()


def archive_as_raw(archive: DataFrame) -> DataFrame:
    """Turn archived text rows into the raw-record shape, without collapsing copies."""
    return archive.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic", "partition", "offset",
        F.timestamp_millis("timestamp_ms").alias("timestamp"),
    )


def archive_scan(archive: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """One row per archived record position, with key and value as UTF-8 bytes."""
    return archive_as_raw(_only_topics(archive, topics)).distinct()


def merge_archive_and_live(archive_rows: DataFrame, live_rows: DataFrame,
                           live_positions: DataFrame | None = None) -> DataFrame:
    """Combine archived and live rows; a position held by both is taken from the live copy.

    Both inputs hold one row per position and the same columns (raw records, or
    narrower keyed rows). The archive side keeps only positions the live side
    lacks (an anti join on the position, which spreads evenly over tasks).
    ``live_positions`` may name the live positions from a cheaper source (the
    stored table's position columns) so the live rows are not built twice.
    """
    if live_positions is None:
        live_positions = live_rows.select(*POSITION)
    only_archived = archive_rows.join(live_positions, POSITION, "left_anti")
    return live_rows.unionByName(only_archived.select(*live_rows.columns))


def arrival_limit(records: DataFrame, n: int) -> Column:
    """Whether a record is among the first ``n`` in arrival order (record time, partition, offset); -1 keeps all.

    Up to ``FEW`` records are found in one pass, in which every task keeps its own first n. A higher
    limit is found from quantiles, so no task sorts or holds n records: an estimate of the n-th
    record time is counted out exactly and corrected inside the part where the n-th one lies, which
    shrinks by orders of magnitude each time. Partition and offset decide between equal times.
    ``records`` needs the three columns only and may hold copies of a position.
    """
    if n == -1:
        return F.lit(True)
    if n < 1:
        raise ValueError("n must be a positive count or -1")
    time = F.coalesce(F.unix_micros("timestamp"), F.lit(-2**63)).alias("timestamp")
    rows = records.select(time, "partition", "offset").distinct()
    if n <= FEW:
        end = rows.orderBy(*ARRIVAL).limit(n).agg(F.max(F.struct(*ARRIVAL)).alias("end")).first()["end"]
        if end is None:
            return F.lit(True)
        return F.struct(time, "partition", "offset") <= F.struct(*[F.lit(end[c]).cast(rows.schema[c].dataType).alias(c) for c in ARRIVAL])
    # The search reads these narrow rows many times, so they are kept until the limit is known.
    rows.persist()
    try:
        return _search_limit(rows, n)
    finally:
        rows.unpersist()


def _search_limit(rows: DataFrame, n: int) -> Column:
    """The same for any n, from distinct rows of ``ARRIVAL`` with the time as microseconds."""
    before, last = F.lit(False), F.lit(True)
    for name in ARRIVAL:
        own = F.coalesce(F.unix_micros(name), F.lit(-2**63)) if name == "timestamp" else F.col(name)
        total = rows.count()
        if total <= n:
            break
        part = rows
        while True:
            guess = part.agg(F.percentile_approx(name, min(1.0, n / total), 10_000).alias("at")).first()["at"]
            below, upto = part.agg(F.count_if(F.col(name) < guess), F.count_if(F.col(name) <= guess)).first()
            if below < n <= upto:
                break
            part, n, total = ((part.where(F.col(name) < guess), n, below) if n <= below else
                              (part.where(F.col(name) > guess), n - upto, total - upto))
        before, last = before | (last & (own < guess)), last & (own == guess)
        rows, n = rows.where(F.col(name) == guess), n - below
    return before | last


def read_record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                       schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read landed record files in ``folder`` as an unbounded stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_options(brokers: list[str], topics: str | list[str], group_prefix: str | None = None,
                  max_partition_fetch_bytes: int = 50_000_000, starting_offsets: str | dict = "earliest",
                  max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` over one or more topics.

    ``starting_offsets`` is ``earliest``, ``latest`` or offsets by topic and partition, as
    ``{"topic": {"0": 42}}``. ``max_offsets_per_trigger`` bounds a micro-batch. Records that the
    brokers no longer hold fail the query unless ``fail_on_data_loss`` is off.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    if not brokers:
        raise ValueError("at least one broker is required")
    if not topics or not all(topics):
        raise ValueError("a topic is required")
    opts = {
        "kafka.bootstrap.servers": ",".join(brokers),
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets),
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "kafka.max.partition.fetch.bytes": str(max_partition_fetch_bytes),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    return opts


def read_kafka_stream(spark: SparkSession, brokers: list[str], topics: str | list[str], **options) -> DataFrame:
    """Read Kafka topics as a stream of raw records (needs the Kafka connector on the classpath).

    ``options`` are those of ``kafka_options``.
    """
    stream = spark.readStream.format("kafka").options(**kafka_options(brokers, topics, **options)).load()
    return stream.select(*RAW_COLUMNS)


# Expected-result SQL (DuckDB, tables as views under their names) for the scans.
TOPIC_SCAN_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM topic_records
"""

ARCHIVE_SCAN_SQL = """
SELECT DISTINCT encode(key) AS key, encode(value) AS value, topic, "partition", "offset",
       make_timestamp(timestamp_ms * 1000) AS "timestamp"
FROM archived_records
"""


# Session setting: spread scans over this many tasks before records are parsed.
SCAN_PARTITIONS = "spark.firstseen.scanPartitions"


def spread_by_position(df: DataFrame) -> DataFrame:
    """Spread a scan by record position where the session asks for it (``SCAN_PARTITIONS``).

    Few large files can give fewer tasks than there are cores, and parsing then takes longer than
    a shuffle of the payloads. Without the setting the scan stays as it is. Copies of a position
    meet in one task either way the rows are spread.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions), *POSITION) if partitions else df
