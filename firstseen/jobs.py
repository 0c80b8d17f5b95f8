"""Ready-to-run jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables
(``topic_records``, ``archived_records``, ``group_offsets``,
``monitor_settings`` as Parquet) and returns a DataFrame. Jobs that write
(quarantine, deduplicated copies, sink files) write under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import UNIQUE, UNPARSED
from firstseen.functions.decode import decode
from firstseen.operators import labels, points, sketches
from firstseen.operators.keys import key_records, msg_key_from, path_nodes
from firstseen.operators.windows import cumulative, window_label_counts
from firstseen.plans import incremental, landing, releases, reports, sink
from firstseen.plans.monitor import MONITOR_COLUMNS, monitor, monitor_keyed
from firstseen.session import configure, scratch_path
from firstseen.sources import records as src
from firstseen.sources import settings as cfg

DEFAULT_CHECKPOINT_FOLDER = "/var/lib/firstseen/"
DEFAULT_BOUND = 1000


# ---------------------------------------------------------------- inputs

def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topic records with their declared schema."""
    return src.read_topic_records(configure(spark), _table(data_dir, "topic_records"))


def stored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived text export with its declared schema."""
    return src.read_archive(configure(spark), _table(data_dir, "archived_records"))


def settings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor settings rows with their declared schema."""
    return cfg.read_settings(configure(spark), _table(data_dir, "monitor_settings"))


def configs_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics whose records can be keyed, as a one-column DataFrame."""
    keyed_topics = [c.topic for c in cfg.keyed_configs(configs(spark, data_dir))]
    return spark.createDataFrame([(t,) for t in keyed_topics], "topic string")


def configs(spark: SparkSession, data_dir: str) -> list[cfg.TopicConfig]:
    """All settings rows as typed configurations."""
    return cfg.load_configs(settings_table(spark, data_dir))


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer-group commit log."""
    return configure(spark).read.parquet(_table(data_dir, "group_offsets"))


def busiest_topic(spark: SparkSession, data_dir: str) -> str:
    """The monitorable topic with the most stored rows: the default topic of single-topic jobs."""
    usable = [c.topic for c in cfg.monitor_configs(configs(spark, data_dir))]
    counts = (stored_records(spark, data_dir).filter(F.col("topic").isin(usable))
              .groupBy("topic").count().orderBy(F.col("count").desc(), "topic").limit(1).collect())
    if not counts:
        raise ValueError("no configured topic has records")
    return counts[0]["topic"]


def _topic_config(spark, data_dir, topic):
    topic = topic or busiest_topic(spark, data_dir)
    return cfg.config_for(configs(spark, data_dir), topic)


def keyed(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Keyed records (one row per position) of every topic with key paths."""
    return key_records(stored_records(spark, data_dir), cfg.keyed_configs(configs(spark, data_dir)), **kw)


# ---------------------------------------------------------------- scans and decoding

def topic_scan(spark, data_dir, topics=None):
    """Raw records of the selected topics (default all), one row per record position."""
    return src.topic_scan(stored_records(spark, data_dir), topics)


def archive_scan(spark, data_dir, topics=None):
    """Archived text records in the raw-record shape, one row per position."""
    return src.archive_scan(stored_archive(spark, data_dir), topics)


def _decoded_narrow(spark, data_dir):
    return decode(src.spread_by_position(stored_records(spark, data_dir)))


def decode_records(spark, data_dir):
    """Per record: malformed and has_value flags and the decoded key and value as JSON text."""
    d = _decoded_narrow(spark, data_dir)
    return (d.select("topic", "partition", "offset", "malformed", "has_value",
                     F.to_json("key_doc").alias("key_json"), F.to_json("doc").alias("value_json"))
            .distinct())


def record_metadata(spark, data_dir):
    """Per record: whether the decoder keeps metadata (not malformed) and the time in epoch ms."""
    d = _decoded_narrow(spark, data_dir)
    has = ~F.col("malformed")
    return (d.select("topic", "partition", "offset", has.alias("has_metadata"),
                     F.when(has, F.unix_millis("timestamp")).alias("timestamp_ms"))
            .distinct())


def malformed_frame(stored: DataFrame) -> DataFrame:
    """Malformed records with raw bytes and the part that failed."""
    d = decode(src.spread_by_position(stored)).filter(F.col("malformed"))
    return (d.select("topic", "partition", "offset", "key", "value",
                     F.when(F.col("key_bad"), F.lit("key")).otherwise(F.lit("value")).alias("part"))
            .distinct())


def malformed_records(spark, data_dir, folder=None):
    """Malformed records set aside in a quarantine table, read back."""
    folder = folder or scratch_path(spark, "malformed")
    sink.write_table(malformed_frame(stored_records(spark, data_dir)), folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- keys

def extract_paths(spark, data_dir):
    """Per record and key path: the kind of node the path reaches."""
    nodes = path_nodes(stored_records(spark, data_dir), cfg.keyed_configs(configs(spark, data_dir)))
    return nodes.select("topic", "partition", "offset", F.col("path_index").cast("int"), "path", "kind")


def leaf_text(spark, data_dir):
    """Per record and key path: the text the reached node renders to."""
    nodes = path_nodes(stored_records(spark, data_dir), cfg.keyed_configs(configs(spark, data_dir)))
    return nodes.select("topic", "partition", "offset", F.col("path_index").cast("int"), "text")


def path_kind_summary(spark, data_dir):
    """Per topic, key path and node kind: how many records reach that kind."""
    nodes = path_nodes(stored_records(spark, data_dir), cfg.keyed_configs(configs(spark, data_dir)))
    return (nodes.groupBy("topic", F.col("path_index").cast("int").alias("path_index"), "kind")
            .agg(F.first("path").alias("path"), F.count(F.lit(1)).alias("records"))
            .select("topic", "path_index", "kind", "path", F.col("records").cast("long")))


def unparsed_keys(spark, data_dir):
    """Per record: whether its first key component renders empty."""
    k = keyed(spark, data_dir, with_components=True)
    return k.select("topic", "partition", "offset", (F.col("components")[0] == "").alias("unparsed"))


def composite_key(spark, data_dir):
    """Per record: its message key, or the sentinel 'unparsed'."""
    return keyed(spark, data_dir).select("topic", "partition", "offset", "msg_key")


# ---------------------------------------------------------------- labels

def running_key_count(spark, data_dir):
    """Per record: its 1-based position among its topic's records with the same key."""
    return labels.running_count(keyed(spark, data_dir)).select(
        "topic", "partition", "offset", "msg_key", "occurrence")


def classify_records(spark, data_dir):
    """Per record: its label, unique, non_unique or unparsed."""
    return labels.classify(keyed(spark, data_dir)).select("topic", "partition", "offset", "msg_key", "label")


def final_label_totals(spark, data_dir):
    """Per topic and label: the final total the monitor ends with."""
    return labels.final_totals(keyed(spark, data_dir)).select("topic", "type", "amount")


def per_partition_label_totals(spark, data_dir):
    """Labels decided over the whole topic, counted per partition."""
    lab = labels.classify(keyed(spark, data_dir))
    return (labels.label_totals(lab, ["topic", "partition"])
            .select("topic", "partition", "type", F.col("amount").cast("long")))


def key_first_seen(spark, data_dir):
    """Per readable key: its first record, last time and record count."""
    return labels.key_stats(keyed(spark, data_dir)).select(
        "topic", "msg_key", "first_partition", "first_offset", "first_timestamp", "last_timestamp",
        F.col("records").cast("long"))


def duplicate_links(spark, data_dir):
    """Every non-unique record linked to its key's first record."""
    return labels.link_to_first(keyed(spark, data_dir)).select(
        "topic", "partition", "offset", "msg_key", "first_partition", "first_offset")


def _with_raw(spark, data_dir, chosen: DataFrame) -> DataFrame:
    """Attach raw key and value bytes to chosen record positions.

    One join of the stored rows on the position (the only shuffle of payloads);
    copies of a position then meet in the same task, and a distinct collapses
    them without another shuffle.
    """
    raw = stored_records(spark, data_dir).select(*src.RAW_COLUMNS)
    return raw.join(chosen, src.POSITION).distinct()


def dedupe_frame(spark, data_dir):
    """The first record of every readable key, raw columns and msg_key."""
    lab = labels.classify(keyed(spark, data_dir)).filter(F.col("label") == UNIQUE)
    chosen = lab.select(*src.POSITION, "msg_key")
    return _with_raw(spark, data_dir, chosen).select(*src.RAW_COLUMNS, "msg_key")


def dedupe_topic(spark, data_dir, folder=None):
    """Deduplicated copy of every keyed topic (first record per readable key), written and read back."""
    folder = folder or scratch_path(spark, "deduplicated")
    sink.write_table(dedupe_frame(spark, data_dir), folder)
    return spark.read.parquet(folder)


def quarantine_frame(spark, data_dir):
    """Every unparsed record with raw bytes and its reason."""
    k = keyed(spark, data_dir, keep=["key", "value"], with_reason=True, dedupe=False)
    return k.filter(F.col("msg_key") == UNPARSED).select(*src.RAW_COLUMNS, "reason").distinct()


def quarantine_unparsed(spark, data_dir, folder=None):
    """Unparsed records with their reasons written to a quarantine table, read back."""
    folder = folder or scratch_path(spark, "quarantine")
    sink.write_table(quarantine_frame(spark, data_dir), folder)
    return spark.read.parquet(folder)


def unparsed_reasons(spark, data_dir):
    """Per topic and reason: how many records are unparsed for it."""
    k = keyed(spark, data_dir, with_reason=True).filter(F.col("msg_key") == UNPARSED)
    return k.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- windows and totals

def _monitored_keyed(spark, data_dir):
    usable = cfg.monitor_configs(configs(spark, data_dir))
    return key_records(stored_records(spark, data_dir), usable), usable


def tumbling_counts(spark, data_dir):
    """Per topic, window and label: the window's record count."""
    k, usable = _monitored_keyed(spark, data_dir)
    return window_label_counts(k, usable).select("topic", "window_end", "type", "n")


def cumulative_totals(spark, data_dir):
    """Window counts with each label's running total, the figures the monitor publishes."""
    k, usable = _monitored_keyed(spark, data_dir)
    return cumulative(window_label_counts(k, usable)).select(*MONITOR_COLUMNS)


def metric_points(spark, data_dir, measurement=points.DEFAULT_MEASUREMENT):
    """Each running total as a metric point timed at its window's end."""
    return points.metric_points(cumulative_totals(spark, data_dir), measurement)


def line_protocol_lines(spark, data_dir, measurement=points.DEFAULT_MEASUREMENT):
    """Each metric point rendered as line-protocol text."""
    return points.with_lines(metric_points(spark, data_dir, measurement)).select(
        "topic", "type", "time_ms", "line")


def metrics_sink(spark, data_dir, folder=None, measurement=points.DEFAULT_MEASUREMENT):
    """Write all points as line protocol, write the same run again (a replay), read the lines back."""
    folder = folder or scratch_path(spark, "sink")
    # Stored first, so that the monitor runs once however often its lines are written.
    lines = spark.read.parquet(sink.write_table(line_protocol_lines(spark, data_dir, measurement), scratch_path(spark, "lines")))
    sink.write_lines(lines, folder, 0)
    sink.write_lines(lines, folder, 0)
    return sink.read_lines(spark, folder)


def monitor_batch(spark, data_dir, topic=None):
    """The whole monitor over one topic (default: the busiest monitorable topic)."""
    config = _topic_config(spark, data_dir, topic)
    if not config.monitorable:
        raise ValueError(f"topic {config.topic!r} needs key paths and a positive emit_seconds")
    stored = stored_records(spark, data_dir).filter(F.col("topic") == config.topic)
    return monitor(stored, [config])


def monitor_all_topics(spark, data_dir):
    """The monitor for every usable settings row, each with its own paths and window."""
    return monitor(stored_records(spark, data_dir), configs(spark, data_dir))


def monitor_to_sink(spark, data_dir, topic=None, folder=None, measurement=points.DEFAULT_MEASUREMENT):
    """The full job for one topic: settings checked, totals, points, line files, replay-safe."""
    config = cfg.require_valid(_topic_config(spark, data_dir, topic))
    folder = folder or scratch_path(spark, "sink")
    stored = stored_records(spark, data_dir).filter(F.col("topic") == config.topic)
    lines = points.with_lines(points.metric_points(monitor(stored, [config]), measurement))
    sink.write_lines(lines, folder, 0)
    return sink.read_lines(spark, folder)


def monitor_all_topics_to_sink(spark, data_dir, root=None, measurement=points.DEFAULT_MEASUREMENT):
    """Every usable topic's totals as lines, routed to the sink named in its own settings."""
    all_configs = configs(spark, data_dir)
    routed = [c for c in cfg.monitor_configs(all_configs)
              if c.sink_host and c.sink_port is not None and c.sink_database]
    root = root or scratch_path(spark, "sinks")
    rows = monitor(stored_records(spark, data_dir), routed)
    route = settings_table(spark, data_dir).select("topic", *sink.SINK_ROUTE)
    lines = points.with_lines(points.metric_points(rows, measurement)).join(F.broadcast(route), "topic")
    sink.write_routed_lines(lines, root, 0)
    return sink.read_routed_lines(spark, root)


def bounded_read(spark, data_dir, topic=None, n=DEFAULT_BOUND):
    """The first n records of a topic in arrival order (-1: all)."""
    topic = topic or busiest_topic(spark, data_dir)
    stored = stored_records(spark, data_dir).filter(F.col("topic") == topic)
    return src.topic_scan(stored.filter(src.arrival_limit(stored, n)))


def bounded_monitor(spark, data_dir, topic=None, n=DEFAULT_BOUND):
    """Final label totals over the first n records of a topic."""
    config = _topic_config(spark, data_dir, topic)
    stored = stored_records(spark, data_dir).filter(F.col("topic") == config.topic)
    return labels.final_totals(key_records(stored.filter(src.arrival_limit(stored, n)), [config]))


def monitor_backfill(spark, data_dir, topic=None):
    """The monitor over archived plus live records, each position once (live copy first)."""
    config = _topic_config(spark, data_dir, topic)
    stored = stored_records(spark, data_dir).filter(F.col("topic") == config.topic)
    live = key_records(stored, [config])
    archived = key_records(src.archive_as_raw(stored_archive(spark, data_dir)), [config])
    positions = stored.select(*src.POSITION).distinct()
    return monitor_keyed(src.merge_archive_and_live(archived, live, positions), [config])


def _group_starts(spark, data_dir, config, group=None):
    """Per partition of a topic, where a fresh start of its monitor begins."""
    group = group or cfg.consumer_group(config)
    extents = landing.partition_extents(stored_records(spark, data_dir).filter(F.col("topic") == config.topic))
    positions = landing.group_positions(commits(spark, data_dir).filter(F.col("group_id") == group))
    return landing.start_positions(positions, extents)


def start_offsets(spark, data_dir, config, group=None):
    """``_group_starts`` on the driver: one offset for each partition of the topic."""
    return {r["partition"]: r["start_offset"] for r in _group_starts(spark, data_dir, config, group).collect()}


def monitor_from_group_offsets(spark, data_dir, topic=None, group=None):
    """Final totals of a fresh start at the consumer group's committed positions."""
    config = _topic_config(spark, data_dir, topic)
    # One start offset per partition of the topic; adaptive execution broadcasts it when small.
    starts = _group_starts(spark, data_dir, config, group)
    fresh = key_records(stored_records(spark, data_dir), [config]).join(starts, ["topic", "partition"]).filter(
        F.col("offset") >= F.col("start_offset")).drop("start_offset")
    return labels.final_totals(fresh)


# ---------------------------------------------------------------- key reports

def top_repeated_keys(spark, data_dir, k=20):
    """Each topic's k most repeated readable keys."""
    return reports.top_repeated_keys(keyed(spark, data_dir), k)


def repeat_histogram(spark, data_dir):
    """Per topic: how many keys were carried by exactly n records, for each n."""
    return reports.repeat_histogram(keyed(spark, data_dir)).select(
        "topic", F.col("records").cast("long"), F.col("keys").cast("long"))


def duplicate_rate_by_window(spark, data_dir):
    """Per topic and window: the share of readable records that repeated a key."""
    k, usable = _monitored_keyed(spark, data_dir)
    return reports.duplicate_rate_by_window(labels.classify(k), usable)


def key_lifetimes(spark, data_dir):
    """Per topic, how many readable keys recur over how long (first to last record), in power-of-two buckets."""
    return reports.key_lifetimes(keyed(spark, data_dir))


def key_collisions(spark, data_dir):
    """Keys reached by different component lists because ':' is not escaped."""
    return reports.key_collisions(keyed(spark, data_dir, with_components=True))


def near_duplicate_keys(spark, data_dir):
    """Keys that differ only by case, surrounding white space or Unicode form."""
    return reports.near_duplicate_keys(keyed(spark, data_dir, with_components=True))


def totals_consistency_check(spark, data_dir):
    """Check the monitor's published totals; raises when a law fails."""
    k, usable = _monitored_keyed(spark, data_dir)
    rows = monitor_keyed(k, usable)
    result = reports.totals_check(rows, k)
    bad = result.filter(~(F.col("sums_ok") & F.col("unique_ok") & F.col("monotone_ok"))).select("topic").collect()
    if bad:
        raise AssertionError(f"published totals break a law for topics {[r['topic'] for r in bad]}")
    return result


# ---------------------------------------------------------------- settings and landing

def settings_validation(spark, data_dir):
    """Settings rows with problems, each with its list of problem codes."""
    return cfg.settings_validation(settings_table(spark, data_dir))


def checkpoint_paths(spark, data_dir, default_folder=DEFAULT_CHECKPOINT_FOLDER):
    """Where each production monitor keeps its state, and with what parallelism."""
    return cfg.checkpoint_paths(settings_table(spark, data_dir), default_folder)


def group_positions(spark, data_dir):
    """Each consumer group's current committed position per partition."""
    return landing.group_positions(commits(spark, data_dir))


def partition_extents(spark, data_dir):
    """Per topic partition: first offset, next offset, record count and time range."""
    # Copies of a position change none of the extents, so the stored rows are read as they are.
    return landing.partition_extents(stored_records(spark, data_dir))


def consumer_lag(spark, data_dir):
    """How far each group's position trails each partition's end, and whether it is valid."""
    return landing.consumer_lag(group_positions(spark, data_dir), partition_extents(spark, data_dir))


def offset_duplicates(spark, data_dir):
    """Positions landed more than once, with their number of copies."""
    return landing.offset_duplicates(stored_records(spark, data_dir))


def out_of_order_records(spark, data_dir):
    """Records whose time is earlier than that of a lower offset in their partition."""
    positions = stored_records(spark, data_dir).select(*src.POSITION, "timestamp").distinct()
    return landing.out_of_order_records(positions)


def late_record_windows(spark, data_dir):
    """Per topic and window: records, and those that arrived after their partition reached a later window."""
    usable = cfg.monitor_configs(configs(spark, data_dir))
    stored = stored_records(spark, data_dir).filter(F.col("topic").isin([c.topic for c in usable]))
    positions = stored.select(*src.POSITION, "timestamp").distinct()
    return landing.late_record_windows(positions, usable)


def archive_reconciliation(spark, data_dir):
    """Per partition: positions in the archive only, live only, both, and differing."""
    return landing.archive_reconciliation(src.archive_as_raw(stored_archive(spark, data_dir)), stored_records(spark, data_dir))


def archive_append(spark, data_dir, folder=None):
    """The archive extended by all live records it lacks, written as a table and read back."""
    folder = folder or scratch_path(spark, "archive")
    archive = stored_archive(spark, data_dir)
    more = landing.missing_from_archive(archive, stored_records(spark, data_dir))
    sink.write_table(archive.distinct().unionByName(more), folder)
    return spark.read.schema(src.ARCHIVE_SCHEMA).parquet(folder)


# ---------------------------------------------------------------- releases across topics

REQUESTS, RESULTS, ERRORS = "pkg.metadata.out", "pkg.callgraph.out", "pkg.callgraph.err"


def _history(spark, data_dir, topic_configs, **kw):
    """Keyed records of some topics over archive and live log, each position once."""
    topics = [c.topic for c in topic_configs]
    stored = stored_records(spark, data_dir).filter(F.col("topic").isin(topics))
    archived = key_records(src.archive_as_raw(stored_archive(spark, data_dir)), topic_configs, **kw)
    return src.merge_archive_and_live(archived, key_records(stored, topic_configs, **kw),
                                      stored.select(*src.POSITION).distinct())


def _progress(spark, data_dir, request, result, error):
    known = configs(spark, data_dir)
    keyed_topics = [cfg.config_for(known, t) for t in dict.fromkeys((request, result, error))]
    return releases.release_progress(_history(spark, data_dir, keyed_topics), request, result, error)


def release_progress(spark, data_dir, request=REQUESTS, result=RESULTS, error=ERRORS):
    """Per release: how often it was requested, and whether it has a result, only errors, or nothing yet."""
    return _progress(spark, data_dir, request, result, error).drop("latest_request")


def resend_unfinished(spark, data_dir, request=REQUESTS, result=RESULTS, error=ERRORS, folder=None):
    """The last request of every release without a result, written as records to send again and read back."""
    folder = folder or scratch_path(spark, "resend")
    found = releases.unfinished_requests(
        _progress(spark, data_dir, request, result, error), request,
        stored_records(spark, data_dir), src.archive_as_raw(stored_archive(spark, data_dir)))
    sink.write_table(found, folder)
    return spark.read.parquet(folder)


def failure_causes(spark, data_dir, result=RESULTS, error=ERRORS, error_path="err.error"):
    """Per error: how many messages and releases it hit, and how many of those have a result all the same."""
    known = configs(spark, data_dir)
    config = cfg.config_for(known, error)
    n = len(config.key_paths)
    # The error's name is read as one more key path, so each message is parsed once.
    named = _history(spark, data_dir, [replace(config, key_paths=(*config.key_paths, error_path))], with_components=True)
    errors = named.select(msg_key_from([F.col("components")[i] for i in range(n)]).alias("msg_key"),
                          F.col("components")[n].alias("error"), "timestamp")
    return releases.failure_causes(errors, _history(spark, data_dir, [cfg.config_for(known, result)]))


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_keys(spark, data_dir):
    """Estimated distinct readable keys per topic, from a fixed-size sketch."""
    return sketches.approx_distinct_keys(keyed(spark, data_dir))


def approx_top_repeated_keys(spark, data_dir, s=0.01):
    """Keys carried by at least a share s of a topic's records, with estimated counts."""
    return sketches.approx_top_repeated_keys(keyed(spark, data_dir), s)


def approx_occurrence_percentiles(spark, data_dir):
    """Approximate percentiles of records per key, per topic."""
    return sketches.approx_occurrence_percentiles(keyed(spark, data_dir))


def sampled_duplicate_rate(spark, data_dir, fraction=0.1):
    """Share of repeated records per topic, estimated from a hash sample of keys."""
    return sketches.sampled_duplicate_rate(keyed(spark, data_dir), fraction)


# ---------------------------------------------------------------- incremental runs

INCREMENTAL_SLICES = 4


def incremental_monitor_batch(spark, data_dir, topic=None, cuts=None, state=None):
    """Monitor the topic slice by slice, each run reading only its slice plus stored state.

    ``cuts`` are times in epoch seconds, multiples of the window; by default they split the
    records evenly.
    """
    config = _topic_config(spark, data_dir, topic)
    state = state or scratch_path(spark, "incremental")
    stored = stored_records(spark, data_dir).filter(F.col("topic") == config.topic)
    cuts = incremental.slice_cuts(stored, config, INCREMENTAL_SLICES) if cuts is None else sorted(cuts)
    for i in range(len(cuts) + 1):
        incremental.run_slice(spark, incremental.slice_of(stored, cuts, i), config, state, i)
    # A state folder used before may hold more runs.
    return spark.read.parquet(f"{state}/rows").filter(F.col("run") <= len(cuts)).select(*MONITOR_COLUMNS)


def key_registry_upsert(spark, data_dir, topic=None, cuts=None, state=None):
    """Merge the topic's slices one after another into the stored key registry and return it."""
    config = _topic_config(spark, data_dir, topic)
    state = state or scratch_path(spark, "registry")
    stored = stored_records(spark, data_dir).filter(F.col("topic") == config.topic)
    cuts = incremental.slice_cuts(stored, config, INCREMENTAL_SLICES) if cuts is None else sorted(cuts)
    for i in range(len(cuts) + 1):
        keyed_slice = key_records(incremental.slice_of(stored, cuts, i), [config])
        incremental.upsert_registry(spark, keyed_slice, state, i)
    return incremental.registry(spark, state)


# Expected-result SQL (DuckDB) for bounded_read with its defaults: the busiest monitorable topic, n = 1000.
BOUNDED_READ_SQL = """
WITH usable AS (
  SELECT topic FROM monitor_settings WHERE len(key_paths) > 0 AND emit_seconds > 0
), busiest AS (
  SELECT topic FROM topic_records WHERE topic IN (SELECT topic FROM usable)
  GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 1
), records AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
  FROM topic_records WHERE topic = (SELECT topic FROM busiest)
)
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM records ORDER BY records."timestamp", "partition", "offset" LIMIT 1000
"""
