"""Composite message keys built from each topic's key paths.

A record's components are the texts its topic's key paths render to, in path
order. The message key is the components joined by ':' without escaping, or the
sentinel ``unparsed`` when the first component is empty (missing field, object,
array, empty string, malformed record or tombstone).
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstseen import UNPARSED
from firstseen.functions.decode import decode
from firstseen.functions.paths import kind_of, node_at, node_type, number_at, text_of
from firstseen.sources.records import spread_by_position
from firstseen.sources.settings import TopicConfig

SEPARATOR = ":"

# Reasons a record is counted as unparsed, in order of precedence.
REASONS = ("malformed_key", "malformed_value", "tombstone", "empty_first_component", "sentinel_value")


def _by_topic(configs: list[TopicConfig], build) -> Column:
    """CASE over topics; topics whose expression is the same share one branch."""
    groups: dict[object, list[str]] = defaultdict(list)
    exprs = {}
    for c in configs:
        token = build(c)
        if token is None:
            continue
        ident, expr = token
        groups[ident].append(c.topic)
        exprs[ident] = expr
    result = None
    for ident, topics in groups.items():
        cond = F.col("topic").isin(topics)
        result = F.when(cond, exprs[ident]) if result is None else result.when(cond, exprs[ident])
    return result


def max_paths(configs: list[TopicConfig]) -> int:
    """The largest number of key paths of any topic."""
    return max((len(c.key_paths) for c in configs), default=0)


def with_key_nodes(decoded: DataFrame, configs: list[TopicConfig]) -> DataFrame:
    """Add ``_node{i}`` (VARIANT reached by path i of the record's topic) and ``_type{i}``."""
    n = max_paths(configs)
    nodes = {}
    for i in range(n):
        def build(c, i=i):
            if i >= len(c.key_paths):
                return None
            path = c.key_paths[i]
            return path, node_at(F.col("doc"), path)
        expr = _by_topic(configs, build)
        nodes[f"_node{i}"] = expr
    with_nodes = decoded.withColumns(nodes)
    types = {f"_type{i}": node_type(F.col(f"_node{i}")) for i in range(n)}
    return with_nodes.withColumns(types)


def path_count(configs: list[TopicConfig]) -> Column:
    """Per record, the number of key paths of its topic."""
    return _by_topic(configs, lambda c: (len(c.key_paths), F.lit(len(c.key_paths)))).cast("int")


def path_text(configs: list[TopicConfig], i: int) -> Column:
    """Per record, the text of its topic's key path i (NULL beyond its paths)."""
    return _by_topic(configs, lambda c: (c.key_paths[i], F.lit(c.key_paths[i]))
                     if i < len(c.key_paths) else None)


def path_number(configs: list[TopicConfig], i: int) -> Column:
    """Per record, the number that its topic's key path i reaches in the value's text."""
    text = F.col("value").cast("string")
    return _by_topic(configs, lambda c: (c.key_paths[i], number_at(text, c.key_paths[i])) if i < len(c.key_paths) else None)


def components(configs: list[TopicConfig]) -> list[Column]:
    """Text of each path index; NULL where the topic has fewer paths."""
    n = max_paths(configs)
    count = path_count(configs)
    return [F.when(F.lit(i) < count, text_of(F.col(f"_node{i}"), F.col(f"_type{i}"), f"_node{i}", path_number(configs, i)))
            for i in range(n)]


def msg_key_from(parts: list[Column]) -> Column:
    """Sentinel when the first component is empty, else components joined by ':'."""
    return F.when(parts[0] == "", F.lit(UNPARSED)).otherwise(F.concat_ws(SEPARATOR, *parts))


def reason_of(first_text: Column, msg_key: Column) -> Column:
    """Why a record is unparsed, the first that applies; NULL for readable records."""
    return (F.when(F.col("key_bad"), F.lit("malformed_key"))
            .when(F.col("value_bad"), F.lit("malformed_value"))
            .when(F.col("value").isNull(), F.lit("tombstone"))
            .when(first_text == "", F.lit("empty_first_component"))
            .when(msg_key == UNPARSED, F.lit("sentinel_value")))


def key_records(raw: DataFrame, configs: list[TopicConfig], keep: list[str] | None = None,
                with_components: bool = False, with_reason: bool = False,
                dedupe: bool = True) -> DataFrame:
    """Key every record of the configured topics.

    ``raw`` is raw records as stored; records of topics without key paths are
    filtered out before decoding (the filter reaches the scan). Keys are computed
    on every stored row and the narrow result is collapsed to one row per record
    position, so copies of large payloads never cross a shuffle.

    Output: position, timestamp, msg_key, plus ``keep`` columns and optionally
    ``components`` (array of texts in path order) and ``reason``.
    """
    configs = [c for c in configs if c.key_paths]
    if not configs:
        raise ValueError("no topic with key paths to key")
    keep = list(keep or [])
    topics = [c.topic for c in configs]
    scoped = raw.filter(F.col("topic").isin(topics))
    if not scoped.isStreaming:
        scoped = spread_by_position(scoped)
    d = with_key_nodes(decode(scoped), configs)
    parts = components(configs)
    cols = {"_parts": F.array(*parts)}
    d = d.withColumns(cols)
    n = max_paths(configs)
    part_cols = [F.col("_parts")[i] for i in range(n)]
    d = d.withColumn("msg_key", msg_key_from(part_cols))
    out = ["topic", "partition", "offset", "timestamp", "msg_key"] + keep
    if with_components:
        d = d.withColumn("components", F.filter("_parts", lambda x: x.isNotNull()))
        out.append("components")
    if with_reason:
        d = d.withColumn("reason", reason_of(F.col("_parts")[0], F.col("msg_key")))
        out.append("reason")
    result = d.select(*out)
    # Copies of a position are equal in every column, so a distinct over the
    # narrow keyed rows collapses them with a hash aggregation. The metrics node
    # sits above it, so every use of these keyed rows shares one shuffle.
    return observe_keys(result.distinct() if dedupe else result)


def observe_keys(keyed: DataFrame) -> DataFrame:
    """Attach observed metrics (rows keyed, rows unparsed) to a keyed DataFrame.

    Besides reporting progress, the metrics node keeps later filters on
    msg_key (readable or unparsed records) above it: pushed further down they
    would inline the whole key expression, JSON parse included, into the filter.
    It also keeps the optimizer from dropping the position distinct under a
    duplicate-insensitive aggregate in one branch of a job, which would stop
    the branches from sharing the keyed rows' shuffle (and parse).
    """
    name = f"keyed_records_{uuid.uuid4().hex[:12]}"
    return keyed.observe(name, F.count(F.lit(1)).alias("rows"),
                         F.sum(F.when(F.col("msg_key") == UNPARSED, 1).otherwise(0)).alias("unparsed"))


def path_nodes(raw: DataFrame, configs: list[TopicConfig]) -> DataFrame:
    """One row per record and key path: position, path_index (from 1), path, kind and text."""
    configs = [c for c in configs if c.key_paths]
    topics = [c.topic for c in configs]
    scoped = spread_by_position(raw.filter(F.col("topic").isin(topics)))
    d = with_key_nodes(decode(scoped), configs)
    n = max_paths(configs)
    count = path_count(configs)
    entries = []
    for i in range(n):
        node, typ = F.col(f"_node{i}"), F.col(f"_type{i}")
        entries.append(F.when(F.lit(i) < count, F.struct(
            F.lit(i + 1).alias("path_index"),
            path_text(configs, i).alias("path"),
            kind_of(node, typ).alias("kind"),
            text_of(node, typ, f"_node{i}", path_number(configs, i)).alias("text"))))
    per_record = d.select("topic", "partition", "offset",
                          F.filter(F.array(*entries), lambda e: e.isNotNull()).alias("_entries"))
    # The metrics node keeps filters inferred from the explode below it (their
    # condition would inline every path expression) and counts the records.
    per_record = per_record.observe(f"path_records_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))
    exploded = per_record.distinct().select("topic", "partition", "offset",
                                            F.explode_outer("_entries").alias("e"))
    return exploded.select("topic", "partition", "offset", "e.path_index", "e.path", "e.kind", "e.text")
