"""Small record builders and a brute-force model of the monitor used as the expected result."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from firstseen.sources.records import RAW_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def record(value, topic="t", partition=0, offset=0, seconds=0.0, key=None):
    enc = (lambda v: v if v is None or isinstance(v, bytes) else v.encode("utf-8"))
    return (enc(key), enc(value), topic, partition, offset, ts(seconds))


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def model_occurrences(rows):
    """rows: (topic, partition, offset, seconds, msg_key) -> {(topic, partition, offset): occurrence}."""
    seen = Counter()
    out = {}
    for topic, partition, offset, seconds, key in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        seen[(topic, key)] += 1
        out[(topic, partition, offset)] = seen[(topic, key)]
    return out


def model_labels(rows):
    occ = model_occurrences(rows)
    labels = {}
    for topic, partition, offset, seconds, key in rows:
        pos = (topic, partition, offset)
        labels[pos] = "unparsed" if key == "unparsed" else ("unique" if occ[pos] == 1 else "non_unique")
    return labels


def model_monitor(rows, width):
    """Cumulative totals per (topic, window_end seconds, label)."""
    labels = model_labels(rows)
    counts = Counter()
    for topic, partition, offset, seconds, key in rows:
        end = (int(seconds // width) + 1) * width
        counts[(topic, end, labels[(topic, partition, offset)])] += 1
    running = defaultdict(int)
    out = {}
    for (topic, end, label) in sorted(counts, key=lambda k: (k[0], k[1], k[2])):
        running[(topic, label)] += counts[(topic, end, label)]
        out[(topic, end, label)] = (counts[(topic, end, label)], running[(topic, label)])
    return out
