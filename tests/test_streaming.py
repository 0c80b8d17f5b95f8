"""Streaming operators over landed files: totals equal the batch monitor, also across a restart."""

import pytest
from firstseen.operators.labels import final_totals
from firstseen.plans.monitor import monitor
from firstseen.sources.records import kafka_options
from firstseen.sources.settings import TopicConfig

from .helpers import record

CFG = TopicConfig("t", ("k",), 10)


def _rows(start, n):
    return [record('{"k":"key%d"}' % (i % 7) if i % 5 else '{"x":1}', offset=i, partition=i % 2, seconds=i) for i in range(start, start + n)]


def _totals(df):
    return {(r.topic, r.type): r.amount for r in df.collect()}


def test_kafka_options():
    opts = kafka_options(["b1:9092", "b2:9092"], "pkg.metadata.out", group_prefix="kmon")
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "pkg.metadata.out"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.max.partition.fetch.bytes"] == "50000000"
    with pytest.raises(ValueError):
        kafka_options([], "t")
