"""The live monitor over landed files: start offsets, delivery, restarts and refused settings."""

from dataclasses import replace

import pytest
from firstseen.sources.settings import TopicConfig
from firstseen.operators.points import live_points, points_of_lines, with_lines

from .helpers import record

CONFIG = TopicConfig("t", ("k",), 10, "store.invalid", 8086, "db", brokers=("b.invalid:9092",))


def _records(keys, first):
    return [record('{"k":"%s"}' % k, offset=first + i, seconds=first + i) for i, k in enumerate(keys)]


def test_lines_are_read_back_as_points(spark):
    totals = spark.createDataFrame([("a,b =c", "unique", 7), ("plain", "x y", -1)], "topic string, type string, amount long")
    found = points_of_lines(with_lines(live_points(totals, "m,1 x"))).collect()
    assert [(r.topic, r.type, r.amount) for r in found] == [("a,b =c", "unique", 7), ("plain", "x y", -1)] and found[0].time_ms > 0
