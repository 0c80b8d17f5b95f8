"""The first records of a topic, found without sorting them into one task."""

import random

import pytest
from pyspark.sql import functions as F

from firstseen.sources import records
from firstseen.sources.records import ARRIVAL, arrival_limit

from .helpers import frame, record


def test_limit_equals_a_sort(spark):
    draw = random.Random(5)
    rows = [record("{}", partition=draw.randrange(3), offset=i, seconds=draw.choice([5, 7, draw.randrange(40)])) for i in range(300)]
    table = frame(spark, rows + rows[:20]).cache()
    order = sorted({(r[5], r[3], r[4]) for r in rows})
    for n in (1, 2, 77, 150, 299, 300, 5000, -1):
        found = table.filter(arrival_limit(table, n)).select(*ARRIVAL).distinct()
        expected = order if n == -1 else order[:n]
        assert sorted((r.partition, r.offset) for r in found.collect()) == sorted((p, o) for _, p, o in expected), n


def test_no_records_and_wrong_bounds(spark):
    table = frame(spark, [record("{}")]).limit(0)
    assert table.filter(arrival_limit(table, 3)).collect() == []
    with pytest.raises(ValueError):
        arrival_limit(table, 0)


def test_many_records_come_back_from_many_tasks(spark):
    table = spark.range(0, 400_000, numPartitions=8).select(
        F.timestamp_seconds(F.col("id") % 5000).alias("timestamp"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    found = table.filter(arrival_limit(table, 250_000)).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) == 8 and sum(r["count"] for r in found) == 250_000


def test_a_small_limit_needs_one_pass_and_a_search_finds_the_same(spark, monkeypatch):
    rows = [record("{}", partition=i % 3, offset=i, seconds=i % 11) for i in range(200)]
    table = frame(spark, rows + rows[:20]).cache()

    def found(n):
        return sorted(r.offset for r in table.filter(arrival_limit(table, n)).select("offset").distinct().collect())

    with monkeypatch.context() as patch:
        patch.setattr(records, "_search_limit", None)
        small = {n: found(n) for n in (1, 60, 200, 900)}
    monkeypatch.setattr(records, "FEW", 0)
    assert small == {n: found(n) for n in small} and [len(v) for v in small.values()] == [1, 60, 200, 200]
