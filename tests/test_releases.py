"""Releases followed across topics, and the extended archive, against plain Python. All messages are made up."""

from firstseen.plans.landing import missing_from_archive
from firstseen.sources.records import ARCHIVE_SCHEMA

from .helpers import frame, record

KEYED = "topic string, partition int, offset long, timestamp timestamp, msg_key string"
# Release a has a result after an error, b only errors, c nothing; d was never requested.
ROWS = [("in", 0, 0, 1, "a"), ("in", 0, 1, 2, "b"), ("in", 1, 5, 2, "b"), ("in", 0, 2, 3, "c"), ("in", 0, 3, 9, "unparsed"),
        ("err", 0, 0, 4, "a"), ("err", 0, 1, 5, "b"), ("err", 0, 2, 6, "b"), ("out", 0, 0, 7, "a"), ("err", 0, 3, 8, "d")]


def test_archive_takes_what_it_lacks_once(spark):
    archive = spark.createDataFrame([("t", 0, 0, 0, None, "kept")], ARCHIVE_SCHEMA)
    live = [record("other", offset=0), record(b"x\xe4\xb8\xff", offset=1, seconds=-0.001), record(None, offset=2, key="")]
    more = missing_from_archive(archive, frame(spark, live + live[1:2]))
    assert sorted((r.offset, r.timestamp_ms, r.key, r.value) for r in more.collect()) == [
        (1, -1, None, "x��"), (2, 0, "", None)]
    assert missing_from_archive(archive.unionByName(more), frame(spark, live)).isEmpty()
