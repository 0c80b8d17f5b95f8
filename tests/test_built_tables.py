"""Jobs over small built tables, with the results worked out by hand."""

import datetime as dt

import pytest

from firstseen import jobs
from firstseen.sources.records import ARCHIVE_SCHEMA, TOPIC_RECORDS_SCHEMA
from firstseen.sources.settings import SETTINGS_SCHEMA

from .helpers import ts

# Made-up messages: offset, seconds, value. One is cut short, one has no key field.
MESSAGES = [(5, 1, '{"k":"a"}'), (6, 2, '{"k":"a"}'), (7, 11, '{"k":"b"}'), (8, 12, '{"k":'), (9, 13, '{"x":1}'), (10, 25, '{"k":"a"}')]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    live = [(None, v.encode(), "t", 0, o, ts(s), 0) for o, s, v in MESSAGES]
    spark.createDataFrame(live + live[:1], TOPIC_RECORDS_SCHEMA).write.parquet(f"{folder}/topic_records.parquet")
    old = [("t", 0, 3, 0, None, '{"k":"c"}'), ("t", 0, 5, 1000, None, '{"k":"a"}')]
    spark.createDataFrame(old, ARCHIVE_SCHEMA).write.parquet(f"{folder}/archived_records.parquet")
    settings = [("t", ["b.invalid:1"], ["k"], 10, "store.invalid", 80, "db", None, None, True)]
    spark.createDataFrame(settings, SETTINGS_SCHEMA).write.parquet(f"{folder}/monitor_settings.parquet")
    commits = [("kmon.t.monitor", "t", 0, 7, dt.datetime(2026, 1, 1), None)]
    spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string").write.parquet(
        f"{folder}/group_offsets.parquet")
    return folder


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


LINES = ["message_counts,topic=t,type=non_unique amount=1i 10000", "message_counts,topic=t,type=non_unique amount=2i 30000",
         "message_counts,topic=t,type=unique amount=1i 10000", "message_counts,topic=t,type=unique amount=2i 20000",
         "message_counts,topic=t,type=unparsed amount=2i 20000"]


def test_records_set_aside(spark, tables):
    assert _rows(jobs.malformed_records(spark, tables), "offset") == [(8,)]
    assert _rows(jobs.quarantine_unparsed(spark, tables), "offset", "reason") == [(8, "malformed_value"), (9, "empty_first_component")]
    assert _rows(jobs.dedupe_topic(spark, tables), "offset") == [(5,), (7,)]
    assert _rows(jobs.unparsed_keys(spark, tables).where("offset in (5, 8, 9)"), "offset", "*")[0][0] == 5


def test_points_and_lines(spark, tables):
    points = _rows(jobs.metric_points(spark, tables), "type", "amount", "time_ms")
    assert points == [("non_unique", 1, 10000), ("non_unique", 2, 30000), ("unique", 1, 10000), ("unique", 2, 20000), ("unparsed", 2, 20000)]
    for job in (jobs.metrics_sink, jobs.monitor_to_sink, jobs.monitor_all_topics_to_sink):
        assert [r[0] for r in _rows(job(spark, tables), "line")] == LINES, job.__name__


def test_bounds_starts_and_history(spark, tables):
    assert _rows(jobs.bounded_monitor(spark, tables, n=4), "type", "amount") == [("non_unique", 1), ("unique", 2), ("unparsed", 1)]
    assert _rows(jobs.monitor_from_group_offsets(spark, tables), "type", "amount") == [("unique", 2), ("unparsed", 2)]
    assert _rows(jobs.archive_append(spark, tables), "offset") == [(3,), (5,), (6,), (7,), (8,), (9,), (10,)]
    assert _rows(jobs.duplicate_rate_by_window(spark, tables), "*")
