"""Jobs over the stored tables: laws of the monitor and agreement between equivalent jobs."""

import math

import pytest
from pyspark.sql import functions as F

from firstseen import jobs


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return sf_small


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_labels_sum_to_records_and_unique_counts_keys(spark, data):
    keyed = jobs.keyed(spark, data)
    totals = {(r.topic, r.type): r.amount for r in jobs.final_label_totals(spark, data).collect()}
    per_topic = {r.topic: r["count"] for r in keyed.groupBy("topic").count().collect()}
    distinct = {r.topic: r.n for r in keyed.filter(F.col("msg_key") != "unparsed")
                .groupBy("topic").agg(F.count_distinct("msg_key").alias("n")).collect()}
    for topic, count in per_topic.items():
        labels = [totals.get((topic, t), 0) for t in ("unique", "non_unique", "unparsed")]
        assert sum(labels) == count
        assert labels[0] == distinct.get(topic, 0)


def test_running_count_numbers_each_key_from_one(spark, data):
    occ = jobs.running_key_count(spark, data)
    bad = (occ.groupBy("topic", "msg_key")
           .agg(F.count(F.lit(1)).alias("n"), F.min("occurrence").alias("lo"),
                F.max("occurrence").alias("hi"), F.count_distinct("occurrence").alias("d"))
           .filter("lo != 1 or hi != n or d != n"))
    assert bad.count() == 0
    assert occ.count() == jobs.topic_scan(spark, data).join(
        jobs.configs_frame(spark, data), "topic", "left_semi").count()


def test_incremental_runs_equal_one_full_run(spark, data):
    topic = jobs.busiest_topic(spark, data)
    assert _rows(jobs.incremental_monitor_batch(spark, data, topic)) == _rows(jobs.monitor_batch(spark, data, topic))


def test_registry_equals_first_seen(spark, data):
    topic = jobs.busiest_topic(spark, data)
    first = jobs.key_first_seen(spark, data).filter(F.col("topic") == topic)
    assert _rows(jobs.key_registry_upsert(spark, data, topic)) == _rows(first)


def test_monitor_all_topics_restricts_to_monitor_batch(spark, data):
    topic = jobs.busiest_topic(spark, data)
    everything = jobs.monitor_all_topics(spark, data).filter(F.col("topic") == topic)
    assert _rows(everything) == _rows(jobs.monitor_batch(spark, data, topic))


def test_totals_check_passes(spark, data):
    rows = jobs.totals_consistency_check(spark, data).collect()
    assert rows and all(r.sums_ok and r.unique_ok and r.monotone_ok for r in rows)


def test_sink_lines_equal_rendered_lines(spark, data):
    lines = _rows(jobs.line_protocol_lines(spark, data).select("line"))
    assert _rows(jobs.metrics_sink(spark, data)) == lines


def test_approx_distinct_within_two_percent(spark, data):
    exact = {r.topic: r.amount for r in jobs.final_label_totals(spark, data).filter("type = 'unique'").collect()}
    for r in jobs.approx_distinct_keys(spark, data).collect():
        assert abs(r.estimate - exact[r.topic]) <= 0.02 * exact[r.topic]


def test_approx_top_keys_bounds(spark, data):
    s = 0.01
    counts = jobs.reports.key_counts(jobs.keyed(spark, data)).collect()
    n = {}
    for r in counts:
        n[r.topic] = n.get(r.topic, 0) + r.records
    got = {(r.topic, r.msg_key): r.records_estimate for r in jobs.approx_top_repeated_keys(spark, data, s).collect()}
    for r in counts:
        threshold = s * n[r.topic]
        if r.records >= threshold:
            assert (r.topic, r.msg_key) in got
        if (r.topic, r.msg_key) in got:
            assert r.records >= threshold / 2
            assert abs(got[(r.topic, r.msg_key)] - r.records) <= 0.1 * threshold


def test_percentiles_rank_bound(spark, data):
    per_key = jobs.reports.key_counts(jobs.keyed(spark, data)).collect()
    by_topic = {}
    for r in per_key:
        by_topic.setdefault(r.topic, []).append(r.records)
    for r in jobs.approx_occurrence_percentiles(spark, data).collect():
        values = sorted(by_topic[r.topic])
        k = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(rank - r.p * k) <= max(1, math.ceil(0.01 * k)) for rank in ranks)


def test_partition_and_reason_totals_add_up(spark, data):
    final = {(r.topic, r.type): r.amount for r in jobs.final_label_totals(spark, data).collect()}
    per_partition = {}
    for r in jobs.per_partition_label_totals(spark, data).collect():
        per_partition[(r.topic, r.type)] = per_partition.get((r.topic, r.type), 0) + r.amount
    assert per_partition == final
    reasons = {}
    for r in jobs.unparsed_reasons(spark, data).collect():
        reasons[r.topic] = reasons.get(r.topic, 0) + r.records
    assert reasons == {t: a for (t, k), a in final.items() if k == "unparsed"}
    histogram = {}
    for r in jobs.repeat_histogram(spark, data).collect():
        keys, records = histogram.get(r.topic, (0, 0))
        histogram[r.topic] = (keys + r.keys, records + r.keys * r.records)
    for topic, (keys, records) in histogram.items():
        assert keys == final[(topic, "unique")]
        assert records == final[(topic, "unique")] + final.get((topic, "non_unique"), 0)
