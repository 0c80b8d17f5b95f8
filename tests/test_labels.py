"""Labels, running counts and windowed totals against a brute-force model."""

import random

import pytest
from pyspark.sql import functions as F

from firstseen.operators import labels
from firstseen.operators.keys import key_records
from firstseen.operators.windows import cumulative, window_label_counts
from firstseen.plans.monitor import monitor
from firstseen.sources.settings import TopicConfig

from .helpers import frame, model_labels, model_monitor, model_occurrences, record


def _random_records(seed, n=400):
    """Messages over two topics with a hot key, ties in time, late and negative times, copies."""
    rnd = random.Random(seed)
    rows = []
    offsets = {}
    for _ in range(n):
        topic = rnd.choice(["t1", "t2"])
        partition = rnd.randrange(3)
        offsets[(topic, partition)] = offsets.get((topic, partition), -1) + rnd.choice([1, 1, 2])
        offset = offsets[(topic, partition)]
        roll = rnd.random()
        if roll < 0.3:
            value = '{"k":"hot","v":1}'
        elif roll < 0.4:
            value = '{"v":1}'
        elif roll < 0.45:
            value = '{"k":'
        else:
            value = '{"k":"key%d","v":%d}' % (rnd.randrange(60), rnd.randrange(3))
        seconds = rnd.choice([rnd.randrange(0, 600), 100, -0.001])
        rows.append(record(value, topic=topic, partition=partition, offset=offset, seconds=seconds))
    rows += rnd.sample(rows, 10)
    return rows


CONFIGS = [TopicConfig("t1", ("k",), 60), TopicConfig("t2", ("k", "v"), 120)]


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark):
    rows = _random_records(request.param)
    df = frame(spark, rows)
    keyed = key_records(df, CONFIGS)
    plain = [(r["topic"], r["partition"], r["offset"], r["timestamp"].timestamp(), r["msg_key"])
             for r in keyed.collect()]
    return df, keyed, plain


def test_running_count_matches_model(case):
    _, keyed, plain = case
    expected = model_occurrences(plain)
    got = {(r["topic"], r["partition"], r["offset"]): r["occurrence"]
           for r in labels.running_count(keyed, partitions=5).collect()}
    assert got == expected


def test_classify_matches_model(case):
    _, keyed, plain = case
    got = {(r["topic"], r["partition"], r["offset"]): r["label"]
           for r in labels.classify(keyed).collect()}
    assert got == model_labels(plain)


def test_monitor_matches_model(case):
    df, _, plain = case
    out = monitor(df, CONFIGS).collect()
    got = {(r["topic"], int(r["window_end"].timestamp()), r["type"]): (r["n"], r["amount"]) for r in out}
    expected = {}
    for c in CONFIGS:
        sub = [p for p in plain if p[0] == c.topic]
        expected.update(model_monitor(sub, c.emit_seconds))
    assert got == expected


def test_final_totals_and_links(case):
    _, keyed, plain = case
    lab = model_labels(plain)
    totals = {(r["topic"], r["type"]): r["amount"] for r in labels.final_totals(keyed).collect()}
    expected = {}
    for (topic, _, _), label in lab.items():
        expected[(topic, label)] = expected.get((topic, label), 0) + 1
    assert totals == expected
    links = labels.link_to_first(keyed).collect()
    assert len(links) == sum(1 for v in lab.values() if v == "non_unique")


def test_shares_of_new_repeated_and_broken_records(spark):
    """Four orders in turn, each third record cut short."""
    rows = [record('{"order":{"no":%d}}' % (i % 4) if i % 3 else '{"order":{"no"', offset=i, seconds=i) for i in range(24)]
    cfg = TopicConfig("t", ("order.no",), 10)
    totals = {r["type"]: r["amount"] for r in labels.final_totals(key_records(frame(spark, rows), [cfg])).collect()}
    assert totals == {"unique": 4, "non_unique": 12, "unparsed": 8}


def test_window_sequence_example(spark):
    """Keys a, a, b, unparsed | a, c | d | b, unparsed, unparsed in four windows."""
    batches = [["a", "a", "b", None], ["a", "c"], ["d"], ["b", None, None]]
    rows, off = [], 0
    for w, keys in enumerate(batches):
        for key in keys:
            value = '{"k":"%s"}' % key if key else '{"x":1}'
            rows.append(record(value, offset=off, seconds=w * 10 + 1 + off * 0.01))
            off += 1
    cfg = TopicConfig("t", ("k",), 10)
    keyed = key_records(frame(spark, rows), [cfg])
    out = cumulative(window_label_counts(keyed, [cfg])).collect()
    got = {(int(r["window_end"].timestamp()) // 10 - 1, r["type"]): r["amount"] for r in out}
    assert got == {
        (0, "unique"): 2, (0, "non_unique"): 1, (0, "unparsed"): 1,
        (1, "unique"): 3, (1, "non_unique"): 2,
        (2, "unique"): 4,
        (3, "non_unique"): 3, (3, "unparsed"): 3,
    }


def test_label_counts_do_not_depend_on_partitioning(case, spark):
    df, _, _ = case
    a = {tuple(r) for r in monitor(df, CONFIGS).collect()}
    b = {tuple(r) for r in monitor(df.repartition(7, F.rand(3)), CONFIGS).collect()}
    assert a == b


def test_top_keys_match_a_full_sort(case, spark):
    from firstseen.plans.reports import key_counts, top_repeated_keys
    _, keyed, _ = case
    counts = [(r.topic, r.msg_key, r.records) for r in key_counts(keyed).collect()]
    expected = []
    for topic in sorted({c[0] for c in counts}):
        ranked = sorted((c for c in counts if c[0] == topic), key=lambda c: (-c[2], c[1].encode("utf-8")))
        expected += [(topic, i + 1, c[1], c[2]) for i, c in enumerate(ranked[:5])]
    got = sorted(tuple(r) for r in top_repeated_keys(keyed, 5).collect())
    assert got == sorted(expected)


def test_keys_deep_inside_messages(spark):
    """Builds that differ outside their key fields share a key; list elements and escapes are reached."""
    import json

    # Build notices made up for the test.
    def notice(step, name, log):
        return json.dumps({"build": {"steps": [{"took": 3}, {"name": name, "log/file": log}]}, "step": step})

    rows = [record(notice(i, name, "a.log"), topic="builds", offset=i, seconds=i)
            for i, name in enumerate(["pack", "test", "pack", "pack"])]
    cfg = TopicConfig("builds", ("build.steps.1.name", "build.steps.1.log~1file"), 60)
    assert sorted(r.msg_key for r in key_records(frame(spark, rows), [cfg]).collect()) == ["pack:a.log"] * 3 + ["test:a.log"]
    assert {r.type: r.amount for r in monitor(frame(spark, rows), [cfg]).collect()} == {"unique": 2, "non_unique": 2}


def test_records_without_time_arrive_last(spark):
    """A key seen only at a missing time is still unique once; missing times sort after all others."""
    rows = [record('{"k":"a"}', offset=0, seconds=5), record('{"k":"b"}', offset=1, seconds=6),
            record('{"k":"a"}', offset=2, seconds=7), record('{"k":"c"}', offset=3, seconds=1)]
    rows += [(None, b'{"k":"c"}', "t", 0, 4, None), (None, b'{"k":"z"}', "t", 0, 5, None),
             (None, b'{"k":"z"}', "t", 0, 6, None), (None, b'{"x":1}', "t", 0, 7, None)]
    cfg = TopicConfig("t", ("k",), 10)
    keyed = key_records(frame(spark, rows), [cfg])
    lab = {r.offset: r.label for r in labels.classify(keyed).collect()}
    assert lab == {0: "unique", 1: "unique", 2: "non_unique", 3: "unique", 4: "non_unique",
                   5: "unique", 6: "non_unique", 7: "unparsed"}
    occ = {r.offset: r.occurrence for r in labels.running_count(keyed).collect()}
    assert occ == {0: 1, 1: 1, 2: 2, 3: 1, 4: 2, 5: 1, 6: 2, 7: 1}
    out = cumulative(window_label_counts(keyed, [cfg])).collect()
    final = {}
    for r in sorted(out, key=lambda r: (r.window_end is None, r.window_end)):
        final[r.type] = r.amount
    assert final == {"unique": 4, "non_unique": 3, "unparsed": 1}
    untimed = {r.type: (r.n, r.amount) for r in out if r.window_end is None}
    assert untimed == {"unique": (1, 4), "non_unique": (2, 3), "unparsed": (1, 1)}


def test_key_lifetimes_match_model(case):
    import math
    from firstseen.plans.reports import key_lifetimes
    _, keyed, plain = case
    spans = {}
    for topic, _, _, seconds, key in plain:
        if key == "unparsed":
            continue
        lo, hi = spans.get((topic, key), (seconds, seconds))
        spans[(topic, key)] = (min(lo, seconds), max(hi, seconds))
    expected = {}
    for (topic, _), (lo, hi) in spans.items():
        b = math.floor(math.log2(hi - lo + 1))
        expected[(topic, b)] = expected.get((topic, b), 0) + 1
    got = {(r.topic, r.bucket): r.keys for r in key_lifetimes(keyed).collect()}
    assert got == expected


def test_links_point_at_the_first_record(case):
    _, keyed, plain = case
    first = {}
    for topic, partition, offset, seconds, key in sorted(plain, key=lambda r: (r[3], r[1], r[2])):
        first.setdefault((topic, key), (partition, offset))
    expected = {}
    for topic, partition, offset, seconds, key in plain:
        if key != "unparsed" and first[(topic, key)] != (partition, offset):
            expected[(topic, partition, offset)] = first[(topic, key)]
    got = {(r.topic, r.partition, r.offset): (r.first_partition, r.first_offset)
           for r in labels.link_to_first(keyed).collect()}
    assert got == expected
