"""Backfill over archive plus live records against a plain-Python merge and count."""

from collections import Counter
from pathlib import Path

from firstseen import jobs
from firstseen.operators.keys import key_records
from firstseen.sources import records as src
from firstseen.sources.settings import config_for


def test_backfill_final_totals(spark, data_root):
    folder = str(Path(data_root) / "sf0.01")
    topic = jobs.busiest_topic(spark, folder)
    config = config_for(jobs.configs(spark, folder), topic)
    live = {(r.partition, r.offset): (r.timestamp, r.msg_key)
            for r in key_records(jobs.stored_records(spark, folder), [config]).collect()}
    archived = {(r.partition, r.offset): (r.timestamp, r.msg_key)
                for r in key_records(src.archive_as_raw(jobs.stored_archive(spark, folder)), [config]).collect()}
    merged = {**archived, **live}
    seen, totals = set(), Counter()
    for (p, o), (ts, key) in sorted(merged.items(), key=lambda kv: (kv[1][0], kv[0][0], kv[0][1])):
        if key == "unparsed":
            totals["unparsed"] += 1
        elif key in seen:
            totals["non_unique"] += 1
        else:
            seen.add(key)
            totals["unique"] += 1
    rows = jobs.monitor_backfill(spark, folder, topic).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.window_end):
        last[r.type] = r.amount
    assert last == dict(totals)
    assert sum(last.values()) == len(merged)
