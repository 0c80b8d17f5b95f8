"""A fresh start at the group's committed positions against a plain-Python computation."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from firstseen import jobs


def test_fresh_start_totals(spark, data_root):
    folder = str(Path(data_root) / "sf0.01")
    topic = jobs.busiest_topic(spark, folder)
    group = f"kmon.{topic}.monitor"
    keys = {(r.partition, r.offset): r.msg_key
            for r in jobs.composite_key(spark, folder).collect() if r.topic == topic}
    extents = {}
    for (partition, offset) in keys:
        lo, hi = extents.get(partition, (offset, offset))
        extents[partition] = (min(lo, offset), max(hi, offset))
    latest = {}
    for c in pq.read_table(Path(folder) / "group_offsets.parquet").to_pylist():
        if c["group_id"] == group and c["topic"] == topic:
            rank = (c["commit_time"], c["committed_offset"])
            if c["partition"] not in latest or rank > latest[c["partition"]]:
                latest[c["partition"]] = rank
    start = {}
    for partition, (lo, hi) in extents.items():
        committed = latest.get(partition, (None, None))[1]
        start[partition] = committed if committed is not None and lo <= committed <= hi + 1 else lo
    records = [(p, o) for (p, o) in keys if o >= start[p]]
    arrival = {(r.partition, r.offset): (r.timestamp, r.partition, r.offset)
               for r in jobs.topic_scan(spark, folder, [topic]).collect()}
    seen, totals = set(), Counter()
    for p, o in sorted(records, key=lambda po: arrival[po]):
        key = keys[(p, o)]
        if key == "unparsed":
            totals["unparsed"] += 1
        elif key in seen:
            totals["non_unique"] += 1
        else:
            seen.add(key)
            totals["unique"] += 1
    got = {r.type: r.amount for r in jobs.monitor_from_group_offsets(spark, folder, topic).collect()}
    assert got == dict(totals)
