"""Archive reconciliation against a plain-Python count over the stored rows."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firstseen import jobs


def _expected(folder):
    live = {(r["topic"], r["partition"], r["offset"]): r
            for r in pq.read_table(Path(folder) / "topic_records.parquet").to_pylist()}
    arch = {(r["topic"], r["partition"], r["offset"]): r
            for r in pq.read_table(Path(folder) / "archived_records.parquet").to_pylist()}

    def text(b):
        return None if b is None else b.decode("utf-8", "replace")

    out = defaultdict(lambda: [0, 0, 0, 0])
    for pos in set(live) | set(arch):
        counts = out[pos[:2]]
        if pos not in live:
            counts[0] += 1
        elif pos not in arch:
            counts[1] += 1
        else:
            counts[2] += 1
            lv, ar = live[pos], arch[pos]
            ms = round(lv["timestamp"].timestamp() * 1000)
            if text(lv["key"]) != ar["key"] or text(lv["value"]) != ar["value"] or ms != ar["timestamp_ms"]:
                counts[3] += 1
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_matches_plain_count(spark, data_root, scale):
    folder = str(Path(data_root) / scale)
    got = {(r.topic, r.partition): (r.archive_only, r.live_only, r.both, r.mismatched)
           for r in jobs.archive_reconciliation(spark, folder).collect()}
    assert got == _expected(folder)
