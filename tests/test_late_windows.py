"""Late records per window against a plain-Python scan of each partition."""

import random

from firstseen.plans.landing import late_record_windows
from firstseen.sources.settings import TopicConfig

from .helpers import frame, record


def test_late_record_windows_match_model(spark):
    rnd = random.Random(5)
    rows = []
    for partition in range(3):
        t = 0.0
        for offset in range(150):
            t += rnd.uniform(0, 20)
            seconds = t - rnd.choice([0, 0, 0, 0, 45, 200])
            rows.append(record('{"k":1}', topic="t", partition=partition, offset=offset, seconds=seconds))
    cfg = TopicConfig("t", ("k",), 60)
    expected = {}
    for partition in range(3):
        prior = None
        for r in sorted((r for r in rows if r[3] == partition), key=lambda r: r[4]):
            end = (int(r[5].timestamp() // 60) + 1) * 60
            records, late = expected.get(end, (0, 0))
            expected[end] = (records + 1, late + (1 if prior is not None and end < prior else 0))
            prior = end if prior is None else max(prior, end)
    out = late_record_windows(frame(spark, rows), [cfg]).collect()
    got = {int(r.window_end.timestamp()): (r.records, r.late) for r in out}
    assert got == expected
