"""Key collisions and near-duplicate keys on hand-built messages."""

from firstseen.operators.keys import key_records
from firstseen.plans.reports import key_collisions, near_duplicate_keys
from firstseen.sources.settings import TopicConfig

from .helpers import frame, record


def test_collisions_from_unescaped_separator(spark):
    cfg = TopicConfig("t", ("a", "b"), 60)
    rows = [record('{"a":"x:y","b":"z"}', offset=0), record('{"a":"x","b":"y:z"}', offset=1),
            record('{"a":"x","b":"y:z"}', offset=2), record('{"a":"p","b":"q"}', offset=3)]
    out = [tuple(r) for r in key_collisions(key_records(frame(spark, rows), [cfg], with_components=True)).collect()]
    assert out == [("t", "x:y:z", 2, 3)]


def test_near_duplicates_by_case_space_and_unicode_form(spark):
    cfg = TopicConfig("t", ("a",), 60)
    composed, decomposed = "caf\u00e9", "cafe\u0301"
    rows = [record('{"a":"%s"}' % composed, offset=0), record('{"a":"%s"}' % decomposed, offset=1),
            record('{"a":" CAF\u00c9 "}', offset=2), record('{"a":"%s"}' % composed, offset=3),
            record('{"a":"other"}', offset=4)]
    out = near_duplicate_keys(key_records(frame(spark, rows), [cfg], with_components=True)).collect()
    assert len(out) == 1
    row = out[0]
    assert row.normal_key == composed
    assert row.keys == sorted([composed, decomposed, " CAF\u00c9 "], key=lambda k: k.encode("utf-8"))
    assert row.records == 4
