"""Decoding and key building on hand-made messages."""

import pytest

from firstseen.operators.keys import key_records, path_nodes
from firstseen.sources.settings import TopicConfig

from .helpers import frame, record

# (value text, key paths, expected message key)
KEY_CASES = [
    ('{"a":"x","b":"y"}', "a,b", "x:y"),
    ('{"a":"x"}', "a,b", "x:"),
    ('{"b":"y"}', "a,b", "unparsed"),
    ('{"a":""}', "a", "unparsed"),
    ('{"a":null}', "a", "null"),
    ('{"a":null}', "a.b", "unparsed"),
    ('{"a":{"b":1}}', "a", "unparsed"),
    ('{"a":[1,2]}', "a", "unparsed"),
    ('{"a":"[1,2]"}', "a", "[1,2]"),
    ("7", "a", "unparsed"),
    ('{"a":true}', "a", "true"),
    ('{"a":1}', "a", "1"),
    ('{"a":"1"}', "a", "1"),
    ('{"a":1.0}', "a", "1.0"),
    ('{"a":1.50}', "a", "1.5"),
    ('{"a":1e2}', "a", "100.0"),
    ('{"a":12345678.5}', "a", "1.23456785E7"),
    ('{"a":0.0001}', "a", "1.0E-4"),
    ('{"a":123456789012345678901234}', "a", "123456789012345678901234"),
    ('{"a":"x:y","b":"z"}', "a,b", "x:y:z"),
    ('{"a":"x","b":"y:z"}', "a,b", "x:y:z"),
    ('{"a":"unparsed"}', "a", "unparsed"),
    ('{"a":"unparsed","b":"y"}', "a,b", "unparsed:y"),
    ('{"A":"x"}', "a", "unparsed"),
    ('{"a":["p","q"]}', "a.1", "q"),
    ('{"a":{"1":"z"}}', "a.1", "z"),
    ('{"a":{"b":"x"}}', "a/b", "x"),
    ('{"a/b":"x"}', "a~1b", "x"),
    ('{"a.b":"x"}', "a.b", "unparsed"),
    ("{'a':'x'}", "a", "x"),
    ('{"a":"x","a":"y"}', "a", "y"),
    ('{"a":"x"} junk', "a", "x"),
    ('{"a":"x","b":', "a", "unparsed"),
    ('{"a":"x","b":NaN}', "a", "unparsed"),
    ('{a:"x"}', "a", "unparsed"),
    ('{"a":1,"b":true}', "a,b", "1:true"),
    ('{"a":" X "}', "a", " X "),
    ('{"a":%s}' % ("1" * 40), "a", "1" * 40),
    ('{"a":{"b":[0,-%s]}}' % ("7" * 45), "a.b.1", "-" + "7" * 45),
    ('{"a":1234567890123456789.0}', "a", "1.2345678901234568E18"),
    ('{"a":12345678901234567890}', "a", "12345678901234567890"),
    ('{"a":-0.0}', "a", "-0.0"),
    ('{"a":-0.0e5}', "a", "-0.0"),
    ('{"a":0.0}', "a", "0.0"),
    ('{"a":5,"a":1e40}', "a", "1.0E40"),
    (r'''{"it's \"so\"":{"b":"x"}}''', 'it\'s "so".b', "x"),
    ('{"it\'s":2.50}', "it's", "2.5"),
]


@pytest.fixture(scope="module")
def keyed_cases(spark):
    rows, configs = [], []
    for i, (value, paths, _) in enumerate(KEY_CASES):
        topic = f"case{i}"
        rows.append(record(value, topic=topic, offset=i))
        configs.append(TopicConfig(topic=topic, key_paths=tuple(paths.split(",")), emit_seconds=60))
    out = key_records(frame(spark, rows), configs).collect()
    return {r["topic"]: r["msg_key"] for r in out}


@pytest.mark.parametrize("i", range(len(KEY_CASES)))
def test_message_key(keyed_cases, i):
    value, paths, expected = KEY_CASES[i]
    assert keyed_cases[f"case{i}"] == expected, (value, paths)


def test_whole_record_cases(spark):
    cfg = TopicConfig(topic="t", key_paths=("a",), emit_seconds=60)
    rows = [
        record('{"a":"x"}', offset=1, key='"id"'),
        record('{"a":"x"}', offset=2, key="id"),
        record(None, offset=3),
        record(b"", offset=4),
        record(None, offset=5, key="id"),
        record(b'{"a":"\xff"}', offset=6),
    ]
    out = {r["offset"]: (r["msg_key"], r["reason"])
           for r in key_records(frame(spark, rows), [cfg], with_reason=True).collect()}
    assert out[1] == ("x", None)
    assert out[2] == ("unparsed", "malformed_key")
    assert out[3] == ("unparsed", "tombstone")
    assert out[4] == ("unparsed", "malformed_value")
    assert out[5] == ("unparsed", "malformed_key")
    assert out[6] == ("unparsed", "malformed_value")


def test_reason_for_sentinel_and_empty_first(spark):
    cfg = TopicConfig(topic="t", key_paths=("a",), emit_seconds=60)
    rows = [record('{"a":"unparsed"}', offset=1), record('{"b":1}', offset=2)]
    out = {r["offset"]: r["reason"] for r in key_records(frame(spark, rows), [cfg], with_reason=True).collect()}
    assert out == {1: "sentinel_value", 2: "empty_first_component"}


def test_path_kinds(spark):
    cfg = TopicConfig(topic="t", key_paths=("o", "a", "s", "n", "b", "z", "m"), emit_seconds=60)
    rows = [record('{"o":{"k":1},"a":[1],"s":"x","n":2.5,"b":false,"z":null}'),
            record('{"o":', offset=1)]
    nodes = path_nodes(frame(spark, rows), [cfg]).collect()
    kinds = {(r["offset"], r["path"]): r["kind"] for r in nodes}
    assert [kinds[(0, p)] for p in cfg.key_paths] == [
        "object", "array", "string", "number", "boolean", "null", "missing"]
    assert all(kinds[(1, p)] == "missing" for p in cfg.key_paths)
    texts = {(r["offset"], r["path"]): r["text"] for r in nodes}
    assert [texts[(0, p)] for p in cfg.key_paths] == ["", "", "x", "2.5", "false", "null", ""]


def test_copies_of_a_position_collapse(spark):
    cfg = TopicConfig(topic="t", key_paths=("a",), emit_seconds=60)
    rows = [record('{"a":"x"}', offset=1)] * 3 + [record('{"a":"x"}', offset=2)]
    assert key_records(frame(spark, rows), [cfg]).count() == 2
