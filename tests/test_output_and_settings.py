"""Line protocol text, settings validation and checkpoint paths, decoding flags."""

from pyspark.sql import functions as F

from firstseen.functions.decode import decoded_view
from firstseen.functions.lineproto import line
from firstseen.sources.settings import (SETTINGS_SCHEMA, TopicConfig, checkpoint_path_for, checkpoint_paths,
                                        config_problems, settings_validation)

from .helpers import frame, record


def test_line_protocol_escaping(spark):
    df = spark.createDataFrame(
        [("message_counts", "test", "unique", 51, 1704067205000),
         ("message_counts", "a b,c=d", "unparsed", 25, 1704067205000),
         ("m a,b", "x=y", "non_unique", 0, -1),
         ("message_counts", "café☃", "unique", 1, 0)],
        "measurement string, topic string, type string, amount long, time_ms long")
    out = [r[0] for r in df.select(line(*[F.col(c) for c in df.columns])).collect()]
    assert out == [
        "message_counts,topic=test,type=unique amount=51i 1704067205000",
        "message_counts,topic=a\\ b\\,c\\=d,type=unparsed amount=25i 1704067205000",
        "m\\ a\\,b,topic=x\\=y,type=non_unique amount=0i -1",
        "message_counts,topic=café☃,type=unique amount=1i 0",
    ]


def _settings(spark):
    # Invented monitor configurations, one valid and the others each broken in one or more ways.
    rows = [
        ("ok", ["b:9092"], ["a.b"], 60, "h", 8086, "db", None, None, True),
        ("  ", [], [], 0, None, 0, " ", 0, "/x", False),
        ("paths", ["b:9092"], ["a", ""], None, "h", 70000, "db", 2, "/srv/x", True),
        ("nulls", None, None, -5, "h", None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SETTINGS_SCHEMA)


def test_settings_validation_codes_in_order(spark):
    got = {r.topic: r.problems for r in settings_validation(_settings(spark)).collect()}
    assert got == {
        "  ": ["no_topic", "no_brokers", "no_key_paths", "bad_emit_seconds", "no_sink_host",
               "bad_sink_port", "no_sink_database", "bad_parallelism"],
        "paths": ["no_key_paths", "bad_emit_seconds", "bad_sink_port"],
        "nulls": ["no_brokers", "no_key_paths", "bad_emit_seconds", "bad_sink_port", "no_sink_database"],
    }


def test_driver_side_checks_agree(spark):
    rows = _settings(spark).collect()
    spark_side = {r.topic: r.problems for r in settings_validation(_settings(spark)).collect()}
    for r in rows:
        c = TopicConfig(topic=r.topic, key_paths=tuple(r.key_paths or ()), emit_seconds=r.emit_seconds,
                        sink_host=r.sink_host, sink_port=r.sink_port, sink_database=r.sink_database,
                        parallelism=r.parallelism, brokers=tuple(r.brokers or ()))
        assert config_problems(c) == spark_side.get(r.topic, [])


def test_checkpoint_paths(spark):
    got = {r.topic: (r.checkpoint_path, r.parallelism)
           for r in checkpoint_paths(_settings(spark), "/default/").collect()}
    assert got == {"ok": ("file:///default/monitor-ok", 1), "paths": ("file:///srv/xmonitor-paths", 2)}
    assert checkpoint_path_for(TopicConfig("T", ("a",), 1, checkpoint_folder="/srv/x"), "/d/") == "file:///srv/xmonitor-T"


def test_decode_flags(spark):
    rows = [
        record('{"a":1}', offset=0),
        record(None, offset=1),
        record('{"a":', offset=2),
        record('{"a":1}', offset=3, key="bare"),
        record('null', offset=4, key='"k"'),
        record(b"\xc3\x28", offset=5),
    ]
    got = {r.offset: (r.malformed, r.has_value, r.key_json, r.value_json)
           for r in decoded_view(frame(spark, rows)).collect()}
    assert got[0] == (False, True, None, '{"a":1}')
    assert got[1] == (False, False, None, None)
    assert got[2] == (True, False, None, None)
    assert got[3] == (True, False, None, None)
    assert got[4] == (False, True, '"k"', "null")
    assert got[5] == (True, False, None, None)
