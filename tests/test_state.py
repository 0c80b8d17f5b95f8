"""Stored state, settings and limits that must fail loudly or be left out."""

import pytest
from pyspark.sql import functions as F

from firstseen import jobs
from firstseen.operators.sketches import approx_top_repeated_keys
from firstseen.plans import incremental
from firstseen.sources import settings as cfg
from firstseen.sources.records import kafka_options

KEYED = "topic string, msg_key string"


def test_white_space_settings_and_null_key_paths(spark):
    row = ("t", ["b:1"], ["k", None], 5, "\t", 80, "\n", None, None, True)
    table = spark.createDataFrame([row], cfg.SETTINGS_SCHEMA)
    assert cfg.settings_validation(table).first()["problems"] == ["no_key_paths", "no_sink_host", "no_sink_database"]
    assert cfg.monitor_configs(cfg.load_configs(table)) == []


def test_cuts_split_records_evenly(spark, data_root):
    folder = f"{data_root}/sf0.01"
    config = cfg.config_for(jobs.configs(spark, folder), jobs.busiest_topic(spark, folder))
    stored = jobs.stored_records(spark, folder).filter(F.col("topic") == config.topic)
    cuts = incremental.slice_cuts(stored, config, 4)
    sizes = [incremental.slice_of(stored, cuts, i).count() for i in range(len(cuts) + 1)]
    assert len(sizes) == 4 and min(sizes) > 0.15 * sum(sizes)
    assert all(c % config.emit_seconds == 0 for c in cuts)


def test_kafka_start_and_limits():
    opts = kafka_options(["b:9092"], ["x", "y"], starting_offsets={"x": {"0": 5}}, max_offsets_per_trigger=100)
    assert opts["subscribe"] == "x,y" and opts["startingOffsets"] == '{"x": {"0": 5}}'
    assert opts["maxOffsetsPerTrigger"] == "100" and opts["failOnDataLoss"] == "true"
