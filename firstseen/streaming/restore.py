"""Monitors over landed records: restoring lost checkpoints, and committing positions in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.operators.keys import key_records
from firstseen.sources.replay import land_slices, replay_slices
from firstseen.sources.settings import TopicConfig, require_valid
from firstseen.streaming.live import monitor_session
from firstseen.streaming.monitor import monitor_query_name, published_to, start_totals_query, totals_in_checkpoint

SLICES = 4  # micro-batches into which records are cut


def run_in_order(records: DataFrame, config: TopicConfig, folder: str, checkpoint: str, first: int = 0,
                 commit: Callable[[DataFrame, int], None] | None = None, copies: bool = True) -> None:
    """Count a topic's raw or keyed records, in a few micro-batches of rising offsets.

    Every partition is read in the order of its offsets, so each position that ``commit`` gets has all
    records before it counted. ``first`` numbers the first micro-batch: a later run on the same
    ``folder`` and ``checkpoint`` needs a higher one, and goes on with the state it finds. Records
    may hold copies of a position, also of one counted by an earlier run, unless ``copies`` is off:
    then the state keeps readable keys only.
    """
    keyed = records if "msg_key" in records.columns else key_records(records, [config])
    ends = records.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    if ends["low"] is None:
        return
    width = (ends["high"] - ends["low"]) // SLICES + 1
    land_slices(keyed, F.lit(first) + F.floor((F.col("offset") - ends["low"]) / width), f"{folder}/landing")
    query = start_totals_query(
        replay_slices(monitor_session(records.sparkSession, config), f"{folder}/landing"), [config], checkpoint,
        published_to(f"{folder}/published"), monitor_query_name(config.topic), {"processingTime": "0 seconds"}, copies=copies, commit=commit)
    query.processAllAvailable()
    query.stop()


def restore_monitor(history: DataFrame, fresh: DataFrame, config: TopicConfig, folder: str, checkpoint: str) -> DataFrame:
    """Rebuild a monitor whose checkpoint was lost, then go on with the records that it had not read.

    ``history`` and ``fresh`` are keyed records of the topic, each position once in both together; they
    are read several times, so store them first where keys are costly. Returns topic, type, restored (the label's
    total over history alone) and amount (its total after all records). A key seen in history is
    never unique again. ``checkpoint`` is new; later runs continue it without the history.
    """
    require_valid(config)
    spark = history.sparkSession
    run_in_order(history, config, folder, checkpoint, copies=False)
    none = spark.createDataFrame([], "topic string, type string, amount long")
    seen = not history.isEmpty()
    # Kept as rows: the state moves on once the fresh records are counted.
    restored = spark.createDataFrame((totals_in_checkpoint(spark, checkpoint) if seen else none).collect(), none.schema)
    run_in_order(fresh, config, folder, checkpoint, first=SLICES, copies=False)
    after = totals_in_checkpoint(spark, checkpoint) if seen or not fresh.isEmpty() else none
    return after.join(restored.withColumnRenamed("amount", "restored"), ["topic", "type"], "left").select(
        "topic", "type", F.coalesce("restored", F.lit(0)).cast("long").alias("restored"), "amount")
