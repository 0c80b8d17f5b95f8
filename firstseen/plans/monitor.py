"""The batch uniqueness monitor: decode, key, label, count per window, accumulate.

Input is raw records as stored (copies of a position are collapsed after
keying) and the topics' configurations. Output, per topic, window and label
with records: n (the window's count) and amount (the label's running total).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from firstseen.operators.keys import key_records
from firstseen.operators.windows import cumulative, window_label_counts
from firstseen.sources.settings import TopicConfig, monitor_configs

MONITOR_COLUMNS = ["topic", "window_end", "type", "n", "amount"]


def monitor(raw: DataFrame, configs: list[TopicConfig]) -> DataFrame:
    """Run the monitor for every usable topic; topics never share keys or totals."""
    usable = monitor_configs(configs)
    if not usable:
        raise ValueError("no settings row with key paths and a positive window")
    keyed = key_records(raw, usable)
    return cumulative(window_label_counts(keyed, usable)).select(*MONITOR_COLUMNS)


def monitor_keyed(keyed: DataFrame, configs: list[TopicConfig]) -> DataFrame:
    """The windowed part of the monitor over records that already carry msg_key."""
    return cumulative(window_label_counts(keyed, configs)).select(*MONITOR_COLUMNS)
