"""Time-series line protocol: escaping and rendering of metric points as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_measurement(c: Column) -> Column:
    """Backslash before commas and spaces."""
    return F.regexp_replace(c, r"([, ])", r"\\$1")


def escape_tag(c: Column) -> Column:
    """Backslash before commas, spaces and '='."""
    return F.regexp_replace(c, r"([, =])", r"\\$1")


def line(measurement: Column, topic: Column, label: Column, amount: Column, time_ms: Column) -> Column:
    """measurement,topic=<topic>,type=<label> amount=<amount>i <time_ms>"""
    return F.concat(escape_measurement(measurement),
                    F.lit(",topic="), escape_tag(topic),
                    F.lit(",type="), escape_tag(label),
                    F.lit(" amount="), amount.cast("string"), F.lit("i "),
                    time_ms.cast("string"))
