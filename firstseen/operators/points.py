"""Metric points built from cumulative totals, and their line-protocol text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.functions.lineproto import line

DEFAULT_MEASUREMENT = "message_counts"


def metric_points(totals: DataFrame, measurement: str = DEFAULT_MEASUREMENT,
                  time_column: str = "window_end") -> DataFrame:
    """One point per cumulative row: measurement, topic and type tags, amount, time in epoch ms."""
    if not measurement:
        raise ValueError("measurement must be a non-empty name")
    return totals.select(F.lit(measurement).alias("measurement"), "topic", "type",
                         F.col("amount").cast("long").alias("amount"),
                         F.unix_millis(F.col(time_column)).alias("time_ms"))


def live_points(totals: DataFrame, measurement: str = DEFAULT_MEASUREMENT) -> DataFrame:
    """Points stamped with the wall clock at emit time, as a live stream publishes them."""
    return totals.select(F.lit(measurement).alias("measurement"), "topic", "type",
                         F.col("amount").cast("long").alias("amount"),
                         F.unix_millis(F.current_timestamp()).alias("time_ms"))


def with_lines(points: DataFrame) -> DataFrame:
    """Add ``line``: the point rendered as line-protocol text."""
    return points.withColumn("line", line(F.col("measurement"), F.col("topic"), F.col("type"),
                                          F.col("amount"), F.col("time_ms")))


def points_of_lines(lines: DataFrame) -> DataFrame:
    """Columns topic, type, amount and time_ms of the points that a column ``line`` spells; undoes ``with_lines``."""
    tag = r"((?:\\.|[^ ,\\])*)"
    found = rf"^{tag},topic={tag},type={tag} amount=(-?\d+)i (-?\d+)$"
    part = [F.regexp_extract("line", found, k) for k in range(2, 6)]
    tags = [F.regexp_replace(p, r"\\([, =])", "$1") for p in part[:2]]
    return lines.select(tags[0].alias("topic"), tags[1].alias("type"), part[2].cast("long").alias("amount"), part[3].cast("long").alias("time_ms"))
