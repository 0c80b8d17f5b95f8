"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firstseen.session import scratch_path


def stored(rows: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """The rows written as Parquet and read back.

    Later steps do not repeat the work when an executor is lost, and the planner knows the
    table's size when it chooses how to join it. Writers and readers hold a row group in memory;
    ``group_rows`` bounds its rows where a single row takes megabytes.
    """
    path = scratch_path(rows.sparkSession, name)
    options = {"parquet.block.row.count.limit": str(group_rows)} if group_rows else {}
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
