"""Running aggregates along an order within large groups, without one task per group.

A group (a topic partition, a message key) may hold a large share of all
records. Rows are range-partitioned on (group, order), which cuts a large group
into contiguous runs handled by different tasks. Each run is scanned locally;
what earlier runs contribute comes from a small per-(group, run) aggregate with
its own running aggregate, joined back on (group, run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _runs(df: DataFrame, group: list[str], order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (df.repartitionByRange(n, *group, *order)
            .withColumn("_run", F.spark_partition_id()))
    # The run id depends on how rows were cut into tasks; materialise it once so
    # every use, and any recomputation, sees the same runs.
    return runs.checkpoint(eager=True)


def prior_max(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same group strictly earlier in ``order``."""
    runs = _runs(df, group, order, partitions)
    local_w = (Window.partitionBy(*group, "_run").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = runs.withColumn("_local_prior", F.max(value).over(local_w))
    per_run = runs.groupBy(*group, "_run").agg(F.max(value).alias("_run_max"))
    earlier = Window.partitionBy(*group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    per_run = per_run.withColumn("_before", F.max("_run_max").over(earlier)).drop("_run_max")
    joined = local.join(per_run, [*group, "_run"], "left")
    return (joined.withColumn(out, F.greatest(F.col("_local_prior"), F.col("_before")))
            .drop("_run", "_local_prior", "_before"))
