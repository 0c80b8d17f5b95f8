"""The batch monitor run slice by slice over new records, with stored state between runs.

State lives in a folder (on shared storage) with one sub-folder per run:

    registry/run=<i>   per-key statistics of the keys seen in slice i
    totals/run=<i>     each label's total after run i
    rows/run=<i>       the monitor rows run i emitted

The registry is an append-only log merged on read: a key's first record is the
earliest over all runs, its last time the latest and its count the sum. Each
run overwrites only its own sub-folders and reads only those of earlier runs, so
running a slice again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstseen import LATEST_TIME, NON_UNIQUE, UNIQUE, UNPARSED
from firstseen.operators.keys import key_records
from firstseen.operators.labels import key_stats
from firstseen.operators.windows import with_window_end
from firstseen.plans.monitor import MONITOR_COLUMNS
from firstseen.session import read_if_present
from firstseen.sources.settings import TopicConfig

REGISTRY_COLUMNS = ["topic", "msg_key", "first_partition", "first_offset", "first_timestamp",
                    "last_timestamp", "records"]


def _earlier_runs(spark: SparkSession, folder: str, run: int) -> DataFrame | None:
    df = read_if_present(spark, folder, "run=*")
    return None if df is None else df.filter(F.col("run") < run).drop("run")


def merge_registry(entries: DataFrame) -> DataFrame:
    """Merge per-run key statistics into one row per key."""
    order = F.coalesce(F.col("first_timestamp"), F.lit(LATEST_TIME).cast("timestamp"))
    merged = entries.groupBy("topic", "msg_key").agg(
        F.min(F.struct(order.alias("_order"), "first_partition", "first_offset", "first_timestamp")).alias("_f"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.sum("records").alias("records"))
    return merged.select("topic", "msg_key", F.col("_f.first_partition").alias("first_partition"),
                         F.col("_f.first_offset").alias("first_offset"),
                         F.col("_f.first_timestamp").alias("first_timestamp"),
                         "last_timestamp", F.col("records").cast("long"))


def registry(spark: SparkSession, state: str, before_run: int | None = None) -> DataFrame | None:
    """The merged key registry, optionally as it stood before a given run."""
    folder = f"{state}/registry"
    entries = _earlier_runs(spark, folder, before_run if before_run is not None else 2**31 - 1)
    return None if entries is None else merge_registry(entries)


def upsert_registry(spark: SparkSession, keyed: DataFrame, state: str, run: int) -> None:
    """Store slice ``run``'s key statistics (replacing an earlier write of the same run)."""
    stats = key_stats(keyed).select(*REGISTRY_COLUMNS)
    stats.write.mode("overwrite").parquet(f"{state}/registry/run={run}")


def run_slice(spark: SparkSession, raw_slice: DataFrame, config: TopicConfig, state: str, run: int) -> DataFrame:
    """Monitor one time slice with the keys and totals stored by earlier runs; store the new state.

    Returns the rows this run emits: one per window and label with records in
    the slice, with n and the running amount continued from earlier runs.
    """
    keyed = key_records(raw_slice, [config])
    seen = registry(spark, state, before_run=run)
    windowed = with_window_end(keyed, [config])
    per_key_window = windowed.groupBy("topic", "msg_key", "window_end").agg(F.count(F.lit(1)).alias("c"))
    is_readable = F.col("msg_key") != UNPARSED
    slice_keys = (per_key_window.filter(is_readable)
                  .groupBy("topic", "msg_key").agg(F.min("window_end").alias("window_end")))
    if seen is not None:
        slice_keys = slice_keys.join(seen.select("topic", "msg_key"), ["topic", "msg_key"], "left_anti")
    new_keys = slice_keys.groupBy("topic", "window_end").agg(F.count(F.lit(1)).alias("_unique"))
    per_window = per_key_window.groupBy("topic", "window_end").agg(
        F.sum(F.when(is_readable, F.col("c")).otherwise(0)).alias("_readable"),
        F.sum(F.when(~is_readable, F.col("c")).otherwise(0)).alias("_unparsed"))
    both = per_window.join(new_keys, ["topic", "window_end"], "left").fillna(0, ["_unique"])
    counts = (both.select("topic", "window_end", F.explode(F.array(
        F.struct(F.lit(UNIQUE).alias("type"), F.col("_unique").alias("n")),
        F.struct(F.lit(NON_UNIQUE).alias("type"), (F.col("_readable") - F.col("_unique")).alias("n")),
        F.struct(F.lit(UNPARSED).alias("type"), F.col("_unparsed").alias("n")))).alias("t"))
        .select("topic", "window_end", "t.type", F.col("t.n").cast("long").alias("n"))
        .filter(F.col("n") > 0))
    previous = _earlier_runs(spark, f"{state}/totals", run)
    if previous is not None:
        latest = Window.partitionBy("topic", "type").orderBy(F.col("after_run").desc())
        previous = (previous.withColumn("_r", F.row_number().over(latest)).filter("_r = 1")
                    .select("topic", "type", F.col("amount").alias("_before")))
        counts = counts.join(previous, ["topic", "type"], "left")
    else:
        counts = counts.withColumn("_before", F.lit(0).cast("long"))
    w = Window.partitionBy("topic", "type").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    rows = counts.withColumn("amount", (F.coalesce(F.col("_before"), F.lit(0)) + F.sum("n").over(w))
                             .cast("long")).select(*MONITOR_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{state}/rows/run={run}")
    emitted = spark.read.parquet(f"{state}/rows/run={run}")
    totals = (emitted.groupBy("topic", "type").agg(F.max_by("amount", "window_end").alias("amount"))
              .withColumn("after_run", F.lit(run)))
    if previous is not None:
        carried = previous.select("topic", "type", F.col("_before").alias("amount")).join(
            totals.select("topic", "type"), ["topic", "type"], "left_anti").withColumn("after_run", F.lit(run))
        totals = totals.unionByName(carried)
    totals.write.mode("overwrite").parquet(f"{state}/totals/run={run}")
    upsert_registry(spark, keyed, state, run)
    return emitted


def slice_cuts(raw: DataFrame, config: TopicConfig, slices: int) -> list[int]:
    """Cut times (epoch seconds, multiples of the window) that split the topic's records evenly.

    A few records with a far-off time move no cut.
    """
    width = int(config.emit_seconds)
    shares = [k / slices for k in range(1, slices)]
    found = raw.agg(F.percentile_approx(F.unix_seconds("timestamp"), shares, 10_000)).first()[0] if shares else None
    return sorted({(t // width + 1) * width for t in found or []})


def slice_of(raw: DataFrame, cuts: list[int], i: int) -> DataFrame:
    """Records of slice i: timestamps in [cut(i-1), cut(i)), open at both ends of the list;
    records without a time belong to the last slice."""
    secs = F.unix_micros("timestamp")
    cond = F.lit(True)
    if i > 0:
        cond = cond & (secs >= F.lit(cuts[i - 1] * 1_000_000))
    if i < len(cuts):
        cond = cond & (secs < F.lit(cuts[i] * 1_000_000))
    else:
        # Records without a time arrive last, so the last slice takes them.
        cond = cond | F.col("timestamp").isNull()
    return raw.filter(cond)
