"""Monitor settings: one configuration row per topic, its validation and derived paths."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SETTINGS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("brokers", T.ArrayType(T.StringType())),
    T.StructField("key_paths", T.ArrayType(T.StringType())),
    T.StructField("emit_seconds", T.LongType()),
    T.StructField("sink_host", T.StringType()),
    T.StructField("sink_port", T.IntegerType()),
    T.StructField("sink_database", T.StringType()),
    T.StructField("parallelism", T.IntegerType()),
    T.StructField("checkpoint_folder", T.StringType()),
    T.StructField("production", T.BooleanType()),
])


@dataclass(frozen=True)
class TopicConfig:
    topic: str
    key_paths: tuple[str, ...]
    emit_seconds: int | None
    sink_host: str | None = None
    sink_port: int | None = None
    sink_database: str | None = None
    parallelism: int | None = None
    checkpoint_folder: str | None = None
    production: bool | None = None
    brokers: tuple[str, ...] = ()

    @property
    def has_keys(self) -> bool:
        """Usable key paths; a row with a null path has none, and ``settings_validation`` reports it."""
        return len(self.key_paths) > 0 and None not in self.key_paths

    @property
    def monitorable(self) -> bool:
        """Usable by a monitor: non-empty key paths and a positive window."""
        return self.has_keys and self.emit_seconds is not None and self.emit_seconds > 0


def read_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read monitor settings with their declared schema."""
    return spark.read.schema(SETTINGS_SCHEMA).parquet(path)


def load_configs(settings: DataFrame) -> list[TopicConfig]:
    """Read the settings rows to the driver as typed configurations : one row for each monitored topic."""
    rows = settings.collect()
    out = []
    for r in rows:
        out.append(TopicConfig(
            topic=r["topic"],
            key_paths=tuple(r["key_paths"] or ()),
            emit_seconds=r["emit_seconds"],
            sink_host=r["sink_host"], sink_port=r["sink_port"], sink_database=r["sink_database"],
            parallelism=r["parallelism"], checkpoint_folder=r["checkpoint_folder"],
            production=r["production"], brokers=tuple(r["brokers"] or ()),
        ))
    return out


def keyed_configs(configs: list[TopicConfig]) -> list[TopicConfig]:
    """Topics whose records can be keyed: a settings row with non-empty key paths."""
    return [c for c in configs if c.has_keys]


def monitor_configs(configs: list[TopicConfig]) -> list[TopicConfig]:
    """Topics a monitor can run for: non-empty key paths and a positive window."""
    return [c for c in configs if c.monitorable]


def config_for(configs: list[TopicConfig], topic: str) -> TopicConfig:
    """The configuration of one topic; KeyError when it has no settings row."""
    for c in configs:
        if c.topic == topic:
            return c
    raise KeyError(f"no settings row for topic {topic!r}")


def _blank(c):
    return c.isNull() | ~c.rlike(r"(?U)\S")


# Problem codes, in the order they are reported.
PROBLEM_CHECKS = [
    ("no_topic", lambda: _blank(F.col("topic"))),
    ("no_brokers", lambda: F.col("brokers").isNull() | (F.size("brokers") == 0)),
    ("no_key_paths", lambda: F.col("key_paths").isNull() | (F.size("key_paths") == 0)
        | F.exists("key_paths", lambda p: p.isNull() | (p == ""))),
    ("bad_emit_seconds", lambda: F.col("emit_seconds").isNull() | (F.col("emit_seconds") < 1)),
    ("no_sink_host", lambda: _blank(F.col("sink_host"))),
    ("bad_sink_port", lambda: F.col("sink_port").isNull() | (F.col("sink_port") < 1)
        | (F.col("sink_port") > 65535)),
    ("no_sink_database", lambda: _blank(F.col("sink_database"))),
    ("bad_parallelism", lambda: F.col("parallelism").isNotNull() & (F.col("parallelism") < 1)),
]


def with_problems(settings: DataFrame) -> DataFrame:
    """Add ``problems``: the ordered list of what is wrong with each settings row."""
    codes = [F.when(check(), F.lit(code)) for code, check in PROBLEM_CHECKS]
    return settings.withColumn("problems", F.filter(F.array(*codes), lambda c: c.isNotNull()))


def settings_validation(settings: DataFrame) -> DataFrame:
    """One row per settings row with at least one problem: topic and its problem codes."""
    return (with_problems(settings)
            .filter(F.size("problems") > 0)
            .select("topic", "problems"))


def config_problems(config: TopicConfig) -> list[str]:
    """The same checks for one configuration held on the driver."""
    problems = []
    if not (config.topic or "").strip():
        problems.append("no_topic")
    if not config.brokers:
        problems.append("no_brokers")
    if not config.key_paths or any(not p for p in config.key_paths):
        problems.append("no_key_paths")
    if config.emit_seconds is None or config.emit_seconds < 1:
        problems.append("bad_emit_seconds")
    if not (config.sink_host or "").strip():
        problems.append("no_sink_host")
    if config.sink_port is None or not 1 <= config.sink_port <= 65535:
        problems.append("bad_sink_port")
    if not (config.sink_database or "").strip():
        problems.append("no_sink_database")
    if config.parallelism is not None and config.parallelism < 1:
        problems.append("bad_parallelism")
    return problems


def require_valid(config: TopicConfig) -> TopicConfig:
    """Refuse to start a monitor for a configuration with problems."""
    problems = config_problems(config)
    if problems:
        raise ValueError(f"settings for topic {config.topic!r} have problems: {', '.join(problems)}")
    return config


def checkpoint_path_column(default_folder: str):
    """'file://' + folder (default when null) + 'monitor-' + topic, with no separator added."""
    folder = F.coalesce(F.col("checkpoint_folder"), F.lit(default_folder))
    return F.concat(F.lit("file://"), folder, F.lit("monitor-"), F.col("topic"))


def checkpoint_paths(settings: DataFrame, default_folder: str) -> DataFrame:
    """Where each production monitor keeps its state, and with what parallelism."""
    return (settings.filter(F.col("production"))
            .select("topic",
                    checkpoint_path_column(default_folder).alias("checkpoint_path"),
                    F.coalesce(F.col("parallelism"), F.lit(1)).cast("int").alias("parallelism")))


def checkpoint_path_for(config: TopicConfig, default_folder: str) -> str:
    """The checkpoint path of one configuration, derived as ``checkpoint_paths`` does."""
    folder = config.checkpoint_folder if config.checkpoint_folder is not None else default_folder
    return f"file://{folder}monitor-{config.topic}"


def consumer_group(config: TopicConfig) -> str:
    """The consumer group whose positions say how far a topic's monitor has read."""
    return f"kmon.{config.topic}.monitor"


# Expected-result SQL (DuckDB) for settings validation and checkpoint paths.
SETTINGS_VALIDATION_SQL = """
WITH checked AS (
  SELECT topic, list_filter([
    CASE WHEN topic IS NULL OR trim(topic) = '' THEN 'no_topic' END,
    CASE WHEN brokers IS NULL OR len(brokers) = 0 THEN 'no_brokers' END,
    CASE WHEN key_paths IS NULL OR len(key_paths) = 0
              OR len(list_filter(key_paths, lambda p: p IS NULL OR p = '')) > 0 THEN 'no_key_paths' END,
    CASE WHEN emit_seconds IS NULL OR emit_seconds < 1 THEN 'bad_emit_seconds' END,
    CASE WHEN sink_host IS NULL OR trim(sink_host) = '' THEN 'no_sink_host' END,
    CASE WHEN sink_port IS NULL OR sink_port < 1 OR sink_port > 65535 THEN 'bad_sink_port' END,
    CASE WHEN sink_database IS NULL OR trim(sink_database) = '' THEN 'no_sink_database' END,
    CASE WHEN parallelism IS NOT NULL AND parallelism < 1 THEN 'bad_parallelism' END
  ], lambda c: c IS NOT NULL) AS problems
  FROM monitor_settings
)
SELECT topic, problems FROM checked WHERE len(problems) > 0
"""

CHECKPOINT_PATHS_SQL = """
SELECT topic,
       'file://' || coalesce(checkpoint_folder, '/var/lib/firstseen/') || 'monitor-' || topic AS checkpoint_path,
       CAST(coalesce(parallelism, 1) AS INTEGER) AS parallelism
FROM monitor_settings
WHERE production
"""
