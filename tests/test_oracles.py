"""Queries with expected-result SQL: Spark results equal DuckDB's over the same tables."""

from pathlib import Path

import pytest

from firstseen import jobs
from firstseen.plans import landing
from firstseen.sources import records, settings

from .oracle import duck_rows, same_rows, spark_rows

CASES = {
    "topic_scan": (jobs.topic_scan, records.TOPIC_SCAN_SQL),
    "archive_scan": (jobs.archive_scan, records.ARCHIVE_SCAN_SQL),
    "settings_validation": (jobs.settings_validation, settings.SETTINGS_VALIDATION_SQL),
    "checkpoint_paths": (jobs.checkpoint_paths, settings.CHECKPOINT_PATHS_SQL),
    "partition_extents": (jobs.partition_extents, landing.PARTITION_EXTENTS_SQL),
    "offset_duplicates": (jobs.offset_duplicates, landing.OFFSET_DUPLICATES_SQL),
    "out_of_order_records": (jobs.out_of_order_records, landing.OUT_OF_ORDER_RECORDS_SQL),
    "group_positions": (jobs.group_positions, landing.GROUP_POSITIONS_SQL),
    "consumer_lag": (jobs.consumer_lag, landing.CONSUMER_LAG_SQL),
    "bounded_read": (jobs.bounded_read, jobs.BOUNDED_READ_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    folder = str(Path(data_root) / scale)
    got = spark_rows(job(spark, folder))
    expected = duck_rows(folder, sql)
    assert len(got) == len(expected)
    assert same_rows(got, expected)
