"""Plan shape checks: no filter may inline the key expressions, scans read only needed columns."""

import pytest

from firstseen import jobs

BATCH_JOBS = [
    "decode_records", "record_metadata", "extract_paths", "leaf_text", "path_kind_summary",
    "unparsed_keys", "composite_key", "classify_records", "final_label_totals",
    "per_partition_label_totals", "key_first_seen", "duplicate_links", "unparsed_reasons",
    "tumbling_counts", "cumulative_totals", "monitor_batch", "monitor_all_topics", "monitor_backfill",
    "top_repeated_keys", "repeat_histogram", "duplicate_rate_by_window", "key_collisions",
    "near_duplicate_keys", "approx_distinct_keys", "approx_top_repeated_keys",
    "approx_occurrence_percentiles", "sampled_duplicate_rate", "partition_extents",
]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_expression_blowup(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    longest = max(len(line) for line in plan.splitlines())
    assert longest < 20_000, f"{name}: a plan line of {longest} characters"


def test_parse_runs_once_per_payload(spark, sf_small):
    plan = _plan(jobs.monitor_all_topics(spark, sf_small))
    assert plan.count("from_json") == 2  # one for record keys, one for values


@pytest.mark.parametrize("name", ["partition_extents", "consumer_lag",
                                  "offset_duplicates", "group_positions"])
def test_landing_scans_prune_payloads(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("value:binary" in line or "key:binary" in line for line in schemas)
