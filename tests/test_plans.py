"""Physical plans: one exchange for the enricher, partial aggregation, pruned scans, no pairs."""

from __future__ import annotations

import re

import pytest

from conftest import tables
from keyledger.operators import joins, tables as table_ops
from keyledger.plans import enrich, positions, quality
from keyledger.plans import tables as table_jobs
from keyledger.sources.logs import dedup_records, read_log, usable_events

PAIRS = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_JOBS = [
    enrich.asof_left_join, enrich.default_unmatched, enrich.rekey, enrich.snapshot_left_join,
    enrich.latest_location_by_name, enrich.events_per_name, enrich.stale_name_events, enrich.unmatched_events,
    table_jobs.latest_table, table_jobs.user_table_as_of, table_jobs.user_table_changes, table_jobs.name_history,
    table_jobs.rename_activity, table_jobs.name_collisions, table_jobs.drop_null_records,
    positions.normalize_positions, positions.project_positions, positions.endpoint_alerts,
    positions.current_locations, positions.observed_speeds, positions.endpoint_touch_counts,
    positions.position_histogram, positions.movement_sessions, positions.approx_hourly_active_users,
    positions.approx_position_quantiles, quality.partition_offsets, quality.duplicate_report, quality.key_variants,
    quality.orphan_location_keys, quality.silent_users, quality.user_activity_span, quality.late_events,
    quality.speed_table_issues,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_batch_plans_have_no_pairs_no_python_and_keyed_windows(spark, job):
    text = plan(job(spark, tables("sf0.001")))
    for node in PAIRS + PYTHON:
        assert node not in text, node
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_enricher_shuffles_once(spark):
    text = plan(enrich.asof_left_join(spark, tables("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_latest_table_aggregates_partially_and_prunes_columns(spark):
    text = plan(table_jobs.latest_table(spark, tables("sf0.001")))
    exchange = text.index("Exchange hashpartitioning(key")
    assert "partial_max_by" in text[exchange:]
    assert re.search(r"ReadSchema: struct<key:string,value:string,seq:bigint>", text)


def test_alert_filters_reach_the_scan(spark):
    df = positions.endpoint_alerts(spark, tables("sf0.001"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(key), IsNotNull(value)]" in text


def test_lookups_in_a_table_saved_by_key_shuffle_only_the_events(spark, tmp_path):
    logs = [read_log(spark, f"{tables('odd')}/{t}.parquet") for t in ("user_info_log", "user_location_log")]
    latest, events = table_ops.latest(logs[0]), usable_events(dedup_records(logs[1]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        saved = table_ops.save_by_key(latest, "names_by_key", str(tmp_path / "names"))
        for part in (events, events.where("seq % 2 = 0")):
            found = joins.snapshot_left_join(part, saved)
            assert "SortMergeJoin" in plan(found)
            assert plan(found).count("Exchange hashpartitioning") == 2  # copies of events, then their keys
            want = joins.snapshot_left_join(part, latest)
            assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS names_by_key")
