"""Every job with a SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from conftest import tables
from keyledger.plans import enrich, feeds, live, positions, quality, upkeep
from keyledger.plans import tables as table_jobs

MODULES = [enrich, feeds, live, positions, quality, table_jobs, upkeep]


def _jobs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            sql = getattr(mod, name.upper() + "_SQL", None)
            fn = getattr(mod, name)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                out.append(pytest.param(fn, sql, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{name}"))
    return out


JOBS = _jobs()


def test_every_module_has_checked_jobs():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, job, sql, scale):
    d = tables(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no tables at {d}")
    assert_same(job(spark, d), d, sql) >= 0


SCAN_JOBS = [
    p for p in JOBS
    if p.id.split(".")[1] in {
        "asof_left_join", "default_unmatched", "rekey", "enrich_locations", "latest_location_by_name",
        "events_per_name", "stale_name_events", "unmatched_events", "snapshot_names_then", "user_table_as_of",
        "user_table_changes", "name_history", "name_history_compacted", "hot_key_chunks", "rename_activity", "daily_live_users", "observed_speeds",
        "movement_sessions", "movement_sessions_live", "hourly_occupancy", "late_events", "keyed_text_ingest", "ingest_console_updates",
        "end_to_end_trips", "peak_active_users", "unify_user_keys",
    }
]


@pytest.mark.parametrize("job,sql", SCAN_JOBS)
def test_job_matches_sql_with_every_key_split(spark, job, sql):
    d = tables("odd")
    spark.conf.set("keyledger.rowsPerKeyTask", "50")
    try:
        assert_same(job(spark, d), d, sql) >= 0
    finally:
        spark.conf.unset("keyledger.rowsPerKeyTask")


def test_split_variant_covers_the_scans():
    assert len(SCAN_JOBS) == 26
