"""Days, hours and audit moments are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import tables
from keyledger.plans import live, positions
from keyledger.plans import tables as table_jobs


@pytest.fixture()
def kolkata(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "job,sql",
    [
        (table_jobs.daily_live_users, table_jobs.DAILY_LIVE_USERS_SQL),
        (table_jobs.user_table_as_of, table_jobs.USER_TABLE_AS_OF_SQL),
        (table_jobs.user_table_changes, table_jobs.USER_TABLE_CHANGES_SQL),
        (table_jobs.merge_user_table, table_jobs.MERGE_USER_TABLE_SQL),
        (positions.endpoint_touch_counts, positions.ENDPOINT_TOUCH_COUNTS_SQL),
        (live.hourly_activity, live.HOURLY_ACTIVITY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_calendar_jobs_ignore_session_zone(kolkata, job, sql):
    d = tables("odd")
    assert_same(job(kolkata, d), d, sql) > 0
