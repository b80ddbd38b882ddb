"""Approximate summaries meet their stated bounds against exact answers."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from conftest import tables
from keyledger.plans import positions
from keyledger.sources.logs import dedup_records, read_log, table_path, usable_events


def usable(spark, scale):
    d = tables(scale)
    return d, usable_events(dedup_records(read_log(spark, table_path(d, "user_location_log"))))


def test_heavy_keys_bounds(spark):
    for scale in ("sf0.01", "odd"):
        d, ev = usable(spark, scale)
        n = ev.count()
        exact = {r.key: r.c for r in ev.groupBy("key").agg(F.count(F.lit(1)).alias("c")).collect()}
        got = {r.key: r.est_events for r in positions.approx_heavy_keys(spark, d).collect()}
        for key, c in exact.items():
            if c >= 0.01 * n:
                assert key in got
        for key, est in got.items():
            assert exact[key] >= 0.009 * n
            assert abs(est - exact[key]) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_hourly_users_within_five_percent(spark, scale):
    d, ev = usable(spark, scale)
    exact = {
        r.hour: r.c for r in ev.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(F.count_distinct("key").alias("c")).collect()
    }
    got = {r.hour: r.est_users for r in positions.approx_hourly_active_users(spark, d).collect()}
    assert set(got) == set(exact)
    for hour, c in exact.items():
        if c <= 100:
            assert got[hour] == c
        else:
            assert abs(got[hour] - c) <= 0.05 * c
