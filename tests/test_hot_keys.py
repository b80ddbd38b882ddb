"""Keys split into chunks give the same answers as whole keys, and as a plain replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyledger.operators import joins, keyed, records, tables
from keyledger.plans.positions import sessions
from keyledger.sources.logs import RECORD_SCHEMA
from keyledger.sources.text import number_by_key, split_keyed_lines

T0 = dt.datetime(2026, 2, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def random_logs(seed: int, n_names: int = 120, n_events: int = 400):
    """A skewed pair of logs: key 'h' holds most records; clocks jump back and forth."""
    rnd = random.Random(seed)
    keys = ["h"] * 6 + ["a", "b", " h", "0h", "c"]
    names, events = [], []
    for seq in range(n_names):
        t = rnd.randint(0, 500)
        value = rnd.choice(["Ann", "Bo", None, "", "ann", "Zed"])
        names.append((rnd.choice(keys + [None]), value, T0 + dt.timedelta(seconds=t), 0, seq * 3))
    for seq in range(n_events):
        t = rnd.randint(0, 520)
        events.append((rnd.choice(keys + [None]), rnd.choice(["1.00", None, "x"]), T0 + dt.timedelta(seconds=t), 1, seq * 2))
    return names, events


def replay(names, events):
    """Dictionary replay of the as-of rule: the last name with eff_ts <= the event's eff_ts."""
    def with_eff(rows):
        out, best = [], {}
        for r in sorted(rows, key=lambda r: r[4]):
            k = r[0]
            best[k] = max(best.get(k, r[2]), r[2])
            out.append((*r, best[k]))
        return out

    ns = with_eff([r for r in names if r[0] is not None])
    es = with_eff([r for r in events if r[0] is not None and r[1] is not None])
    result = {}
    for k, v, _ts, _p, seq, eff in es:
        cands = [n for n in ns if n[0] == k and n[5] <= eff]
        result[seq] = max(cands, key=lambda n: n[4])[1] if cands else None
    return result


def asof(spark, names, events, rows_per_task):
    n = spark.createDataFrame(names, RECORD_SCHEMA)
    e = spark.createDataFrame(events, RECORD_SCHEMA)
    return {r.seq: r.name for r in joins.asof_left_join(e, n, rows_per_task).collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), chunk_rows=st.sampled_from([3, 17, 10_000]))
def test_asof_join_matches_replay_for_any_split(spark, seed, chunk_rows):
    names, events = random_logs(seed)
    assert asof(spark, names, events, chunk_rows) == replay(names, events)


def test_asof_join_survives_repartitioning_and_copies(spark):
    names, events = random_logs(11)
    n = spark.createDataFrame(names + names[:30], RECORD_SCHEMA).repartition(7)
    e = spark.createDataFrame(events + events[:50], RECORD_SCHEMA).repartition(3)
    got = {r.seq: r.name for r in joins.asof_left_join(e, n, 5).collect()}
    assert got == replay(names, events)


@pytest.mark.parametrize("chunk_rows", [2, 9])
def test_split_scans_equal_whole_scans(spark, chunk_rows):
    names, events = random_logs(5)
    e = spark.createDataFrame(events, RECORD_SCHEMA).where("key IS NOT NULL")
    whole = joins.with_eff_ts(e, rows_per_task=10**9)
    split = joins.with_eff_ts(e, rows_per_task=chunk_rows)
    assert rows(whole) == rows(split)
    for direction in (-1, 1):
        a = keyed.neighbour_row(e, ["key"], ["seq"], "seq", ["value", "ts"], "n", direction, 10**9)
        b = keyed.neighbour_row(e, ["key"], ["seq"], "seq", ["value", "ts"], "n", direction, chunk_rows)
        assert rows(a) == rows(b)
    ra = keyed.rank_in_key(e, ["key"], ["seq"], "seq", "r", 10**9)
    rb = keyed.rank_in_key(e, ["key"], ["seq"], "seq", "r", chunk_rows)
    assert rows(ra) == rows(rb)


def test_split_sessions_and_history_equal_whole(spark):
    names, events = random_logs(8)
    e = spark.createDataFrame(events, RECORD_SCHEMA).where("key IS NOT NULL AND value IS NOT NULL")
    assert rows(sessions(e, 60, 10**9)) == rows(sessions(e, 60, 4))
    n = spark.createDataFrame(names, RECORD_SCHEMA)
    assert rows(tables.history(n, 10**9)) == rows(tables.history(n, 3))
    assert rows(tables.rename_stats(n, 10**9)) == rows(tables.rename_stats(n, 3))


def test_text_ranks_with_a_hot_key(spark):
    lines = spark.createDataFrame(
        [(i, f"{'7' if i % 3 else i}:v{i}") for i in range(60)] + [(100, "no separator")], "line_id long, line string"
    )
    whole = number_by_key(split_keyed_lines(lines), rows_per_task=10**9)
    split = number_by_key(split_keyed_lines(lines), rows_per_task=4)
    assert rows(whole) == rows(split)
    sevens = [r.seq for r in split.where("key = '7'").orderBy("line_id").collect()]
    assert sevens == list(range(1, 41))


def test_default_and_rekey_keep_one_row_per_event(spark):
    names, events = random_logs(3)
    n = spark.createDataFrame(names, RECORD_SCHEMA)
    e = spark.createDataFrame(events, RECORD_SCHEMA)
    j = records.default_unmatched(joins.asof_left_join(e, n))
    rk = records.rekey(j, "name", "location")
    assert rk.count() == j.count() == len(replay(names, events))
    assert rk.where(F.col("key").isNull()).count() == 0


def test_large_hot_key_plan_is_joined_not_broadcast(spark):
    names, events = random_logs(21)
    spark.conf.set("keyledger.maxBroadcastKeys", "1")
    try:
        e = spark.createDataFrame(events, RECORD_SCHEMA).where("key IS NOT NULL")
        plan = keyed.hot_key_ranges(e, ["key"], "seq", 5)
        assert plan is not None and "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()
        assert asof(spark, names, events, 5) == replay(names, events)
        whole = joins.with_eff_ts(e, rows_per_task=10**9)
        assert rows(whole) == rows(joins.with_eff_ts(e, rows_per_task=5))
    finally:
        spark.conf.unset("keyledger.maxBroadcastKeys")


def test_chunks_hold_similar_numbers_where_most_rows_fall_into_one_hour(spark):
    hour, week = 3_600_000_000, 7 * 24 * 3_600_000_000
    times = spark.range(50_000).select(
        F.lit("7").alias("key"),
        F.when(F.col("id") % 10 == 0, F.col("id") * (week // 50_000)).otherwise(3 * hour + F.col("id") * (hour // 50_000)).alias("us"),
    ).union(spark.range(40).select(F.lit("8"), F.col("id")))
    plan = keyed.hot_key_ranges(times, ["key"], "us", 1_000)
    chunks = keyed.with_chunks(times, ["key"], "us", plan).groupBy("key", keyed.CHUNK).agg(
        F.count(F.lit(1)).alias("n"), F.min("us").alias("lo"), F.max("us").alias("hi")).orderBy("key", keyed.CHUNK).collect()
    hot = [c for c in chunks if c.key == "7"]
    assert [c.n for c in chunks if c.key == "8"] == [40]
    assert len(hot) == 50 and sum(c.n for c in hot) == 50_000 and max(c.n for c in hot) < 2_000
    assert all(a.hi < b.lo for a, b in zip(hot, hot[1:]))


def test_chunks_of_extreme_equal_and_missing_positions(spark):
    far = 2**63 - 1
    values = [-far, far, 0, 0, 0, 0, None, 5, far, -far]
    d = spark.createDataFrame([("h", v) for v in values] + [("same", 3)] * 9 + [("none", None)] * 9, "key string, p long")
    out = keyed.with_chunks(d, ["key"], "p", keyed.hot_key_ranges(d, ["key"], "p", 2)).collect()
    assert len(out) == len(values) + 18
    for a in out:
        for b in out:
            if a.key == b.key and a.p is not None and b.p is not None:
                assert a[keyed.CHUNK] <= b[keyed.CHUNK] or a.p > b.p
                assert a.p != b.p or a[keyed.CHUNK] == b[keyed.CHUNK]


def test_long_hot_keys_are_joined_not_broadcast(spark):
    d = spark.createDataFrame([("k" * 5_000, i) for i in range(20)] + [("a", i) for i in range(20)], "key string, p long")
    plan = keyed.hot_key_ranges(d, ["key"], "p", 5)
    assert plan.count() == 2 and "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()
    ranks = keyed.rank_in_key(d, ["key"], ["p"], "p", "r", 5).collect()
    assert len(ranks) == 40 and all(r.r == r.p + 1 for r in ranks)
