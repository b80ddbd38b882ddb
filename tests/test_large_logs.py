"""Jobs over large logs shuffle the records once, and a key with much of a log fills no task's memory."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyledger.operators import keyed, records
from keyledger.plans import positions, upkeep
from keyledger.sources.logs import RECORD_SCHEMA, append_records

T0 = dt.datetime(2026, 2, 2)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def log(spark):
    rnd = random.Random(4)
    made = [(rnd.choice(["h", "h", "h", "a", "b"]), "1.0", T0 + dt.timedelta(seconds=rnd.randint(0, 9_000)), 0, i) for i in range(300)]
    return spark.createDataFrame(made + made[:40], RECORD_SCHEMA)


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copies_of_hot_keys_are_dropped_in_the_chunks_of_the_scan(spark, log):
    cuts = keyed.hot_key_ranges(log, ["key"], "seq", 50)
    chunks = keyed.chunked(log, ["key"], "seq", cuts, distinct_first=True)
    ranked = chunks.groupBy("key", keyed.CHUNK).agg(F.count(F.lit(1)).alias("n"))
    assert plan(ranked).count("Exchange hashpartitioning") == 1
    assert ranked.agg(F.sum("n")).first()[0] == 300


def test_sessions_shuffle_the_events_of_hot_keys_once(log):
    # The final sessions and those at the edges of chunks read the same shuffled events; only the edges move again.
    assert plan(positions.sessions(log, 60, 50)).count("Exchange hashpartitioning") == 3
    assert rows(positions.sessions(log, 60, 50)) == rows(positions.sessions(log, 60, 10**9))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_long_sessions_join_across_chunks(spark, seed):
    rnd = random.Random(seed)
    parts = []
    for i in range(150):
        start = T0 + dt.timedelta(seconds=rnd.randint(0, 40_000))
        length = rnd.choice([0, 5, 90, 90, 4_000 if i % 25 == 0 else 30])
        parts.append((rnd.choice("hhhb"), start, start + dt.timedelta(seconds=length), rnd.randint(1, 5)))
    d = spark.createDataFrame(parts, "key string, session_start timestamp, session_end timestamp, events long")
    expected = []
    for key in "hb":
        for _, start, end, n in sorted(p for p in parts if p[0] == key):
            if expected and expected[-1][0] == key and start - expected[-1][2] <= dt.timedelta(seconds=60):
                expected[-1] = (key, expected[-1][1], max(end, expected[-1][2]), expected[-1][3] + n)
            else:
                expected.append((key, start, end, n))
    for rows_per_task in (4, 10**9):
        assert rows(positions.merged_sessions(d, 60, rows_per_task)) == sorted(expected, key=repr)


def test_both_logs_are_prepared_in_one_shuffle(log):
    events, _ = records.prepare_logs(log, log)
    assert plan(events).count("Exchange hashpartitioning") == 1


def test_users_are_looked_up_without_sorting_the_log(spark, log, no_broadcast):
    users = log.where("key = 'h'").select("key").distinct()
    for found, keys in ((upkeep.without_users(log, users), {"a", "b"}), (upkeep.of_users(log, users), {"h"})):
        assert "SortMergeJoin" not in plan(found) and "ShuffledHashJoin" in plan(found)
        assert {r.key for r in found.collect()} == keys
    assert upkeep.without_users(log, users).count() == log.distinct().where("key <> 'h'").count()


def test_keys_are_united_once_each(log):
    assert upkeep.united_keys(log, 16).count() == 3


def test_chunks_of_busy_users_are_counted_in_one_shuffle_of_the_log(spark, log, tmp_path):
    append_records(log, f"{tmp_path}/user_location_log.parquet")
    found = positions.hot_key_chunks(spark, str(tmp_path), 100)
    assert plan(found).count("Scan parquet") == 1
    counts = {r.key: r["count"] for r in log.distinct().groupBy("key").count().collect()}
    assert {r.key: r.n for r in found.groupBy("key").agg(F.sum("events").alias("n")).collect()} == {
        k: n for k, n in counts.items() if n > 100}
