"""Upkeep jobs: key placement, erased users, corrected history, restored printouts, late session events."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import tables
from keyledger.operators import tables as table_ops
from keyledger.plans import enrich, live, upkeep
from keyledger.sources.logs import RECORD_COLUMNS, read_log
from keyledger.streaming import sinks
from logs import event_log, name_log, records


def placed(key: bytes, partitions: int) -> int:
    """A plain version of the brokers' default placement."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(key)
    whole = len(key) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(key[i : i + 4], "little") * m & mask
        h = (h * m & mask) ^ ((k ^ k >> 24) * m & mask)
    if key[whole:]:
        h = (h ^ int.from_bytes(key[whole:], "little")) * m & mask
    h = (h ^ h >> 13) * m & mask
    return ((h ^ h >> 15) & 0x7FFFFFFF) % partitions


def test_default_partition_of_keys(spark):
    keys = ["7", "1", "", " 7", "12", "123", "1234", "12345", "é", "東京", "a longer key with ünïcode 🎉"]
    rows = spark.createDataFrame([(k,) for k in [*keys, None]], "key string")
    got = dict(rows.select("key", upkeep.default_partition("key", 16)).collect())
    assert [got[k] for k in keys[:4]] == [3, 15, 9, 0]
    assert got == {k: placed(k.encode(), 16) for k in keys} | {None: None}


def test_copartitioned_logs_keep_records_order_and_table(spark):
    d = tables("odd")
    moved = upkeep.copartition_logs(spark, d).cache()
    for name, table in (("info", "user_info_log"), ("location", "user_location_log")):
        part = moved.where(F.col("log") == name)
        old = part.select("key", "value", "ts", F.col("old_part_id").alias("part_id"), F.col("old_seq").alias("seq"))
        whole = read_log(spark, f"{d}/{table}.parquet").distinct()
        assert old.exceptAll(whole).isEmpty() and whole.exceptAll(old).isEmpty()
        assert part.select("part_id", "seq").distinct().count() == part.count()
    assert moved.where("key is null and part_id <> old_part_id").isEmpty()
    assert moved.where("key is not null").groupBy("key").agg(F.countDistinct("part_id").alias("n")).where("n > 1").isEmpty()
    names = moved.where("log = 'info'").select(*RECORD_COLUMNS)
    before = table_ops.latest(read_log(spark, f"{d}/user_info_log.parquet"))
    assert sorted(table_ops.latest(names).collect()) == sorted(before.collect())


def test_purge_leaves_tombstones_and_repeats_without_effect(spark):
    work = tempfile.mkdtemp(prefix="purge-")
    name_log(spark).write.parquet(f"{work}/names")
    event_log(spark).write.parquet(f"{work}/events")
    once = upkeep.run_purge_deleted_users(spark, f"{work}/names", f"{work}/events", f"{work}/once")
    assert [tuple(r) for r in once.where("key = '3'").select("log", "value", "seq").collect()] == [("info", None, 9)]
    twice = upkeep.run_purge_deleted_users(spark, f"{work}/once/info", f"{work}/once/location", f"{work}/twice")
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_corrected_history_equals_enrichment_over_all_names(spark):
    work = tempfile.mkdtemp(prefix="correct-")
    name_log(spark).write.parquet(f"{work}/names")
    name_log(spark).where("seq < 4").write.parquet(f"{work}/early")
    event_log(spark).write.parquet(f"{work}/events")
    enrich.run_enrich_locations(spark, f"{work}/events", f"{work}/early", f"{work}/stored")
    want = enrich.run_enrich_locations(spark, f"{work}/events", f"{work}/names", f"{work}/whole").drop("line")
    stored = f"{work}/stored/rows", f"{work}/fixes"
    correct = lambda run: upkeep.run_correct_enriched(spark, *stored, f"{work}/events", f"{work}/names", run, 4)
    assert correct(0).count() > 0
    got = upkeep.read_enriched(spark, *stored)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert correct(1).count() == 0


def test_printouts_last_printing_decides_and_bad_lines_are_set_aside(spark):
    # Console lines made up for the test, some of them broken off or mixed with messages.
    head = "CreateTime:1000\tPartition:0\tOffset:"
    runs = {
        0: [head + "1\t7\t12.3", head + "1\t7\t12.34", head + "2\tnull\tnull", "Processed a total of 2 messages", ""],
        1: [head + "1\t7\t12.345", head + "3\t\ta\tb\r", head + "99999999999999999999\t7\t1", "CreateTime:1000\tPart"],
    }
    table = tempfile.mkdtemp(prefix="printed-")
    for run, lines in runs.items():
        rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
        assert upkeep.load_printed_run(spark, rows, table, run)
        assert not upkeep.load_printed_run(spark, rows, table, run)
    got = {r["seq"]: (r["key"], r["value"]) for r in upkeep.read_printed_log(spark, table).collect()}
    assert got == {1: ("7", "12.345"), 2: (None, None), 3: ("", "a\tb\r")}
    rejects = sinks.read_committed(spark, table, "line_id long, line string", "rejects")
    assert sorted(r["line_id"] for r in rejects.collect()) == [2, 3, 3, 4]


def test_late_event_joins_two_reported_sessions(spark):
    work = tempfile.mkdtemp(prefix="sessions-")
    first = [(0, 0, "1", "0"), (1, 100, "1", "5"), (2, 400, "1", "9")]
    for late, expected in (([], [1, 1, 1]), ([(3, 50, "1", "2"), (1, 100, "1", "5")], [3, 1])):
        records(spark, late or first).write.mode("append").parquet(f"{work}/log")
        table = live.run_movement_sessions_live(spark, f"{work}/log", f"{work}/out", max_files=1)
        assert [r["events"] for r in table.orderBy("session_start").collect()] == expected
