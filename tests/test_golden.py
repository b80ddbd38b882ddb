"""Hand-checked cases for the table, the joins, text ingest and positions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyledger.functions.columns import parse_position, two_decimals
from keyledger.operators import joins, records, tables
from keyledger.sources.text import number_by_key, split_keyed_lines
from logs import EVENTS, at, event_log, name_log


def test_latest_table_keeps_last_write_and_drops_deleted_keys(spark):
    got = {tuple(r) for r in tables.latest(name_log(spark)).collect()}
    assert got == {("1", "Alice"), ("2", "Rob"), ("4", "Webber"), ("5", "")}


def test_latest_table_ignores_row_order_and_copies(spark):
    log = name_log(spark)
    shuffled = log.unionByName(log).repartition(5).orderBy(F.rand(7))
    assert sorted(tables.latest(shuffled).collect()) == sorted(tables.latest(log).collect())


def test_compact_keeps_last_record_with_tombstones(spark):
    got = {(r.key, r.value, r.seq) for r in tables.compact(name_log(spark)).collect()}
    assert got == {("1", "Alice", 0), ("2", "Rob", 8), ("3", None, 9), ("4", "Webber", 4), ("5", "", 10)}
    assert sorted(tables.latest(tables.compact(name_log(spark))).collect()) == sorted(
        tables.latest(name_log(spark)).collect()
    )


@pytest.mark.parametrize("rows_per_task", [None, 1])
def test_asof_join_names_in_force_at_event_time(spark, rows_per_task):
    if rows_per_task:
        spark.conf.set("keyledger.rowsPerKeyTask", str(rows_per_task))
    try:
        j = records.default_unmatched(joins.asof_left_join(event_log(spark), name_log(spark), rows_per_task))
        got = {r.seq: (r.name, r.is_matched) for r in j.collect()}
    finally:
        spark.conf.unset("keyledger.rowsPerKeyTask")
    want = {s: (name, matched) for (s, _t, k, v, name, matched, _now) in EVENTS if k is not None and v is not None}
    assert got == want


def test_snapshot_join_uses_current_table(spark):
    from keyledger.sources.logs import usable_events

    j = joins.snapshot_left_join(usable_events(event_log(spark)), tables.latest(name_log(spark)))
    got = {r.seq: r.name if r.name is not None else "unknown" for r in j.collect()}
    want = {s: now for (s, _t, k, v, _n, _m, now) in EVENTS if k is not None and v is not None}
    assert got == want


def test_as_of_table_and_history_agree_at_every_moment(spark):
    log = name_log(spark)
    hist = tables.history(log).collect()
    for t in [0, 15, 20, 30, 45, 47, 50, 55, 60, 100]:
        moment = at(t)
        live = {
            (r.key, r.value) for r in hist
            if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)
        }
        assert {tuple(r) for r in tables.as_of(log, moment).collect()} == live, t


def test_keyed_text_lines_split_at_first_separator(spark):
    lines = spark.createDataFrame(
        [(1, "4:Webber"), (2, "5:a:b"), (3, "6:"), (4, ":x"), (5, "nosep"), (6, "4:Again"), (7, "")],
        "line_id long, line string",
    )
    got = {r.line_id: (r.accepted, r.key, r.value, r.seq) for r in number_by_key(split_keyed_lines(lines)).collect()}
    assert got == {
        1: (True, "4", "Webber", 1), 2: (True, "5", "a:b", 1), 3: (True, "6", "", 1), 4: (True, "", "x", 1),
        5: (False, None, None, None), 6: (True, "4", "Again", 2), 7: (False, None, None, None),
    }


@pytest.mark.parametrize(
    "text,x,shown",
    [
        ("0.125", 0.125, "0.13"), ("2.675", 2.675, "2.68"), ("-0.001", -0.001, "-0.00"), ("1234.5", 1234.5, "1234.50"),
        (" +25.00\t", 25.0, "25.00"), (".5", 0.5, "0.50"), ("1.0E3", 1000.0, "1000.00"), ("7.", 7.0, "7.00"),
        ("NaN", None, None), ("Infinity", None, None), ("1e400", None, None), ("12,50", None, None),
        ("", None, None), (None, None, None), ("abc", None, None), ("0x1F", None, None), ("１２.５０", None, None),
    ],
)
def test_position_text_parse_and_two_decimals(spark, text, x, shown):
    row = spark.createDataFrame([(text,)], "x string").select(
        parse_position("x").alias("x"), two_decimals(parse_position("x")).alias("s")
    ).first()
    assert (row.x, row.s) == (x, shown)


def test_kafka_shaped_rows_map_to_records(spark):
    import datetime as dt

    from keyledger.sources.logs import from_kafka

    # Made-up broker rows: key and value bytes, a null value as a tombstone.
    rows = [(b"7", b"Ann", dt.datetime(2026, 2, 2), 3, 10), (b"7", None, dt.datetime(2026, 2, 3), 3, 11)]
    df = spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp, partition int, offset long")
    got = [tuple(r) for r in from_kafka(df).orderBy("seq").collect()]
    assert got == [("7", "Ann", dt.datetime(2026, 2, 2), 3, 10), ("7", None, dt.datetime(2026, 2, 3), 3, 11)]
    assert tables.latest(from_kafka(df)).count() == 0
