"""Streamed jobs over logs delivered in slices, with a stop and restart between slices."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import assert_same
from conftest import tables
from keyledger.operators import joins, tables as table_ops
from keyledger.plans import enrich, live
from keyledger.plans import tables as table_jobs
from keyledger.plans.positions import ENDPOINT_ALERTS_SQL
from keyledger.sources.logs import RECORD_COLUMNS, dedup_records, read_log, table_path
from keyledger.streaming import sinks
from logs import records

CUTS = ["2026-02-10 00:00:00", "2026-02-20 00:00:00"]


def deliver(spark, df, folder, tag):
    """Write ``df`` to a staging folder and copy its Parquet files into the stream's source folder."""
    stage = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.mode("overwrite").parquet(stage + "/out")
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(stage + "/out/*.parquet"))):
        shutil.copy(f, os.path.join(folder, f"{tag}-{i}.parquet"))


def slices(spark, log):
    """A log cut into three slices at the same eff_ts for every key."""
    with_eff = joins.with_eff_ts(log.where(F.col("key").isNotNull()))
    null_keys = log.where(F.col("key").isNull())
    c1, c2 = (F.to_timestamp(F.lit(c)) for c in CUTS)
    eff = F.col("eff_ts")
    parts = [with_eff.where(eff < c1), with_eff.where((eff >= c1) & (eff < c2)), with_eff.where(eff >= c2)]
    parts = [p.select(*RECORD_COLUMNS) for p in parts]
    parts[0] = parts[0].unionByName(null_keys)
    return parts


def test_live_join_over_slices_with_restarts_equals_batch(spark):
    d = tables("sf0.001")
    work = tempfile.mkdtemp(prefix="live-")
    loc = read_log(spark, table_path(d, "user_location_log"))
    info = read_log(spark, table_path(d, "user_info_log"))
    for i, (lp, ip) in enumerate(zip(slices(spark, loc), slices(spark, info))):
        deliver(spark, ip, f"{work}/info", f"s{i}")
        deliver(spark, lp, f"{work}/loc", f"s{i}")
        rows = live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
        lines = live.run_enrich_locations_live(spark, f"{work}/loc", f"{work}/info", f"{work}/out2")
    assert_same(rows.select("part_id", "seq", "key", "location", "name"), d, enrich.ASOF_LEFT_JOIN_SQL)
    assert_same(lines, d, enrich.ENRICH_LOCATIONS_SQL)


def test_name_arriving_after_its_event_does_not_revise_it(spark):
    work = tempfile.mkdtemp(prefix="late-")
    deliver(spark, records(spark, [(1, 100, "7", "3.00")]), f"{work}/loc", "a")
    deliver(spark, records(spark, [(1, 0, "8", "Eve")]), f"{work}/info", "a")
    live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
    deliver(spark, records(spark, [(2, 90, "7", "Dana")]), f"{work}/info", "b")
    deliver(spark, records(spark, [(2, 110, "7", "4.00")]), f"{work}/loc", "b")
    out = live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
    assert {(r.seq, r.name) for r in out.collect()} == {(1, None), (2, "Dana")}
    batch = joins.asof_left_join(read_log(spark, f"{work}/loc"), read_log(spark, f"{work}/info"))
    assert {(r.seq, r.name) for r in batch.collect()} == {(1, "Dana"), (2, "Dana")}


def test_old_write_arriving_later_does_not_undo_a_delete(spark):
    work = tempfile.mkdtemp(prefix="tomb-")
    deliver(spark, records(spark, [(5, 10, "k", "Ann"), (6, 20, "k", None)]), f"{work}/info", "a")
    deliver(spark, records(spark, [(1, 30, "k", "1.00")]), f"{work}/loc", "a")
    live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
    deliver(spark, records(spark, [(4, 25, "k", "Old")]), f"{work}/info", "b")
    deliver(spark, records(spark, [(2, 40, "k", "2.00"), (1, 30, "k", "1.00")]), f"{work}/loc", "b")
    out = live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
    assert sorted((r.seq, r.name) for r in out.collect()) == [(1, None), (2, None)]


def test_materialized_table_over_slices_equals_latest(spark):
    d = tables("odd")
    work = tempfile.mkdtemp(prefix="mat-")
    info = read_log(spark, table_path(d, "user_info_log"))
    for i, part in enumerate(slices(spark, info)):
        deliver(spark, part, f"{work}/info", f"s{i}")
        state = live.run_materialized_table(spark, f"{work}/info", f"{work}/out")
        # A scan while maintained shows the table of the slices delivered so far.
        so_far = read_log(spark, f"{work}/info")
        assert sorted(state.collect()) == sorted(table_ops.latest(so_far).collect())
    assert_same(state, d, table_jobs.LATEST_TABLE_SQL)


def test_delete_in_a_later_batch_removes_the_key(spark):
    work = tempfile.mkdtemp(prefix="del-")
    deliver(spark, records(spark, [(1, 0, "a", "Ann"), (2, 0, "b", "Bo")]), f"{work}/info", "a")
    assert {tuple(r) for r in live.run_materialized_table(spark, f"{work}/info", f"{work}/out").collect()} == {
        ("a", "Ann"), ("b", "Bo")
    }
    deliver(spark, records(spark, [(3, 5, "a", None), (0, 9, "b", "Older")]), f"{work}/info", "b")
    assert {tuple(r) for r in live.run_materialized_table(spark, f"{work}/info", f"{work}/out").collect()} == {
        ("b", "Bo")
    }


def test_alerts_and_lines_written_once_across_restarts(spark):
    d = tables("odd")
    work = tempfile.mkdtemp(prefix="once-")
    loc = read_log(spark, table_path(d, "user_location_log"))
    parts = slices(spark, loc)
    for i, part in enumerate(parts):
        deliver(spark, part, f"{work}/loc", f"s{i}")
        alerts = live.run_endpoint_alerts_live(spark, f"{work}/loc", f"{work}/alerts")
        lines = live.run_record_sink(spark, f"{work}/loc", f"{work}/sink")
    # Replayed copies of records already delivered come again in a late file.
    deliver(spark, parts[0].limit(200), f"{work}/loc", "replay")
    alerts = live.run_endpoint_alerts_live(spark, f"{work}/loc", f"{work}/alerts")
    lines = live.run_record_sink(spark, f"{work}/loc", f"{work}/sink")
    assert_same(alerts, d, ENDPOINT_ALERTS_SQL)
    assert_same(lines, d, live.RECORD_SINK_SQL)
    from keyledger.streaming.sinks import committed_lines

    text = committed_lines(spark, f"{work}/sink/batches")
    assert sorted(r.value for r in text.collect()) == sorted(r.line for r in lines.collect())


def test_hourly_activity_over_slices_equals_batch(spark):
    d = tables("sf0.001")
    work = tempfile.mkdtemp(prefix="hour-")
    loc = read_log(spark, table_path(d, "user_location_log"))
    parts = slices(spark, loc)
    for i, part in enumerate(parts):
        deliver(spark, part, f"{work}/loc", f"s{i}")
        got = live.run_hourly_activity(spark, f"{work}/loc", f"{work}/out")
    # Copies of early records arrive again after a restart and must not count twice.
    deliver(spark, parts[0].limit(100), f"{work}/loc", "replay")
    got = live.run_hourly_activity(spark, f"{work}/loc", f"{work}/out")
    assert_same(got, d, live.HOURLY_ACTIVITY_SQL)


def test_record_copies_in_one_batch_count_once(spark):
    log = records(spark, [(1, 0, "a", "x"), (1, 0, "a", "x"), (2, 0, "a", "y")])
    assert dedup_records(log).count() == 2


def test_continuous_monitor_dumps_after_catching_up(spark):
    d = tables("sf0.001")
    work = tempfile.mkdtemp(prefix="mon-")
    try:
        got = live.run_monitor_locations(
            spark, d, d, work, live.LOCATION_GLOB, live.INFO_GLOB, trigger={"processingTime": "1 second"}
        )
        assert len(spark.streams.active) == 2
        assert_same(got, d, live.MONITOR_LOCATIONS_SQL)
    finally:
        for q in spark.streams.active:
            q.stop()


def test_per_record_action_sees_every_record(spark):
    from keyledger.sources.logs import read_log_stream
    from keyledger.streaming.sinks import for_each_record

    work = tempfile.mkdtemp(prefix="action-")
    deliver(spark, records(spark, [(1, 0, "a", "1.00"), (2, 5, "b", None)]), f"{work}/loc", "a")
    out = os.path.join(work, "printed")
    os.makedirs(out)

    def action(row):
        with open(os.path.join(out, f"{row.part_id}-{row.seq}.txt"), "w") as f:
            f.write(f"user [{row.key}] current location [{row.value}]")

    q = for_each_record(read_log_stream(spark, f"{work}/loc"), action, f"{work}/ck")
    q.awaitTermination()
    printed = sorted(open(os.path.join(out, n)).read() for n in os.listdir(out))
    assert printed == ["user [a] current location [1.00]", "user [b] current location [None]"]


def test_snapshot_enrichment_uses_the_table_at_batch_time(spark):
    from keyledger.plans.sql import with_logs

    d = tables("odd")
    got = live.snapshot_enrich_live(spark, d)
    sql = with_logs(
        "SELECT l.part_id, l.seq, coalesce(t.value, 'unknown') AS key, l.value AS value, t.value IS NOT NULL AS is_matched, "
        "'user [' || coalesce(t.value, 'unknown') || '] current location [' || l.value || ']' AS line "
        "FROM loc l LEFT JOIN (SELECT * FROM latest WHERE value IS NOT NULL) t ON l.key = t.key"
    )
    assert_same(got, d, sql) > 0


def test_late_original_event_is_emitted_and_copies_once(spark):
    work = tempfile.mkdtemp(prefix="lateev-")
    deliver(spark, records(spark, [(1, 0, "k", "Ann")]), f"{work}/info", "a")
    deliver(spark, records(spark, [(5, 10, "k", "5.00")]), f"{work}/loc", "a")
    live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
    # A record with a lower seq arrives after a higher one, next to a copy of the first.
    deliver(spark, records(spark, [(3, 8, "k", "3.00"), (5, 10, "k", "5.00")]), f"{work}/loc", "b")
    out = live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
    assert sorted((r.seq, r.name) for r in out.collect()) == [(3, "Ann"), (5, "Ann")]


def test_log_source_takes_every_delivery_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="source-")
    os.makedirs(f"{work}/log")
    assert live.run_log_source(spark, f"{work}/log", f"{work}/out").isEmpty()
    rows = [(0, 0, "a", ""), (1, 1, None, "x"), (2, 2, " a", None)]
    for i, part in enumerate([rows[:2], rows[1:], rows[:1]]):  # later deliveries repeat records
        deliver(spark, records(spark, part), f"{work}/log", f"d{i}")
        out = live.run_log_source(spark, f"{work}/log", f"{work}/out")
    assert sorted(map(str, out.collect())) == sorted(map(str, records(spark, rows).collect()))
    assert read_log(spark, f"{work}/out/records").count() == 5


def test_a_batch_reads_only_earlier_batches_of_its_own_seqs(spark):
    work = tempfile.mkdtemp(prefix="ranges-")
    for i in range(8):
        deliver(spark, records(spark, [(10 * i + j, i, "a", str(j)) for j in range(10)]), f"{work}/log", f"b{i}")
        live.run_record_sink(spark, f"{work}/log", f"{work}/out")
    root = f"{work}/out/batches"
    assert len(sinks.overlapping_batches(spark, root, 0, 100)) == 8
    assert len(sinks.overlapping_batches(spark, root, 25, 31)) == 2
    assert sinks.overlapping_batches(spark, root, 80, 99) == []
    # A batch that was announced but never committed holds nothing.
    sinks.note_range(spark, root, 99, 80, 99)
    assert sinks.overlapping_batches(spark, root, 80, 99) == []
    deliver(spark, records(spark, [(25, 2, "a", "5"), (80, 9, "a", "new")]), f"{work}/log", "again")
    assert live.run_record_sink(spark, f"{work}/log", f"{work}/out").count() == 81


def test_live_join_splits_hot_keys_and_runs_no_python(spark):
    from keyledger.streaming.live_join import join_batch

    d = tables("odd")
    loc, info = (read_log(spark, table_path(d, n)) for n in ("user_location_log", "user_info_log"))
    events, names = loc.where("key is not null and value is not null").distinct(), info.where("key is not null")
    spark.conf.set("keyledger.rowsPerKeyTask", "20")
    try:
        joined, state = join_batch(events, names, None)
        assert_same(joined.select("part_id", "seq", "key", "location", "name"), d, enrich.ASOF_LEFT_JOIN_SQL)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (*join_batch(events, names, state), joined, state)]
        assert not any("Python" in p or "Arrow" in p for p in plans)
    finally:
        spark.conf.unset("keyledger.rowsPerKeyTask")


def test_late_event_gets_the_name_its_key_has_by_then(spark):
    work = tempfile.mkdtemp(prefix="latename-")
    deliver(spark, records(spark, [(1, 90, "k", "Ann")]), f"{work}/info", "a")
    deliver(spark, records(spark, [(1, 95, "j", "1.00")]), f"{work}/loc", "a")
    live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
    deliver(spark, records(spark, [(2, 50, "k", "2.00"), (3, 91, "k", "3.00"), (4, 99, "k", "4.00")]), f"{work}/loc", "b")
    deliver(spark, records(spark, [(2, 10, "k", "Bea")]), f"{work}/info", "b")  # its clock runs behind: in force from 90 on
    out = live.run_stream_table_left_join(spark, f"{work}/loc", f"{work}/info", f"{work}/out")
    assert sorted((r.seq, r.key, r.name) for r in out.collect()) == [(1, "j", None), (2, "k", "Ann"), (3, "k", "Bea"), (4, "k", "Bea")]


def test_table_is_scanned_between_batches_and_while_the_query_runs(spark):
    from keyledger.sources.logs import read_log_stream
    from keyledger.streaming.tables import materialize, scan

    work = tempfile.mkdtemp(prefix="scan-")
    assert scan(spark, f"{work}/checkpoint").count() == 0
    deliver(spark, records(spark, [(1, 0, "a", "Ann"), (2, 0, "b", ""), (3, 0, None, "x")]), f"{work}/info", "a")
    query = materialize(read_log_stream(spark, f"{work}/info"), f"{work}/checkpoint", trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert {tuple(r) for r in scan(spark, f"{work}/checkpoint", "names_now").collect()} == {("a", "Ann"), ("b", "")}
        deliver(spark, records(spark, [(4, 5, "a", None), (5, 5, "c", "Cy"), (0, 9, "b", "Old")]), f"{work}/info", "b")
        query.processAllAvailable()
        assert {tuple(r) for r in scan(spark, f"{work}/checkpoint").collect()} == {("b", ""), ("c", "Cy")}
    finally:
        query.stop()
    assert spark.table("names_now").columns == ["key", "value"]
