"""Cases in which rows were once lost, revived or read wrongly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables
from keyledger.functions.columns import is_plain_key, parse_position
from keyledger.operators import joins
from keyledger.plans import feeds, live
from keyledger.sources import store
from keyledger.sources.logs import RECORD_SCHEMA, read_log, table_path
from keyledger.streaming import sinks


@pytest.fixture(scope="module")
def table_folder(spark, tmp_path_factory):
    """The smallest tables with both logs rewritten as folders of three files."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("user_location_log", "user_info_log"):
        read_log(spark, table_path(tables("sf0.001"), name)).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


STREAMED = ["log_source", "record_sink", "materialized_table", "store_scan", "stream_table_left_join", "enrich_locations_live",
            "snapshot_enrich_live", "endpoint_alerts_live", "hourly_activity", "monitor_locations"]


@pytest.mark.parametrize("job", STREAMED)
def test_streamed_jobs_read_a_folder_like_a_file(spark, table_folder, job):
    one, many = (getattr(live, job)(spark, d) for d in (tables("sf0.001"), table_folder))
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_text_ending_in_a_line_break_is_no_number_and_no_plain_key(spark):
    rows = spark.createDataFrame([("12.5\n",), ("12.5\r",), ("7\n",), ("12.5",), ("7",)], "t string")
    got = [tuple(r) for r in rows.select(parse_position("t"), is_plain_key("t")).collect()]
    assert got == [(None, False), (None, False), (None, False), (12.5, False), (7.0, True)]


def test_failed_commit_is_raised_and_a_lost_race_is_not(spark, tmp_path):
    rows = lambda path: spark.range(1).write.parquet(path)
    assert store.commit_attempt(spark, f"{tmp_path}/a", rows)
    assert not store.commit_attempt(spark, f"{tmp_path}/a", rows)

    def raced(path):
        rows(path)
        store.commit_attempt(spark, f"{tmp_path}/b", rows)

    assert not store.commit_attempt(spark, f"{tmp_path}/b", raced)
    with pytest.raises(Exception):
        store.commit_attempt(spark, f"{tmp_path}/c", lambda path: open(f"{tmp_path}/c", "w").close())


def change(spark, *rows):
    return spark.createDataFrame([(k, v, s) for k, v, s in rows], "key string, value string, seq long")


def test_older_records_change_nothing_after_merge_or_compaction(spark, tmp_path):
    old, new = f"{tmp_path}/old", f"{tmp_path}/new"
    store.write_table(spark, change(spark, ("a", "Ada", 1), ("b", "Bob", 2)), old)
    store.merge_changes(spark, old, change(spark, ("a", "Ada", 9), ("b", None, 8)), "s1")
    store.merge_changes(spark, old, change(spark, ("a", "Eve", 5)), "s2")
    store.compact_into(spark, old, new)
    store.merge_changes(spark, new, change(spark, ("b", "Bob", 3)), "s3")
    assert [tuple(r) for r in store.read_table_state(spark, new).collect()] == [("a", "Ada")]


def test_second_file_of_updates_is_appended_and_a_conflict_is_an_error(spark, tmp_path):
    def ingest(*lines):
        rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
        feeds.run_ingest_console_updates(spark, rows, f"{tmp_path}/log", f"{tmp_path}/rejects", "2026-03-02 00:00:00")
        return {(r.key, r.value) for r in read_log(spark, f"{tmp_path}/log").collect()}

    assert ingest("1:A") == {("1", "A")}
    assert ingest("2:B") == {("1", "A"), ("2", "B")}
    with pytest.raises(ValueError, match="another value"):
        ingest("1:C")


def test_publishing_twice_keeps_seqs_unique(spark, tmp_path):
    roster = spark.createDataFrame([("1", "A"), ("2", "B")], "user_id string, name string")
    snaps = spark.createDataFrame([(1, "1", "3.14159"), (2, "2", "2")], "snapshot_id long, user_id string, x string").withColumn(
        "taken_at", F.current_timestamp())
    feeds.run_publish_feeds(spark, roster, snaps, str(tmp_path))
    rows = feeds.run_publish_feeds(spark, roster, snaps, str(tmp_path)).collect()
    assert len(rows) == len({r.seq for r in rows}) == 8
    assert all(r.source_id for r in rows if r.topic == "user_location")


def test_only_hot_keys_take_the_chunked_path_with_equal_results(spark):
    events, names = (read_log(spark, table_path(tables("odd"), n)) for n in ("user_location_log", "user_info_log"))
    plain, cut = (joins.asof_left_join(events, names, n).drop("_deciding") for n in (None, 500))
    assert plain.exceptAll(cut).isEmpty() and cut.exceptAll(plain).isEmpty()


def test_records_of_a_broker_run_through_the_enricher(spark, tmp_path):
    from keyledger.sources.logs import from_kafka

    folders = []
    for name in ("user_location_log", "user_info_log"):
        rows = read_log(spark, table_path(tables("sf0.001"), name))
        folders.append(os.path.join(tmp_path, name))
        rows.select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.col("ts").alias("timestamp"),
                    F.col("part_id").alias("partition"), F.col("seq").alias("offset")).write.parquet(folders[-1])
    streams = [from_kafka(spark.readStream.schema(spark.read.parquet(f).schema).parquet(f)) for f in folders]
    got = live.run_enrich_locations_live(spark, *streams, f"{tmp_path}/out")
    want = live.enrich_locations_live(spark, tables("sf0.001"))
    assert got.exceptAll(want).isEmpty() and got.count() == want.count() > 0


def test_line_text_matches_its_rows_with_line_breaks_inside(spark, tmp_path):
    rows = [("a", "1\r", 1), ("b", "2\n3", 2), ("c\r\n", "", 3)]
    spark.createDataFrame([(k, v, None, 0, s) for k, v, s in rows], RECORD_SCHEMA).write.parquet(f"{tmp_path}/log")
    got = {r.seq: r.line for r in live.run_record_sink(spark, f"{tmp_path}/log", f"{tmp_path}/out").collect()}
    assert got == {s: f"user [{k}] current location [{v}]" for k, v, s in rows}
    text = sinks.committed_lines(spark, f"{tmp_path}/out/batches")
    assert text.count() == 5
    with pytest.raises(ValueError, match="does not hold"):
        sinks.check_lines(spark, f"{tmp_path}/out/batches", spark.createDataFrame([("x",)], "line string"))


def test_clean_log_and_quarantine_share_out_every_record(spark, tmp_path):
    from keyledger.plans.quality import run_quarantine

    log = table_path(tables("odd"), "user_location_log")
    rows = run_quarantine(spark, log, str(tmp_path))
    clean = read_log(spark, f"{tmp_path}/records/reason=ok")
    assert 0 < clean.count() < rows.count() == read_log(spark, log).distinct().count()
    assert clean.where(parse_position("value").isNull() | ~is_plain_key("key")).isEmpty()


def test_command_line_publishes_monitors_twice_and_ingests(spark, tmp_path):
    from keyledger.__main__ import main

    d, out = tables("sf0.001"), str(tmp_path)
    main(["publish", "--tables", d, "--output", f"{out}/feeds"])
    names, places = f"{out}/feeds/user_info_log", f"{out}/feeds/user_location_log"
    before = read_log(spark, names).count()
    main(["ingest", "--lines", table_path(d, "console_lines"), "--names", names, "--output", f"{out}/rejects", "--base", str(1 << 50)])
    assert read_log(spark, names).count() > before
    for _ in range(2):
        main(["monitor", "--locations", places, "--names", names, "--output", f"{out}/monitor"])
    dumps = spark.read.text(f"{out}/monitor/user_dump").groupBy("run").count().collect()
    assert len(dumps) == 2 and dumps[0]["count"] == dumps[1]["count"] > 0
