"""Publishing and ingesting logs: laws the written logs must keep."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same
from conftest import tables
from keyledger.plans import feeds
from keyledger.sources.logs import read_log, read_table


def test_publish_feeds_orders_users_before_locations(spark):
    d = tables("odd")
    out = feeds.publish_feeds(spark, d)
    users = out.where("topic = 'user_info'")
    locs = out.where("topic = 'user_location'")
    assert users.count() == read_table(spark, d, "user_roster").count()
    assert users.agg(F.max("seq")).first()[0] < locs.agg(F.min("seq")).first()[0]
    w = Window.orderBy("ts", "source_id")
    ordered = locs.select("seq", F.lag("seq").over(w).alias("prev"))
    assert ordered.where("prev IS NOT NULL AND prev >= seq").count() == 0
    assert_same(locs.select("source_id", "key", "value", "ts"), d, feeds.PUBLISHED_LOCATIONS_SQL)
    assert locs.select("seq").distinct().count() == locs.count()


def test_console_rerun_appends_nothing_twice(spark):
    d = tables("odd")
    work = tempfile.mkdtemp(prefix="console-")
    lines = read_table(spark, d, "console_lines").select("line_id", "line")
    for _ in range(3):
        rows = feeds.run_ingest_console_updates(spark, lines, f"{work}/log", f"{work}/rejects", "2026-03-02 00:00:00")
    log = read_log(spark, f"{work}/log")
    accepted = rows.where("accepted")
    assert log.count() == accepted.count()
    assert log.select("seq", "key").distinct().count() == log.count()
    back = log.join(accepted, ["key", "seq"], "left_anti")
    assert back.count() == 0
    rejects = spark.read.parquet(f"{work}/rejects")
    assert rejects.count() == rows.where("NOT accepted").count()


def test_published_records_read_back_intact(spark):
    d = tables("odd")
    got = feeds.publish_records(spark, d)
    assert got.where("copies <> 1").count() == 0
    roster = read_table(spark, d, "user_roster")
    both = got.join(roster, (got.key == roster.user_id) & got.value.eqNullSafe(roster.name), "full_outer")
    assert both.where("key IS NULL OR user_id IS NULL").count() == 0


def test_publishing_twice_keeps_seqs_unique(spark):
    folder = tempfile.mkdtemp(prefix="pub-") + "/log"
    roster = read_table(spark, tables("sf0.001"), "user_roster")
    feeds.publish(roster, folder, "user_id", "name", F.current_timestamp())
    feeds.publish(roster, folder, "user_id", "name", F.current_timestamp())
    log = read_log(spark, folder)
    assert log.count() == 2 * roster.count()
    assert log.select("seq").distinct().count() == log.count()


def test_extending_logs_twice_returns_the_same_rows_and_keeps_old_records(spark, tmp_path):
    d = tables("odd")
    names, locations = f"{tmp_path}/a/names", f"{tmp_path}/b/locations"
    old = read_log(spark, f"{d}/user_info_log.parquet")
    old.write.parquet(names)
    roster, lines, snaps = (read_table(spark, d, t) for t in ("user_roster", "console_lines", "position_snapshots"))
    first = feeds.run_publish_update_enrich(spark, roster, lines, snaps, names, locations, f"{tmp_path}/out")
    second = feeds.run_extend_logs(spark, lines, snaps, names, locations, f"{tmp_path}/out", "2026-03-03 00:00:00")
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty() and not first.isEmpty()
    assert read_log(spark, locations).select("seq").distinct().count() == 2 * snaps.count()
    log, last = read_log(spark, names), old.agg(F.max("seq")).first()[0]
    assert log.where(F.col("seq") <= last).exceptAll(old).isEmpty() and old.exceptAll(log).isEmpty()
    new = log.where(F.col("seq") > last)
    assert new.count() == new.select("seq").distinct().count() == roster.count() + 2 * lines.where("line like '%:%'").count()
    text = spark.read.option("recursiveFileLookup", "true").text(f"{tmp_path}/out/lines", lineSep="\n")
    assert text.count() == 2 * first.selectExpr("explode(split(line, '\\n'))").count()
