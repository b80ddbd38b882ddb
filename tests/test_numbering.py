"""Log positions without gaps, and the merged log that is numbered by them."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same
from conftest import tables
from keyledger.plans import enrich, feeds, upkeep
from keyledger.sources.logs import number_rows, read_log


def test_numbers_have_no_gaps_across_uneven_and_empty_partitions(spark, tmp_path):
    rows = spark.range(0, 1_000, 1, 12).where("id % 7 = 0 AND (id < 200 OR id > 600)")
    plain = number_rows(rows, f"{tmp_path}/plain", 40).collect()
    assert sorted(r.seq for r in plain) == list(range(41, 41 + len(plain))) and len(plain) == rows.count()
    back = number_rows(rows, f"{tmp_path}/back", order=[F.col("id").desc()], out="n").orderBy("n").collect()
    assert [r.n for r in back] == list(range(1, len(back) + 1))
    assert [r.id for r in back] == sorted((r.id for r in plain), reverse=True)
    assert number_rows(rows.where("id < 0"), f"{tmp_path}/none").count() == 0


def test_published_records_continue_the_log_without_gaps(spark, tmp_path):
    people = spark.range(0, 50, 1, 6).select(F.col("id").alias("user_id"), F.lit("n").alias("name"))
    for _ in range(2):
        feeds.publish(people, f"{tmp_path}/log", "user_id", "name", F.current_timestamp())
    seqs = sorted(r.seq for r in read_log(spark, f"{tmp_path}/log").collect())
    assert seqs == list(range(1, 101))


def test_merged_log_replays_to_the_enriched_events(spark):
    for scale in ("sf0.001", "odd"):
        merged = upkeep.merge_logs(spark, tables(scale))
        assert_same(merged, tables(scale), upkeep.MERGE_LOGS_SQL)
    names, got = {}, []
    for r in upkeep.merge_logs(spark, tables("sf0.001")).orderBy("place").collect():
        if r.log == "info":
            names[r.key] = r.value
        else:
            got.append((r.part_id, r.seq, r.key, r.value, names.get(r.key)))
    want = [tuple(r) for r in enrich.asof_left_join(spark, tables("sf0.001")).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and got
