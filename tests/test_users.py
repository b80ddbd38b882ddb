"""Trips, peaks, the live board and united keys on small logs made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyledger.__main__ import main
from keyledger.operators import tables as table_ops
from keyledger.plans import live, upkeep
from keyledger.sources.logs import read_log
from logs import at, event_log, name_log, records

HOUR = 3_600_000_000


def test_board_equals_the_records_so_far_after_every_batch(spark, tmp_path):
    names = [(0, 0, "1", "Ann"), (1, 50, "2", "unknown"), (2, 20, "1", None), (3, 10, "3", ""), (4, 0, "1", "Eve"), (5, 0, None, "x")]
    events = [(0, 0, "1", "5.00"), (1, 9, "2", "x"), (2, 3, "1", "7.00"), (3, 3, "2", None), (4, 9, "3", " "), (5, 9, "9", "1")]
    (tmp_path / "names").mkdir()
    (tmp_path / "events").mkdir()
    seen = {"names": [], "events": []}
    # Late names, late positions and copies; the job stops and starts again between the deliveries.
    for log, seqs in [("events", [2, 5]), ("names", [2, 3]), ("names", [0, 2]), ("events", [0, 1, 3, 4]), ("names", [1, 4, 5])]:
        rows = [r for r in {"names": names, "events": events}[log] if r[0] in seqs]
        records(spark, rows).write.mode("append").parquet(str(tmp_path / log))
        seen[log] += rows
        board = live.run_live_user_board(spark, str(tmp_path / "events"), str(tmp_path / "names"), str(tmp_path / "out"), max_files=1)
        name = {k: v for _, _, k, v in sorted(seen["names"], key=lambda r: r[0])}
        want = {k: (name[k] if name.get(k) is not None else "unknown", name.get(k) is not None, v, at(t))
                for _, t, k, v in sorted(seen["events"], key=lambda r: r[0]) if v is not None}
        assert {r[0]: tuple(r)[1:] for r in board.collect()} == want


def test_united_keys_let_a_deletion_reach_the_other_form(spark, tmp_path):
    records(spark, [(0, 0, "07", "Ann"), (1, 9, " 7", None), (2, 5, "8", "Bo"), (3, 1, None, "x"), (4, 2, "00", "Zed")]).write.parquet(
        str(tmp_path / "names"))
    event_log(spark).write.parquet(str(tmp_path / "events"))
    main(["unify", "--names", str(tmp_path / "names"), "--locations", str(tmp_path / "events"), "--output", str(tmp_path / "out")])
    names = read_log(spark, str(tmp_path / "out" / "info"))
    assert sorted(map(tuple, table_ops.latest(names).select("key", "value").collect())) == [("0", "Zed"), ("8", "Bo")]
    assert names.count() == 5
    assert names.select("part_id", "seq").distinct().count() == 5


def test_united_keys_lose_no_record_and_keep_their_order(spark, tmp_path):
    name_log(spark).write.parquet(str(tmp_path / "names"))
    event_log(spark).write.parquet(str(tmp_path / "events"))
    rows = upkeep.run_unify_user_keys(spark, str(tmp_path / "names"), str(tmp_path / "events"), str(tmp_path / "out"))
    back = rows.select("log", "key", "value", "ts", F.col("old_seq").alias("seq")).collect()
    want = [(log, r.key, r.value, r.ts, r.seq) for log, df in (("info", name_log(spark)), ("location", event_log(spark))) for r in df.collect()]
    assert sorted(map(str, map(tuple, back))) == sorted(map(str, want))
    two = rows.where("log = 'info' and key = '2'").orderBy("place").select("old_seq", "place").collect()
    assert [tuple(r) for r in two] == [(1, 1), (5, 2), (7, 3), (8, 4)]
