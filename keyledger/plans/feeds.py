"""Producing and ingesting logs: text updates, published tables, report lines."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import location_line, sent_line, utc_moment
from keyledger.operators import tables
from keyledger.operators.positions import normalize_positions
from keyledger.operators.records import DEFAULT_NAME
from keyledger.plans.positions import parse_sql, two_decimals_sql
from keyledger.session import new_run_dir
from keyledger.sources.logs import (
    RECORD_COLUMNS, append_records, dedup_records, number_rows, read_log, read_table, table_path, to_records,
)
from keyledger.sources.text import number_by_key, read_numbered_lines, split_keyed_lines


def _console(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "console_lines").select("line_id", "line")


def keyed_text_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console lines split at the first ':' into records; lines without one are rejects."""
    split = number_by_key(split_keyed_lines(_console(spark, tables_dir)))
    return split.select("line_id", "key", "value", "seq", (~F.col("accepted")).alias("rejected"))


_SPLIT_SQL = """
WITH s AS (
  SELECT line_id, instr(line, ':') > 0 AS accepted,
         CASE WHEN instr(line, ':') > 0 THEN substr(line, 1, instr(line, ':') - 1) END AS key,
         CASE WHEN instr(line, ':') > 0 THEN substr(line, instr(line, ':') + 1) END AS value
  FROM console_lines
), n AS (
  SELECT *, CASE WHEN accepted THEN row_number() OVER (PARTITION BY accepted, key ORDER BY line_id) END AS rank FROM s
)
"""
KEYED_TEXT_INGEST_SQL = _SPLIT_SQL + "SELECT line_id, key, value, rank AS seq, NOT accepted AS rejected FROM n"


def run_ingest_console_updates(spark: SparkSession, lines: DataFrame, name_log: str, rejects: str,
                               ts: str, base: int = 0, part_id: int = 0, ids: Sequence[str] = ("line_id",),
                               order: str = "line_id") -> DataFrame:
    """Append the accepted lines to ``name_log`` as records and the rejects to ``rejects``.

    ``ids`` name the columns that identify a line, and ``order`` the one by which lines are numbered.

    Record seqs are ``base`` plus the line's rank within its key, so a rerun
    over the same lines produces the same records; those already in the log
    (same ``part_id``, ``key`` and ``seq``) and rejects already set aside (same
    ``ids``) are not appended again. It is an error if the log holds
    another value for such a record: give the lines of another file a higher
    ``base``.
    """
    split = number_by_key(split_keyed_lines(lines), order, base)
    rows = split.select(*ids, "accepted", "key", "value", "seq")
    recs = rows.where("accepted").select(
        "key", "value", utc_moment(ts).alias("ts"), F.lit(part_id).alias("part_id"), "seq"
    )
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(name_log)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(fs_path):
        have = read_log(spark, name_log).where(
            (F.col("part_id") == part_id) & (F.col("seq") > F.lit(base))
        ).select(F.col("key").alias("_key"), F.col("seq").alias("_seq"), F.col("value").alias("_value")).distinct()
        same = (F.col("key") == F.col("_key")) & (F.col("seq") == F.col("_seq"))
        other = recs.join(have, same & ~F.col("value").eqNullSafe(F.col("_value"))).select("key", "seq").first()
        if other:
            raise ValueError(f"the log holds another value for key {other['key']!r}, seq {other['seq']}")
        recs = recs.join(have, same, "left_anti")
    append_records(recs.select(*RECORD_COLUMNS), name_log)
    bad = split.where(~F.col("accepted")).select(*ids, "line")
    rej_path = spark._jvm.org.apache.hadoop.fs.Path(rejects)
    if rej_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(rej_path):
        bad = bad.join(spark.read.parquet(rejects).select(*ids), list(ids), "left_anti")
    bad.write.mode("append").parquet(rejects)
    return rows


def ingest_console_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-typed updates appended to a name log; run twice to show a rerun appends nothing."""
    out = new_run_dir(spark, "ingest_console_updates")
    lines = _console(spark, tables_dir)
    for _ in range(2):
        rows = run_ingest_console_updates(spark, lines, f"{out}/user_info_log", f"{out}/rejects", "2026-03-02 00:00:00")
    return rows


INGEST_CONSOLE_UPDATES_SQL = _SPLIT_SQL + "SELECT line_id, accepted, key, value, rank AS seq FROM n"


def run_load_update_files(spark: SparkSession, files: str, name_log: str, rejects: str, ts: str, base: int = 0,
                          part_id: int = 0) -> DataFrame:
    """Load all ``key:value`` text files under ``files`` into ``name_log``; lines without a separator go to ``rejects``.

    Lines count in the order of the file names, then of the lines, however
    Spark divides the files for reading. Runs repeat as in
    :func:`run_ingest_console_updates`.
    """
    lines = read_numbered_lines(spark, files)
    return run_ingest_console_updates(spark, lines, name_log, rejects, ts, base, part_id, ("file_name", "line_no"), "place")


def publish(df: DataFrame, folder: str, key: str, value: str, ts, seq_after: int | None = None,
            part_id: int = 0) -> None:
    """Append ``df`` to a log folder as records, numbered after the folder's last seq.

    Seqs have no gaps, so a reader can tell that it holds every record.
    """
    spark = df.sparkSession
    if seq_after is None:
        seq_after = last_seq(spark, folder)
    recs = df.select(
        F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"),
        (ts if not isinstance(ts, str) else F.col(ts)).cast("timestamp").alias("ts"),
        F.lit(part_id).alias("part_id"),
    )
    append_records(number_rows(recs, f"{new_run_dir(spark, 'publish')}/rows", seq_after), folder)


def publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster users appended to a log folder as records, read back with the count of each pair."""
    out = new_run_dir(spark, "publish_records")
    roster = read_table(spark, tables_dir, "user_roster")
    publish(roster, f"{out}/user_info_log", "user_id", "name", F.current_timestamp())
    back = read_log(spark, f"{out}/user_info_log")
    return back.groupBy("key", "value").agg(F.count(F.lit(1)).alias("copies"))


PUBLISH_RECORDS_SQL = "SELECT user_id AS key, name AS value, count(*) AS copies FROM user_roster GROUP BY 1, 2"


def last_seq(spark: SparkSession, folder: str) -> int:
    """Highest seq in a log folder, 0 for a folder not written yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0
    return read_log(spark, folder).agg(F.max("seq")).first()[0] or 0


def run_publish_feeds(spark: SparkSession, roster: DataFrame, snapshots: DataFrame, output: str) -> DataFrame:
    """Publish the roster to ``output/user_info_log``, then snapshot positions to ``output/user_location_log``.

    Users are appended first; location seqs start after the last user seq
    and follow ``(taken_at, snapshot_id)`` without gaps. Publishing again into
    the same output appends a further round after the last one.
    """
    info, loc = f"{output}/user_info_log", f"{output}/user_location_log"
    rounds = f"{output}/staged_locations"
    publish(roster, info, "user_id", "name", F.current_timestamp(), max(last_seq(spark, info), last_seq(spark, loc)))
    after = last_seq(spark, info)
    positions = normalize_positions(snapshots, "x", keep=("snapshot_id", "user_id", "taken_at")).select(
        "snapshot_id", F.col("user_id").alias("key"), F.col("location").alias("value"),
        F.col("taken_at").alias("ts"), F.lit(0).alias("part_id"),
    )
    numbered = number_rows(positions, f"{new_run_dir(spark, 'publish')}/rows", after, ["ts", "snapshot_id"])
    numbered.select("seq", "snapshot_id").write.parquet(f"{rounds}/after={after}")
    append_records(numbered, loc)
    staged = spark.read.parquet(rounds)
    users = read_log(spark, info).select(
        F.lit("user_info").alias("topic"), F.lit(None).cast("long").alias("source_id"), "key", "value", "ts", "seq"
    )
    back = read_log(spark, loc).join(staged.select("seq", "snapshot_id"), "seq", "left")
    locs = back.select(
        F.lit("user_location").alias("topic"), F.col("snapshot_id").alias("source_id"), "key", "value", "ts", "seq"
    )
    return users.unionByName(locs)


def publish_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer from tables: roster to the name feed, rounded snapshot positions to the location feed."""
    out = new_run_dir(spark, "publish_feeds")
    roster = read_table(spark, tables_dir, "user_roster")
    snaps = read_table(spark, tables_dir, "position_snapshots")
    return run_publish_feeds(spark, roster, snaps, out)


def publish_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both feeds and report every record sent: one line with its key, value and topic."""
    return publish_feeds(spark, tables_dir).select("topic", "source_id", "key", sent_line("key", "value", "topic").alias("line"))


def run_extend_logs(spark: SparkSession, lines: DataFrame, snapshots: DataFrame, name_log: str, location_log: str,
                    output: str, ts: str) -> DataFrame:
    """Append typed name updates and then positions to two logs in use, and enrich the new positions.

    The records get log positions above all in use, in the order of
    ``line_id`` and ``snapshot_id``; records already there stay as they are.
    The names take effect at once, whatever their ``ts``. Every run writes its
    report lines and the lines without a separator to a new folder under ``output``.
    """
    run = uuid.uuid4().hex[:12]
    split = split_keyed_lines(lines)
    first, last = lines.agg(F.min("line_id"), F.max("line_id")).first()
    if first is not None:
        place = F.col("line_id") - F.lit(first) + F.lit(last_seq(spark, name_log) + 1)
        append_records(to_records(split.where("accepted"), "key", "value", utc_moment(ts), place), name_log)
        split.where("not accepted").select("line_id", "line").write.parquet(f"{output}/rejects/run={run}")

    after, first = last_seq(spark, location_log), snapshots.agg(F.min("snapshot_id")).first()[0] or 0
    place = F.col("snapshot_id") - F.lit(first) + F.lit(after + 1)
    rounded = normalize_positions(snapshots, "x", keep=("snapshot_id", "user_id", "taken_at"))
    append_records(to_records(rounded, "user_id", "location", "taken_at", place), location_log)

    new = read_log(spark, location_log).where((F.col("seq") > after) & F.col("value").isNotNull())
    table = tables.latest(read_log(spark, name_log)).select("key", F.col("value").alias("name"))
    name = F.coalesce("name", F.lit(DEFAULT_NAME))
    rows = new.join(table, "key", "left").select(
        (F.col("seq") - F.lit(after + 1) + F.lit(first)).alias("snapshot_id"), name.alias("key"), "value",
        F.col("name").isNotNull().alias("is_matched"), location_line(name, "value").alias("line"))
    rows.write.parquet(f"{output}/rows/run={run}")
    rows = spark.read.parquet(f"{output}/rows/run={run}")
    rows.select("line").write.text(f"{output}/lines/run={run}")
    return rows


def run_publish_update_enrich(spark: SparkSession, roster: DataFrame, lines: DataFrame, snapshots: DataFrame,
                              name_log: str, location_log: str, output: str) -> DataFrame:
    """Publish users, apply typed name updates, publish positions, and enrich these.

    All names count before any position. The logs may be in use already; see :func:`run_extend_logs`.
    """
    publish(roster, name_log, "user_id", "name", F.current_timestamp())
    return run_extend_logs(spark, lines, snapshots, name_log, location_log, output, "2026-03-02 00:00:00")


def publish_update_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow from tables: users, hand-typed updates and positions published, then enriched."""
    roster, snaps = (read_table(spark, tables_dir, n) for n in ("user_roster", "position_snapshots"))
    out = new_run_dir(spark, "publish_update_enrich")
    return run_publish_update_enrich(
        spark, roster, _console(spark, tables_dir), snaps, f"{out}/user_info_log", f"{out}/user_location_log", out)


def render_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location record as the monitor's report line; nulls print as null."""
    recs = dedup_records(read_log(spark, table_path(tables_dir, "user_location_log")))
    return recs.select("part_id", "seq", location_line("key", "value").alias("line"))


RENDER_LINES_SQL = (
    "SELECT part_id, seq, 'user [' || coalesce(key, 'null') || '] current location [' || coalesce(value, 'null') || ']' "
    "AS line FROM (SELECT DISTINCT * FROM user_location_log)"
)

# Rows of the location feed as published: parsed, rounded snapshot positions.
PUBLISHED_LOCATIONS_SQL = (
    f"SELECT snapshot_id AS source_id, user_id AS key, {two_decimals_sql('x')} AS value, taken_at AS ts "
    f"FROM (SELECT snapshot_id, user_id, taken_at, {parse_sql('x')} AS x FROM position_snapshots)"
)

PUBLISH_UPDATE_ENRICH_SQL = _SPLIT_SQL.rstrip() + f""", names AS (
  SELECT user_id AS key, name AS value, 0 AS place FROM user_roster
  UNION ALL SELECT key, value, line_id + 1 FROM n WHERE accepted
), last AS (
  SELECT key, value FROM names QUALIFY row_number() OVER (PARTITION BY key ORDER BY place DESC) = 1
), sent AS ({PUBLISHED_LOCATIONS_SQL})
SELECT source_id AS snapshot_id, coalesce(l.value, 'unknown') AS key, s.value, l.value IS NOT NULL AS is_matched,
  'user [' || coalesce(l.value, 'unknown') || '] current location [' || s.value || ']' AS line
FROM sent s LEFT JOIN last l ON s.key = l.key WHERE s.value IS NOT NULL
"""
