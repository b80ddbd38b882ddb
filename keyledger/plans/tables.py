"""Jobs over the name changelog as a table: current, as-of, history, changes, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import utc_moment
from keyledger.operators import graph, records, tables
from keyledger.plans.sql import with_logs
from keyledger.session import new_run_dir
from keyledger.sources import store
from keyledger.sources.logs import (
    RECORD_COLUMNS, append_records, dedup_records, keyed_changelog, read_log, read_table, table_path,
)

# Moments the audit jobs look at (UTC).
AS_OF_MOMENT = "2026-02-16 00:00:00"
CHANGES_FROM = "2026-02-09 00:00:00"
CHANGES_TO = "2026-02-23 00:00:00"
MERGE_SLICE_FROM = "2026-02-16 00:00:00"


def name_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "user_info_log"))


def latest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current name table: last write per key wins and tombstones delete."""
    return tables.latest(name_log(spark, tables_dir))


LATEST_TABLE_SQL = with_logs("SELECT key, value FROM latest WHERE value IS NOT NULL")


def compact_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's last record, tombstones included, written to a new log folder and read back."""
    out = new_run_dir(spark, "compact_changelog")
    append_records(tables.compact(name_log(spark, tables_dir)), out)
    return read_log(spark, out)


COMPACT_CHANGELOG_SQL = with_logs(
    "SELECT key, value, ts, part_id, seq FROM info QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1"
)


def user_table_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name table as it stood at the audit moment."""
    return tables.as_of(name_log(spark, tables_dir), AS_OF_MOMENT)


def _as_of_sql(moment: str) -> str:
    return (
        "SELECT key, value FROM (SELECT key, value FROM info_e "
        f"WHERE eff_ts <= TIMESTAMPTZ '{moment}+00' "
        "QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1) WHERE value IS NOT NULL"
    )


USER_TABLE_AS_OF_SQL = with_logs(_as_of_sql(AS_OF_MOMENT))


def user_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys added, removed or renamed between two moments."""
    return tables.changes_between(name_log(spark, tables_dir), CHANGES_FROM, CHANGES_TO)


USER_TABLE_CHANGES_SQL = with_logs(
    f"SELECT coalesce(a.key, b.key) AS key, a.value AS old_value, b.value AS new_value, "
    "CASE WHEN a.key IS NULL THEN 'added' WHEN b.key IS NULL THEN 'removed' ELSE 'changed' END AS change "
    f"FROM ({_as_of_sql(CHANGES_FROM)}) a FULL OUTER JOIN ({_as_of_sql(CHANGES_TO)}) b ON a.key = b.key "
    "WHERE a.value IS DISTINCT FROM b.value"
)


def name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name a user held, with the interval in which it was in force."""
    return tables.history(name_log(spark, tables_dir))


NAME_HISTORY_SQL = with_logs(
    "SELECT key, seq, value, valid_from, valid_to FROM (SELECT key, seq, value, eff_ts AS valid_from, "
    "lead(eff_ts) OVER (PARTITION BY key ORDER BY seq) AS valid_to FROM info_e) WHERE value IS NOT NULL"
)


def name_history_compacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each user's name actually changed: the history with repeated writes of a name merged."""
    return tables.merged_history(name_log(spark, tables_dir))


NAME_HISTORY_COMPACTED_SQL = with_logs(
    "SELECT key, seq, value, valid_from, valid_to FROM (SELECT key, seq, value, eff_ts AS valid_from, "
    "lead(eff_ts) OVER (PARTITION BY key ORDER BY seq) AS valid_to FROM (SELECT *, row_number() OVER w = 1 OR "
    "value IS DISTINCT FROM lag(value) OVER w AS differs FROM info_e WINDOW w AS (PARTITION BY key ORDER BY seq)) "
    "WHERE differs) WHERE value IS NOT NULL"
)


def rename_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: writes, tombstones, renames, revivals and distinct names."""
    return tables.rename_stats(name_log(spark, tables_dir))


RENAME_ACTIVITY_SQL = with_logs(
    "SELECT key, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones, "
    "count(*) FILTER (WHERE value IS NOT NULL AND has_prev AND prev IS NOT NULL AND prev <> value) AS renames, "
    "count(*) FILTER (WHERE value IS NOT NULL AND has_prev AND prev IS NULL) AS revivals, "
    "count(DISTINCT value) AS distinct_names FROM (SELECT key, value, "
    "lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev, "
    "row_number() OVER (PARTITION BY key ORDER BY seq) > 1 AS has_prev FROM info) GROUP BY key"
)


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by more than one key in the current table."""
    return tables.name_collisions(tables.latest(name_log(spark, tables_dir)))


NAME_COLLISIONS_SQL = with_logs(
    "SELECT value AS name, count(*) AS keys FROM latest WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"
)


def daily_live_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live users in the name table at the end of each UTC day of the log."""
    return tables.daily_live(name_log(spark, tables_dir))


DAILY_LIVE_USERS_SQL = with_logs(
    "SELECT CAST(day AS DATE) AS day, count(*) FILTER (WHERE value IS NOT NULL) AS live_users FROM ("
    "  SELECT d.day, i.key, i.value FROM (SELECT CAST(unnest(generate_series("
    "    (SELECT CAST(min(ts AT TIME ZONE 'UTC') AS DATE) FROM user_info_log), "
    "    (SELECT CAST(max(ts AT TIME ZONE 'UTC') AS DATE) FROM user_info_log), INTERVAL 1 DAY)) AS DATE) AS day) d "
    "  LEFT JOIN info_e i ON (i.eff_ts AT TIME ZONE 'UTC') < d.day + INTERVAL 1 DAY "
    "  QUALIFY row_number() OVER (PARTITION BY d.day, i.key ORDER BY i.seq DESC) = 1"
    ") GROUP BY day"
)


def shared_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys linked, directly or through others, by having held the same name.

    Most names belong to one key and link nothing, so only shared ones enter the search.
    """
    named = keyed_changelog(name_log(spark, tables_dir)).where("value is not null and value <> ''")
    held = named.select("key", "value").distinct()
    shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("value")
    groups = graph.components(held.join(shared, "value", "left_semi"), "key", "value")
    alone = named.select("key").distinct().join(groups, "key", "left_anti")
    return groups.union(alone.select("key", F.col("key").alias("group_id"), F.lit(1).cast("long").alias("group_size")))


SHARED_NAME_GROUPS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT key, value FROM user_info_log WHERE key IS NOT NULL AND value IS NOT NULL AND value <> ''
), edges AS (
  SELECT DISTINCT a.key AS src, b.key AS dst FROM nodes a JOIN nodes b ON a.value = b.value
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS key, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src
"""


def roster_sync(roster: DataFrame, current: DataFrame) -> DataFrame:
    """Records that make ``current`` agree with the roster for every roster user."""
    r = roster.select(F.col("user_id").alias("key"), F.col("name").alias("value"))
    c = current.select(F.col("key").alias("_ck"), F.col("value").alias("old_value"))
    j = r.join(c, r["key"] == c["_ck"], "left")
    need = (F.col("value").isNull() & F.col("old_value").isNotNull()) | (
        F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("old_value"))
    )
    return j.where(need).select("key", "value", "old_value")


def roster_sync_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name records to publish so the name table matches the roster; appended to a log folder."""
    roster = read_table(spark, tables_dir, "user_roster")
    log = name_log(spark, tables_dir)
    out = new_run_dir(spark, "roster_sync_records")
    roster_sync(roster, tables.latest(log)).write.parquet(f"{out}/sync")
    result = spark.read.parquet(f"{out}/sync")
    last_seq = log.agg(F.max("seq")).first()[0] or 0
    append_records(records_after(result, last_seq), f"{out}/user_info_log")
    return result


def records_after(rows: DataFrame, last_seq: int, part_id: int = 0) -> DataFrame:
    """Rows ``(key, value)`` as log records stamped now, with seqs after ``last_seq``.

    ``monotonically_increasing_id`` gives unique ids without moving rows
    into one task, so the seqs are unique but need not be dense.
    """
    return rows.select(
        "key", "value", F.current_timestamp().alias("ts"), F.lit(part_id).alias("part_id"),
        (F.lit(last_seq + 1) + F.monotonically_increasing_id()).cast("long").alias("seq"),
    ).select(*RECORD_COLUMNS)


ROSTER_SYNC_RECORDS_SQL = with_logs(
    "SELECT r.user_id AS key, r.name AS value, l.value AS old_value FROM user_roster r "
    "LEFT JOIN (SELECT * FROM latest WHERE value IS NOT NULL) l ON r.user_id = l.key "
    "WHERE (r.name IS NULL AND l.value IS NOT NULL) OR (r.name IS NOT NULL AND l.value IS DISTINCT FROM r.name)"
)


def merge_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the table before a cut, then merge the changelog slice after it into the store.

    The merge is applied twice to show that a repeated merge changes nothing.
    """
    log = dedup_records(name_log(spark, tables_dir))
    cut = log.where(F.col("ts") >= utc_moment(MERGE_SLICE_FROM)).agg(F.min("seq")).first()[0]
    if cut is None:
        older, newer = log, log.limit(0)
    else:
        older, newer = log.where(F.col("seq") < cut), log.where(F.col("seq") >= cut)
    path = new_run_dir(spark, "merge_user_table")
    store.write_table(spark, older, path, "base")
    store.merge_changes(spark, path, newer, f"slice-{cut}")
    store.merge_changes(spark, path, newer, f"slice-{cut}")
    return store.read_table_state(spark, path)


MERGE_USER_TABLE_SQL = LATEST_TABLE_SQL


def drop_null_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the join and the table can use, from both logs, tagged by log."""
    ev = read_log(spark, table_path(tables_dir, "user_location_log"))
    return records.drop_null_records(ev, name_log(spark, tables_dir))


DROP_NULL_RECORDS_SQL = with_logs(
    "SELECT 'location' AS log, key, value, ts, part_id, seq FROM loc "
    "UNION ALL SELECT 'info', key, value, ts, part_id, seq FROM info"
)
