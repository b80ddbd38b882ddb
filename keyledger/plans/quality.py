"""Data-quality jobs over the logs, the roster and the speed table: what consumers must handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.columns import canonical_key, is_plain_key, parse_position, seconds_between
from keyledger.operators import joins
from keyledger.plans.positions import parse_sql
from keyledger.plans.sql import with_logs
from keyledger.session import new_run_dir
from keyledger.sources.logs import (
    INFO_LOG, LOCATION_LOG, RECORD_COLUMNS, dedup_records, read_log, read_table, table_path,
    usable_events,
)


def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_log(spark, table_path(tables_dir, "user_info_log")),
        read_log(spark, table_path(tables_dir, "user_location_log")),
    )


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs in one frame with a ``log`` column; ``.distinct()`` on it drops copies per log."""
    info, loc = _logs(spark, tables_dir)
    return info.select(F.lit(INFO_LOG).alias("log"), *RECORD_COLUMNS).unionByName(
        loc.select(F.lit(LOCATION_LOG).alias("log"), *RECORD_COLUMNS)
    )


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and source partition: records, keys, null keys and the seq and time ranges."""
    recs = _tagged(spark, tables_dir).distinct()
    return recs.groupBy("log", "part_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("keys"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
    )


PARTITION_OFFSETS_SQL = """
WITH r AS (
  SELECT DISTINCT 'info' AS log, key, value, ts, part_id, seq FROM user_info_log
  UNION ALL SELECT DISTINCT 'location', key, value, ts, part_id, seq FROM user_location_log
)
SELECT log, part_id, count(*) AS records, count(DISTINCT key) AS keys, count(*) FILTER (WHERE key IS NULL) AS null_keys,
  min(seq) AS min_seq, max(seq) AS max_seq, min(ts) AS min_ts, max(ts) AS max_ts FROM r GROUP BY log, part_id
"""


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log: raw rows, distinct records, replayed rows and resent records.

    A resent record repeats another record's key, value and ts under a higher
    seq: in each group of equal ``(key, value, ts)`` all above the lowest seq are resent.
    """
    raw = _tagged(spark, tables_dir)
    rows = raw.groupBy("log").agg(F.count(F.lit(1)).alias("rows"))
    recs = raw.distinct()
    by_seq = recs.groupBy("log", "key", "value", "ts", "seq").agg(F.count(F.lit(1)).alias("n"))
    groups = by_seq.groupBy("log", "key", "value", "ts").agg(
        F.sum("n").alias("n"), F.min(F.struct("seq", "n"))["n"].alias("first"))
    per_log = groups.groupBy("log").agg(F.sum("n").alias("records"), F.sum(F.col("n") - F.col("first")).alias("resent_records"))
    return rows.join(per_log, "log").select(
        "log", "rows", F.col("records").cast("long").alias("records"),
        (F.col("rows") - F.col("records")).cast("long").alias("replayed_rows"),
        F.col("resent_records").cast("long").alias("resent_records"),
    )


DUPLICATE_REPORT_SQL = """
WITH raw AS (
  SELECT 'info' AS log, * FROM user_info_log UNION ALL SELECT 'location', * FROM user_location_log
), recs AS (SELECT DISTINCT * FROM raw)
SELECT r.log, r.rows, d.records, r.rows - d.records AS replayed_rows, d.resent AS resent_records FROM
  (SELECT log, count(*) AS rows FROM raw GROUP BY log) r JOIN
  (SELECT log, count(*) AS records, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM recs o WHERE o.log = x.log
      AND o.key IS NOT DISTINCT FROM x.key AND o.value IS NOT DISTINCT FROM x.value AND o.ts = x.ts AND o.seq < x.seq)) AS resent
   FROM recs x GROUP BY log) d ON r.log = d.log
"""


def key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw keys sharing a canonical form with another raw key, with their record counts."""
    recs = _tagged(spark, tables_dir).distinct().where(F.col("key").isNotNull())
    per_raw = recs.groupBy("key").agg(F.count(F.lit(1)).alias("records")).withColumn("canonical", canonical_key("key"))
    forms = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return per_raw.withColumn("_forms", forms).where(F.col("_forms") >= 2).select(
        F.col("key").alias("raw_key"), "canonical", "records"
    )


_CANON_SQL = (
    "CASE WHEN trim(key, ' ' || chr(9)) = '' THEN '' "
    "WHEN ltrim(trim(key, ' ' || chr(9)), '0') = '' THEN '0' ELSE ltrim(trim(key, ' ' || chr(9)), '0') END"
)
KEY_VARIANTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT 'info' AS log, * FROM user_info_log UNION ALL SELECT DISTINCT 'location', * FROM user_location_log
), k AS (SELECT key, {_CANON_SQL} AS canonical, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY key)
SELECT key AS raw_key, canonical, records FROM k WHERE canonical IN (SELECT canonical FROM k GROUP BY canonical HAVING count(*) >= 2)
"""


def orphan_location_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of usable events that no name-log record ever carries."""
    info, loc = _logs(spark, tables_dir)
    ev = usable_events(dedup_records(loc))
    per_key = ev.groupBy("key").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    named = info.where(F.col("key").isNotNull()).select("key").distinct()
    return per_key.join(named, "key", "left_anti")


ORPHAN_LOCATION_KEYS_SQL = with_logs(
    "SELECT key, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM loc "
    "WHERE key NOT IN (SELECT key FROM user_info_log WHERE key IS NOT NULL) GROUP BY key"
)


def silent_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster users no location record ever carries."""
    roster = read_table(spark, tables_dir, "user_roster")
    _, loc = _logs(spark, tables_dir)
    seen = loc.where(F.col("key").isNotNull()).select(F.col("key").alias("user_id")).distinct()
    return roster.join(seen, "user_id", "left_anti").select("user_id", "name")


SILENT_USERS_SQL = (
    "SELECT user_id, name FROM user_roster WHERE user_id NOT IN "
    "(SELECT key FROM user_location_log WHERE key IS NOT NULL)"
)


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: records in each log and the first and last record time across both."""
    recs = _tagged(spark, tables_dir).distinct().where(F.col("key").isNotNull())
    return recs.groupBy("key").agg(
        F.count(F.when(F.col("log") == INFO_LOG, 1)).alias("name_records"),
        F.count(F.when(F.col("log") == LOCATION_LOG, 1)).alias("location_records"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


USER_ACTIVITY_SPAN_SQL = """
WITH r AS (
  SELECT DISTINCT 'info' AS log, * FROM user_info_log UNION ALL SELECT DISTINCT 'location', * FROM user_location_log
)
SELECT key, count(*) FILTER (WHERE log = 'info') AS name_records, count(*) FILTER (WHERE log = 'location') AS location_records,
  min(ts) AS first_ts, max(ts) AS last_ts FROM r WHERE key IS NOT NULL GROUP BY key
"""


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location records carrying an earlier time than a record before them of the same key."""
    _, loc = _logs(spark, tables_dir)
    recs = joins.with_eff_ts(loc.where(F.col("key").isNotNull()), distinct_first=True)
    return recs.where(F.col("ts") < F.col("eff_ts")).select(
        "part_id", "seq", "key", "ts", "eff_ts", seconds_between("eff_ts", "ts").alias("lag_seconds")
    )


LATE_EVENTS_SQL = with_logs(
    "SELECT part_id, seq, key, ts, eff_ts, (epoch_us(eff_ts) - epoch_us(ts)) / 1000000.0 AS lag_seconds FROM ("
    "SELECT *, max(ts) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff_ts "
    "FROM loc_all WHERE key IS NOT NULL) WHERE ts < eff_ts"
)


def speed_table_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster users with a missing, null, zero or out-of-range speed, and speeds of unknown users."""
    roster = read_table(spark, tables_dir, "user_roster").select("user_id", F.lit(True).alias("_in_roster"))
    speeds = read_table(spark, tables_dir, "user_speeds").select("user_id", "speed", F.lit(True).alias("_has_row"))
    j = roster.join(speeds, "user_id", "full_outer")
    in_range = F.col("speed").between(60, 180) | F.col("speed").between(-180, -60)
    issue = (
        F.when(F.col("_in_roster").isNull(), "not_in_roster")
        .when(F.col("_has_row").isNull(), "missing")
        .when(F.col("speed").isNull(), "null")
        .when(F.col("speed") == 0, "zero")
        .when(~in_range, "out_of_range")
    )
    return j.select("user_id", "speed", issue.alias("issue")).where(F.col("issue").isNotNull())


SPEED_TABLE_ISSUES_SQL = """
SELECT coalesce(r.user_id, s.user_id) AS user_id, s.speed,
  CASE WHEN r.user_id IS NULL THEN 'not_in_roster' WHEN s.user_id IS NULL THEN 'missing' WHEN s.speed IS NULL THEN 'null'
       WHEN s.speed = 0 THEN 'zero' WHEN abs(s.speed) < 60 OR abs(s.speed) > 180 THEN 'out_of_range' END AS issue
FROM user_roster r FULL OUTER JOIN user_speeds s ON r.user_id = s.user_id
WHERE r.user_id IS NULL OR s.user_id IS NULL OR s.speed IS NULL OR s.speed = 0 OR abs(s.speed) < 60 OR abs(s.speed) > 180
"""


def quarantine_reason(records: DataFrame) -> DataFrame:
    """Each record with the first rule it breaks, or ``ok``."""
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("value").isNull(), "null_value")
        .when(~is_plain_key("key"), "odd_key")
        .when(parse_position("value").isNull(), "bad_number")
        .otherwise("ok")
    )
    return records.withColumn("reason", reason)


def run_quarantine(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Split a location log by reason, each record written once.

    ``output/records/reason=ok`` is the clean log, a log folder by itself; the other
    ``reason=...`` folders are the quarantine.
    """
    checked = quarantine_reason(dedup_records(read_log(spark, log_path)))
    checked.write.partitionBy("reason").parquet(f"{output}/records")
    return spark.read.parquet(f"{output}/records").select("part_id", "seq", "reason")


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location record with the first validation rule it breaks, or ``ok``."""
    out = new_run_dir(spark, "quarantine_bad_records")
    return run_quarantine(spark, table_path(tables_dir, "user_location_log"), out)


QUARANTINE_BAD_RECORDS_SQL = with_logs(
    "SELECT part_id, seq, CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value' "
    "WHEN NOT regexp_full_match(key, '0|[1-9][0-9]*') THEN 'odd_key' "
    f"WHEN {parse_sql('value')} IS NULL THEN 'bad_number' ELSE 'ok' END AS reason FROM loc_all"
)
