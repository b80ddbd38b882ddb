"""Upkeep of stored logs and results: erase users, move keys to new partitions, correct history, restore records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import NULL_TEXT, canonical_key, location_line
from keyledger.operators import joins, keyed
from keyledger.operators.keyed import partitions_for
from keyledger.operators.records import prepare_logs
from keyledger.plans.enrich import enriched
from keyledger.plans.sql import with_logs
from keyledger.session import new_run_dir
from keyledger.sources.logs import (
    INFO_LOG, LOCATION_LOG, RECORD_COLUMNS, dedup_records, number_rows, read_log, read_table, table_path,
)
from keyledger.streaming import sinks

# --- erasing users -------------------------------------------------------------------------------


def run_purge_deleted_users(spark: SparkSession, name_log: str, location_log: str, output: str) -> DataFrame:
    """Write both logs without the records of deleted users to ``output/info`` and ``output/location``.

    A user is deleted if their last name record is a tombstone. Only that
    record stays, so that a replay or a compacted copy still deletes them.
    """
    names, events = dedup_records(read_log(spark, name_log)), read_log(spark, location_log)
    last = names.where(F.col("key").isNotNull()).groupBy("key").agg(F.max_by(F.struct("value", "seq"), "seq").alias("last"))
    deleted = last.where(F.col("last.value").isNull()).select("key", F.col("last.seq").alias("last_seq"))
    kept = names.join(deleted, "key", "left").where(F.col("last_seq").isNull() | (F.col("seq") == F.col("last_seq")))
    kept.select(*RECORD_COLUMNS).write.parquet(f"{output}/{INFO_LOG}")
    without_users(events, deleted).write.parquet(f"{output}/{LOCATION_LOG}")
    return _both(read_log(spark, f"{output}/{INFO_LOG}"), read_log(spark, f"{output}/{LOCATION_LOG}"))


def without_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Each record once, except those of the given keys.

    Copies are dropped by their place in the log before users matter, so one
    user with much of the log does not fill a task's memory.
    """
    once = events.repartition(partitions_for(events), "part_id", "seq").distinct()
    return once.join(joins.hashed(users), "key", "left_anti").select(*RECORD_COLUMNS)


def _both(names: DataFrame, events: DataFrame) -> DataFrame:
    return names.select(F.lit(INFO_LOG).alias("log"), "*").unionByName(events.select(F.lit(LOCATION_LOG).alias("log"), "*"))


def purge_deleted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs without the names and locations of deleted users, written to new folders."""
    logs = [table_path(tables_dir, t) for t in ("user_info_log", "user_location_log")]
    return run_purge_deleted_users(spark, *logs, new_run_dir(spark, "purge_deleted_users"))


PURGE_DELETED_USERS_SQL = with_logs(
    "SELECT 'info' AS log, key, value, ts, part_id, seq FROM (SELECT DISTINCT * FROM user_info_log) i WHERE key IS NULL "
    "OR key IN (SELECT key FROM latest WHERE value IS NOT NULL) OR seq = (SELECT max(seq) FROM info WHERE info.key = i.key) "
    "UNION ALL SELECT 'location', key, value, ts, part_id, seq FROM loc_all WHERE key IS NULL "
    "OR key NOT IN (SELECT key FROM latest WHERE value IS NULL)"
)

# --- one log for replays --------------------------------------------------------------------------


def run_merge_logs(spark: SparkSession, name_log: str, location_log: str, output: str) -> DataFrame:
    """Write the usable records of both logs as one to the new folder ``output``, numbered by ``place`` without gaps.

    ``place`` follows the order in which names take effect: whoever reads the
    records by it, keeping each user's last name, enriches every location
    as the as-of join does.
    """
    events, names = prepare_logs(read_log(spark, location_log), read_log(spark, name_log))
    order = [F.col("eff_ts").asc_nulls_first(), "log", "seq", "part_id", "key"]
    merged = number_rows(_both(names, events), f"{new_run_dir(spark, 'merge_logs')}/rows", order=order, out="place")
    merged.select("place", "log", *RECORD_COLUMNS).write.parquet(output)
    return spark.read.parquet(output)


def merge_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs merged into one, in the order of a replay and numbered without gaps."""
    logs = [table_path(tables_dir, t) for t in ("user_info_log", "user_location_log")]
    return run_merge_logs(spark, *logs, f"{new_run_dir(spark, 'merge_logs')}/merged")


MERGE_LOGS_SQL = with_logs(
    "SELECT row_number() OVER (ORDER BY eff_ts NULLS FIRST, log, seq, part_id, key) AS place, log, key, value, ts, part_id, seq "
    "FROM (SELECT 'info' AS log, * FROM info_e UNION ALL SELECT 'location', * FROM loc_e)"
)

# --- one placement of keys for both logs ----------------------------------------------------------

MURMUR_SEED, MURMUR_FACTOR = 0x9747B28C, 0x5BD1E995
LOW_32 = 0xFFFFFFFF


def default_partition(key: str | Column, partitions: int) -> Column:
    """The partition that broker clients give a text key by default: its 32-bit MurmurHash2, modulo the count."""
    text = F.hex(F.encode(F.col(key) if isinstance(key, str) else key, "UTF-8"))
    size = F.length(text) / 2

    def times(x: Column) -> Column:
        return (x * F.lit(MURMUR_FACTOR).cast("long")).bitwiseAND(F.lit(LOW_32))

    def folded(x: Column, bits: int) -> Column:
        return x.bitwiseXOR(F.shiftrightunsigned(x, bits))

    def number(i: Column) -> Column:
        """Up to four bytes from byte ``4 * i`` on, the first one lowest."""
        pairs = [F.substring(text, (8 * i + at).cast("int"), F.lit(2)) for at in (7, 5, 3, 1)]
        return F.conv(F.concat(*pairs), 16, 10).cast("long")

    whole = F.floor(size / 4).cast("int")
    words = F.when(whole > 0, F.transform(F.sequence(F.lit(0), whole - 1), number)).otherwise(F.array().cast("array<bigint>"))
    start = F.lit(MURMUR_SEED).cast("long").bitwiseXOR(size.cast("long"))
    mixed = F.aggregate(words, start, lambda h, k: times(h).bitwiseXOR(times(folded(times(k), 24))))
    rest = F.when(size % 4 > 0, number(whole))
    ended = F.transform(F.array(mixed), lambda h: F.coalesce(times(h.bitwiseXOR(rest)), h))
    last = F.transform(F.transform(ended, lambda h: times(folded(h, 13))), lambda h: folded(h, 15))[0]
    return (last.bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")


def run_copartition(spark: SparkSession, log: str, output: str, partitions: int) -> DataFrame:
    """Write a log to ``output`` with every key in its default partition of ``partitions``.

    The new ``seq`` follows the order of the old one and is unique in the log.
    Records without a key stay in their partition. Rows are spread by ``seq``,
    so a key of any size is shared among tasks.
    """
    records = read_log(spark, log)
    place = ["seq", "part_id"]
    in_order = records.repartitionByRange(partitions_for(records), *place).distinct().sortWithinPartitions(*place)
    in_order.select(
        F.col("part_id").alias("old_part_id"), F.col("seq").alias("old_seq"), "key", "value", "ts",
        F.coalesce(default_partition("key", partitions), F.col("part_id")).alias("part_id"),
        F.monotonically_increasing_id().alias("seq"),
    ).write.partitionBy("part_id").parquet(output)
    moved = "old_part_id INT, old_seq BIGINT, key STRING, value STRING, ts TIMESTAMP, seq BIGINT, part_id INT"
    return spark.read.schema(moved).parquet(output)


def copartition_logs(spark: SparkSession, tables_dir: str, partitions: int = 16) -> DataFrame:
    """Both logs rewritten with one partition count and placement of keys, with each record's old place."""
    out = new_run_dir(spark, "copartition_logs")
    names, events = (
        run_copartition(spark, table_path(tables_dir, t), f"{out}/{t}", partitions) for t in ("user_info_log", "user_location_log"))
    return _both(names, events).select("log", "old_part_id", "old_seq", "key", "value", "ts", "part_id", "seq")


# --- one key for every user ------------------------------------------------------------------------


def unify_keys(records: DataFrame, partitions: int) -> DataFrame:
    """A log under canonical keys: the record columns, and the old place as ``old_part_id`` and ``old_seq``.

    Records that meet under one key follow each other in the order in which
    they took effect under their old keys, which the new ``seq``, counted
    without gaps over the whole log, keeps. Each key has one partition; records
    without a key stay where they are.
    """
    timed = joins.with_eff_ts(records.where(F.col("key").isNotNull()), distinct_first=True)
    loose = dedup_records(records.where(F.col("key").isNull())).withColumn(joins.EFF_TS, F.col("ts"))
    moved = timed.unionByName(loose).select(
        joins.EFF_TS, F.col("part_id").alias("old_part_id"), F.col("seq").alias("old_seq"), "key", "value", "ts")
    numbered = number_rows(moved, f"{new_run_dir(records.sparkSession, 'unify_keys')}/rows", order=[joins.EFF_TS, "old_seq", "old_part_id"])
    return numbered.join(joins.hashed(united_keys(records, partitions)), "key", "left").select(
        "old_part_id", "old_seq", F.col("united").alias("key"), "value", "ts",
        F.coalesce("partition", "old_part_id").alias("part_id"), "seq")


def united_keys(records: DataFrame, partitions: int) -> DataFrame:
    """``key, united, partition``: each key of a log once, with its canonical form and the partition of that form."""
    keys = records.where(F.col("key").isNotNull()).select("key").distinct().withColumn("united", canonical_key("key"))
    return keys.withColumn("partition", default_partition("united", partitions))


def run_unify_user_keys(spark: SparkSession, name_log: str, location_log: str, output: str, partitions: int = 16) -> DataFrame:
    """Write both logs under canonical keys to the new folders ``output/info`` and ``output/location``.

    Returns both with ``place``, each record's rank among those of its key; null without a key.
    """
    for log, name in ((name_log, INFO_LOG), (location_log, LOCATION_LOG)):
        unify_keys(read_log(spark, log), partitions).write.parquet(f"{output}/{name}")
    moved = _both(*(spark.read.parquet(f"{output}/{name}") for name in (INFO_LOG, LOCATION_LOG)))
    ranked = keyed.rank_in_key(moved.where(F.col("key").isNotNull()), ["log", "key"], ["seq"], "seq", "place")
    return ranked.unionByName(moved.where(F.col("key").isNull()).withColumn("place", F.lit(None).cast("long")))


def unify_user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs with every user under one key, however it was typed, with each record's old place and new rank."""
    logs = [table_path(tables_dir, t) for t in ("user_info_log", "user_location_log")]
    rows = run_unify_user_keys(spark, *logs, new_run_dir(spark, "unify_user_keys"))
    return rows.select("log", "old_part_id", "old_seq", "key", "value", "ts", "place")


UNIFY_USER_KEYS_SQL = r"""
WITH r AS (
  SELECT DISTINCT 'info' AS log, key, value, ts, part_id, seq FROM user_info_log
  UNION ALL SELECT DISTINCT 'location', key, value, ts, part_id, seq FROM user_location_log
), e AS (
  SELECT *, trim(key, ' ' || chr(9)) AS t, max(ts) OVER (PARTITION BY log, key ORDER BY seq, part_id) AS eff_ts FROM r
), k AS (
  SELECT * EXCLUDE (key), CASE WHEN t <> '' AND ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END AS key FROM e
)
SELECT log, part_id AS old_part_id, seq AS old_seq, key, value, ts,
  CASE WHEN key IS NOT NULL THEN row_number() OVER (PARTITION BY log, key ORDER BY eff_ts, seq, part_id) END AS place FROM k
"""

# --- correcting enriched history -------------------------------------------------------------------

ENRICHED_SCHEMA = "part_id INT, seq BIGINT, key STRING, value STRING, is_matched BOOLEAN"


def read_enriched(spark: SparkSession, enriched_rows: str, corrections: str) -> DataFrame:
    """Stored enriched rows with the committed corrections in place of the rows they replace."""
    rows = spark.read.schema(ENRICHED_SCHEMA).parquet(enriched_rows)
    fixes = sinks.read_committed(spark, corrections, f"run INT, old_key STRING, {ENRICHED_SCHEMA}")
    last = fixes.groupBy("part_id", "seq").agg(F.max_by(F.struct("key", "value", "is_matched"), "run").alias("r"))
    return rows.join(last, ["part_id", "seq"], "left_anti").unionByName(last.select("part_id", "seq", "r.*"))


def of_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """The records of the given keys."""
    return log.join(joins.hashed(users), "key", "left_semi").select(*RECORD_COLUMNS)


def run_correct_enriched(spark: SparkSession, enriched_rows: str, corrections: str, location_log: str, name_log: str,
                         run: int, since_seq: int | None = None) -> DataFrame:
    """Find the stored rows that the name log now contradicts and commit what they should be.

    Corrections go to a folder beside the rows, one committed batch for each
    ``run``, so a few late names never rewrite the whole history. With
    ``since_seq`` only keys with a name record from there on are looked at.
    """
    events, names = read_log(spark, location_log), read_log(spark, name_log)
    if since_seq is not None:
        late = names.where(F.col("key").isNotNull() & (F.col("seq") >= since_seq)).select("key").distinct()
        events, names = (of_users(log, late) for log in (events, names))
    stored = read_enriched(spark, enriched_rows, corrections).select(
        "part_id", "seq", F.col("key").alias("old_key"), F.col("is_matched").alias("was_matched"))
    now = enriched(events, names).join(stored, ["part_id", "seq"])
    wrong = now.where((F.col("key") != F.col("old_key")) | (F.col("is_matched") != F.col("was_matched")))
    wrong = wrong.select(F.lit(run).alias("run"), "old_key", "part_id", "seq", "key", "value", "is_matched")
    sinks.commit_outputs(spark, corrections, run, {"rows": (wrong, "parquet")})
    fixes = sinks.read_committed(spark, corrections, wrong.schema).where(F.col("run") == run)
    return fixes.select("part_id", "seq", "old_key", "key", "value", "is_matched", location_line("key", "value").alias("line"))


# --- restoring a log from printouts -----------------------------------------------------------------

PRINTED = r"(?s)\ACreateTime:([0-9]+)\tPartition:([0-9]+)\tOffset:([0-9]+)\t([^\t]*)\t(.*)\z"
MAX_MILLIS = (1 << 63) // 1000 - 1  # later times do not fit a timestamp


def parse_printed(lines: DataFrame) -> DataFrame:
    """``lines`` with ``record``: the record that a line of a console consumer shows, or null if it shows none."""
    part = lambda i: F.regexp_extract("line", PRINTED, i)
    text = lambda i: F.when(part(i) != NULL_TEXT, part(i))
    number = lambda i, kind: part(i).try_cast(kind)
    millis = F.when(number(1, "bigint") <= MAX_MILLIS, number(1, "bigint"))
    record = F.struct(
        text(4).alias("key"), text(5).alias("value"), F.timestamp_millis(millis).alias("ts"),
        number(2, "int").alias("part_id"), number(3, "bigint").alias("seq"))
    known = millis.isNotNull() & number(2, "int").isNotNull() & number(3, "bigint").isNotNull()
    return lines.withColumn("record", F.when(known, record))


def load_printed_run(spark: SparkSession, lines: DataFrame, table: str, run: int) -> bool:
    """Load the lines of one export run into a record table; False if the run was loaded before.

    A record printed more than once counts as its last printing shows it.
    Lines that show no record are kept in the run's ``rejects``.
    """
    parsed = parse_printed(lines)
    shown = parsed.where(F.col("record").isNotNull()).select("line_id", "record.*")
    last = shown.groupBy("part_id", "seq").agg(F.max_by(F.struct("key", "value", "ts"), "line_id").alias("r"))
    return sinks.commit_outputs(spark, table, run, {
        "rows": (last.select(F.lit(run).alias("run"), "part_id", "seq", "r.*"), "parquet"),
        "rejects": (parsed.where(F.col("record").isNull()).select("line_id", "line"), "parquet"),
    })


def read_printed_log(spark: SparkSession, table: str) -> DataFrame:
    """The record table: each record as the latest run shows it."""
    rows = sinks.read_committed(spark, table, "run INT, part_id INT, seq BIGINT, key STRING, value STRING, ts TIMESTAMP")
    last = rows.groupBy("part_id", "seq").agg(F.max_by(F.struct("key", "value", "ts"), "run").alias("r"))
    return last.select("r.*", "part_id", "seq")


def restore_printed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position log restored from console printouts, run after run."""
    table, lines = new_run_dir(spark, "restore_printed_log"), read_table(spark, tables_dir, "printed_records")
    for (run,) in lines.select("run").distinct().orderBy("run").collect():  # one row for each export run
        load_printed_run(spark, lines.where(F.col("run") == run), table, run)
    return read_printed_log(spark, table)


RESTORE_PRINTED_LOG_SQL = r"""
WITH p AS (
  SELECT run, line_id, regexp_extract(line, '^CreateTime:([0-9]+)\tPartition:([0-9]+)\tOffset:([0-9]+)\t([^\t]*)\t((?s:.*))$',
    ['ms', 'p', 'o', 'k', 'v']) AS r FROM printed_records
), n AS (
  SELECT run, line_id, try_cast(r.ms AS BIGINT) AS ms, try_cast(r.p AS INT) AS part_id, try_cast(r.o AS BIGINT) AS seq,
    nullif(r.k, 'null') AS key, nullif(r.v, 'null') AS value FROM p
)
SELECT key, value, make_timestamp(ms * 1000) AS ts, part_id, seq FROM n
WHERE ms IS NOT NULL AND part_id IS NOT NULL AND seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY part_id, seq ORDER BY run DESC, line_id DESC) = 1
"""
