"""The enricher and its steps: as-of join, default name, re-key, report lines.

The enricher answers "where was each user, under the name they had then?":
each usable location event gets the name its user held at the event's time
(``eff_ts``), misses become ``unknown``, the name becomes the key and every
event is rendered as ``user [name] current location [x]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import location_line
from keyledger.operators import joins, records, tables
from keyledger.plans.sql import with_logs
from keyledger.session import new_run_dir
from keyledger.sources.logs import dedup_records, read_log, table_path, usable_events


def load_logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(location log, name log) read with the record schema."""
    return (
        read_log(spark, table_path(tables_dir, "user_location_log")),
        read_log(spark, table_path(tables_dir, "user_info_log")),
    )


def asof_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable event with the name its key had at the event's time, or null."""
    ev, ch = load_logs(spark, tables_dir)
    return joins.asof_left_join(ev, ch).select("part_id", "seq", "key", "location", "name")


ASOF_LEFT_JOIN_SQL = with_logs("SELECT part_id, seq, key, location, name FROM joined")


def default_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join with misses named ``unknown`` and real matches flagged."""
    ev, ch = load_logs(spark, tables_dir)
    j = joins.asof_left_join(ev, ch)
    return records.default_unmatched(j).select("part_id", "seq", "name", "location", "is_matched")


DEFAULT_UNMATCHED_SQL = with_logs(
    "SELECT part_id, seq, coalesce(name, 'unknown') AS name, location, name IS NOT NULL AS is_matched FROM joined"
)


def rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events keyed by name: ``key`` = name (or ``unknown``), ``value`` = location."""
    ev, ch = load_logs(spark, tables_dir)
    j = records.default_unmatched(joins.asof_left_join(ev, ch))
    return records.rekey(j, "name", "location")


REKEY_SQL = with_logs("SELECT part_id, seq, coalesce(name, 'unknown') AS key, location AS value FROM joined")


def enriched(ev: DataFrame, ch: DataFrame) -> DataFrame:
    """The enricher's rows: ``part_id, seq, key, value, is_matched, line`` (plus ``eff_ts``)."""
    j = records.default_unmatched(joins.asof_left_join(ev, ch))
    return j.select(
        "part_id", "seq", F.col("name").alias("key"), F.col("location").alias("value"), "is_matched",
        location_line("name", "location").alias("line"), "eff_ts",
    )


def run_enrich_locations(spark: SparkSession, location_log: str, name_log: str, output: str) -> DataFrame:
    """Batch enricher from log folders to ``output``: rows as Parquet, lines as text.

    The rows are written once without their line, which is rendered again
    from key and value when the text is written and when the rows are read.
    """
    ev, ch = read_log(spark, location_log), read_log(spark, name_log)
    enriched(ev, ch).select("part_id", "seq", "key", "value", "is_matched").write.parquet(f"{output}/rows")
    rows = spark.read.parquet(f"{output}/rows").withColumn("line", location_line("key", "value"))
    rows.select("line").write.text(f"{output}/lines")
    return rows


def enrich_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch replay of the enricher, writing its report lines to a new run folder."""
    out = new_run_dir(spark, "enrich_locations")
    return run_enrich_locations(
        spark, table_path(tables_dir, "user_location_log"), table_path(tables_dir, "user_info_log"), out
    )


ENRICH_LOCATIONS_SQL = with_logs(
    "SELECT part_id, seq, coalesce(name, 'unknown') AS key, location AS value, name IS NOT NULL AS is_matched, "
    "'user [' || coalesce(name, 'unknown') || '] current location [' || location || ']' AS line FROM joined"
)


def snapshot_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable event with its key's current name, whenever that name was written."""
    ev, ch = load_logs(spark, tables_dir)
    return joins.snapshot_left_join(usable_events(dedup_records(ev)), tables.latest(ch))


SNAPSHOT_LEFT_JOIN_SQL = with_logs(
    "SELECT l.part_id, l.seq, l.key, l.value AS location, t.value AS name "
    "FROM loc l LEFT JOIN (SELECT * FROM latest WHERE value IS NOT NULL) t ON l.key = t.key"
)


def latest_location_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-keyed enricher output read as a changelog: each name's last reported location."""
    ev, ch = load_logs(spark, tables_dir)
    rows = enriched(ev, ch)
    last = F.max_by(F.struct("part_id", "seq", "value"), F.struct("eff_ts", "seq", "part_id"))
    return rows.groupBy("key").agg(last.alias("_l")).select(
        "key", F.col("_l.part_id").alias("part_id"), F.col("_l.seq").alias("seq"), F.col("_l.value").alias("value")
    )


LATEST_LOCATION_BY_NAME_SQL = with_logs(
    "SELECT coalesce(name, 'unknown') AS key, part_id, seq, location AS value FROM joined "
    "QUALIFY row_number() OVER (PARTITION BY coalesce(name, 'unknown') ORDER BY eff_ts DESC, seq DESC, part_id DESC) = 1"
)


def events_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enriched name: events, matched events and distinct user keys."""
    ev, ch = load_logs(spark, tables_dir)
    j = records.default_unmatched(joins.asof_left_join(ev, ch))
    return j.groupBy("name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_matched"), 1)).alias("matched_events"),
        F.count_distinct("key").alias("users"),
    )


EVENTS_PER_NAME_SQL = with_logs(
    "SELECT coalesce(name, 'unknown') AS name, count(*) AS events, count(*) FILTER (WHERE name IS NOT NULL) AS matched_events, "
    "count(DISTINCT key) AS users FROM joined GROUP BY 1"
)


def stale_name_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose name then differs from the key's current name.

    The as-of name and the current name are both looked up for each event,
    without a join on the event id.
    """
    ev, ch = load_logs(spark, tables_dir)
    j = joins.asof_left_join(ev, ch)
    now = tables.latest(ch).select(F.col("key").alias("_k"), F.col("value").alias("name_now"))
    both = j.join(now, j["key"] == now["_k"], "left")
    return both.where(~F.col("name").eqNullSafe(F.col("name_now"))).select(
        "part_id", "seq", "key", F.col("name").alias("name_then"), "name_now"
    )


STALE_NAME_EVENTS_SQL = with_logs(
    "SELECT j.part_id, j.seq, j.key, j.name AS name_then, t.value AS name_now FROM joined j "
    "LEFT JOIN (SELECT * FROM latest WHERE value IS NOT NULL) t ON j.key = t.key "
    "WHERE j.name IS DISTINCT FROM t.value"
)


def unmatched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event that found no name, with why: never named by then, or deleted."""
    ev, ch = load_logs(spark, tables_dir)
    j = joins.asof_enrich(ev, ch, last_named=True).where(F.col("_deciding.value").isNull())
    reason = F.when(F.col("_deciding").isNotNull(), "deleted").otherwise("never_named")
    later = F.coalesce(F.col("_last_named") > F.col("eff_ts"), F.lit(False))
    return j.select("part_id", "seq", "key", reason.alias("reason"), later.alias("named_later"))


UNMATCHED_EVENTS_SQL = with_logs(
    "SELECT j.part_id, j.seq, j.key, CASE WHEN j.name_seq IS NOT NULL THEN 'deleted' ELSE 'never_named' END AS reason, "
    "EXISTS (SELECT 1 FROM info_e i WHERE i.key = j.key AND i.value IS NOT NULL AND i.eff_ts > j.eff_ts) AS named_later "
    "FROM joined j WHERE j.name IS NULL"
)


def snapshot_names_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each producer snapshot with the name its user held at ``taken_at``.

    The snapshot table is read as a location log (user as key, reading id as
    ``seq``, ``taken_at`` as time), so the same as-of rule applies: the name
    record in force at the reading's ``eff_ts``, or null. Readings without
    position text are skipped, like events without a value.
    """
    from keyledger.operators.positions import parse_position
    from keyledger.sources.logs import read_table, to_records

    snaps = read_table(spark, tables_dir, "position_snapshots")
    as_log = to_records(snaps, "user_id", "x", "taken_at", "snapshot_id")
    _, ch = load_logs(spark, tables_dir)
    j = joins.asof_left_join(as_log, ch)
    return j.select(
        F.col("seq").alias("snapshot_id"), F.col("key").alias("user_id"),
        parse_position("location").alias("x"), "name",
    )


SNAPSHOT_NAMES_THEN_SQL = with_logs(
    "SELECT s.snapshot_id, s.user_id, s.x, v.value AS name FROM ("
    "  SELECT snapshot_id, user_id, x_raw, "
    "    CASE WHEN regexp_full_match(trim(x_raw, ' ' || chr(9)), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "      AND isfinite(TRY_CAST(trim(x_raw, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(x_raw, ' ' || chr(9)) AS DOUBLE) END AS x, "
    "    max(taken_at) OVER (PARTITION BY user_id ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff_ts "
    "  FROM (SELECT snapshot_id, user_id, x AS x_raw, taken_at FROM position_snapshots WHERE x IS NOT NULL)"
    ") s ASOF LEFT JOIN info_v v ON s.user_id = v.key AND s.eff_ts >= v.eff_ts"
)
