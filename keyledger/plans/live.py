"""Streaming jobs over the two logs, each run until it has caught up with its input.

Every job reads its log folder as a stream from the earliest file, keeps its
progress in a checkpoint under its run folder and writes through an
exactly-once sink (the file sink, or an idempotent ``foreachBatch``). Run
with ``trigger={"availableNow": True}`` a job processes what is there and
stops; run again with the same folders it resumes after the last committed
batch. The returned DataFrame is read back from the committed output. In
place of a log folder, every ``run_*`` function also takes a streaming
DataFrame of records, such as ``sources.logs.read_kafka_log`` returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import location_line, parse_position, user_line, utc_hour
from keyledger.operators import positions, tables
from keyledger.operators.records import DEFAULT_NAME, default_unmatched
from keyledger.plans import enrich as batch_enrich
from keyledger.plans import positions as batch_positions
from keyledger.plans import tables as batch_tables
from keyledger.plans.positions import parse_sql
from keyledger.plans.sql import with_logs
from keyledger.session import max_bytes_per_trigger, new_run_dir
from keyledger.sources.logs import (
    RECORD_COLUMNS, RECORD_SCHEMA, dedup_records, from_kafka, is_folder, read_log, read_log_stream, usable_events,
)
from keyledger.streaming import sinks
from keyledger.streaming import tables as live_tables
from keyledger.streaming.live_join import JOINED_SCHEMA, join_batches, tagged_stream

LOCATION_GLOB = "user_location_log.parquet"
INFO_GLOB = "user_info_log.parquet"


def _stream(spark: SparkSession, log: str | DataFrame, glob: str | None, max_files: int | None = None,
            joined: bool = False) -> DataFrame:
    """A log as a stream: the given streaming records, or those of a folder.

    The micro-batches of a folder are capped by files, or else by
    ``keyledger.maxBytesPerTrigger``. Logs to be ``joined`` have no cap by
    default: a cap on each would let one log run ahead of the other, and an
    event would see a name written after it.
    """
    if isinstance(log, DataFrame):
        return log
    limit = max_bytes_per_trigger(spark, None) if joined else max_bytes_per_trigger(spark)
    return read_log_stream(spark, log, glob, max_files, limit)


def _run(query, trigger: dict | None) -> None:
    """Wait until the query has taken everything available.

    An ``availableNow`` query (the default) then stops. A continuous one
    keeps running, so callers can act on caught-up output (such as the
    monitor's dump) while it goes on.
    """
    if "availableNow" in _trigger(trigger) or "once" in _trigger(trigger):
        query.awaitTermination()
    else:
        query.processAllAvailable()
    if query.exception():
        raise query.exception()


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


# --- record source and sink -------------------------------------------------------------------


def run_log_source(spark: SparkSession, folder: str | DataFrame, output: str, glob: str | None = None,
                   trigger: dict | None = None) -> DataFrame:
    """Copy a log stream to the log folder ``output/records`` and return its records, one row each.

    Spark's file sink takes every micro-batch once, also across restarts.
    Copies of a record are kept in the folder, as in any log, and dropped here.
    """
    q = (
        _stream(spark, folder, glob).writeStream.format("parquet").option("path", f"{output}/records")
        .option("checkpointLocation", f"{output}/checkpoint").trigger(**_trigger(trigger)).start()
    )
    _run(q, trigger)
    if not is_folder(spark, f"{output}/records"):  # nothing has arrived yet
        return spark.createDataFrame([], RECORD_SCHEMA)
    return dedup_records(read_log(spark, f"{output}/records"))


def log_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location log read as a stream with the record schema, one row per record."""
    return run_log_source(spark, tables_dir, new_run_dir(spark, "log_source"), LOCATION_GLOB)


LOG_SOURCE_SQL = "SELECT DISTINCT key, value, ts, part_id, seq FROM user_location_log"


def _with_lines(new: DataFrame) -> dict:
    return {"rows": (new, "parquet"), "lines": (new.select("line"), "text")}


def run_record_sink(spark: SparkSession, folder: str | DataFrame, output: str, glob: str | None = None,
                    trigger: dict | None = None) -> DataFrame:
    """Write one report line per usable record as text under ``output/batches``, exactly once per record."""

    def lines(batch: DataFrame) -> DataFrame:
        usable = batch.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        return usable.select("part_id", "seq", location_line("key", "value").alias("line"))

    q = (
        _stream(spark, folder, glob).writeStream
        .foreachBatch(sinks.exactly_once(f"{output}/batches", lines, _with_lines))
        .option("checkpointLocation", f"{output}/checkpoint").trigger(**_trigger(trigger)).start()
    )
    _run(q, trigger)
    rows = sinks.read_committed(spark, f"{output}/batches", "part_id INT, seq BIGINT, line STRING")
    sinks.check_lines(spark, f"{output}/batches", rows)
    return rows


def record_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines of the usable location records, written to a text folder and read back."""
    return run_record_sink(spark, tables_dir, new_run_dir(spark, "record_sink"), LOCATION_GLOB)


RECORD_SINK_SQL = (
    "SELECT part_id, seq, 'user [' || key || '] current location [' || value || ']' AS line "
    "FROM (SELECT DISTINCT * FROM user_location_log) WHERE key IS NOT NULL AND value IS NOT NULL"
)


# --- maintained name table ---------------------------------------------------------------------


def run_materialized_table(spark: SparkSession, folder: str | DataFrame, output: str, glob: str | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Maintain the name table in ``output/checkpoint`` from the streamed changelog; return its current entries."""
    _run(live_tables.materialize(_stream(spark, folder, glob), f"{output}/checkpoint", trigger=trigger), trigger)
    return live_tables.scan(spark, f"{output}/checkpoint")


def materialized_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name table kept current from the streamed name log, read from its committed state."""
    return run_materialized_table(spark, tables_dir, new_run_dir(spark, "materialized_table"), INFO_GLOB)


def store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines of every live entry of the maintained name table."""
    table = materialized_table(spark, tables_dir)
    return table.select("key", "value", user_line("key", "value").alias("line"))


def run_live_user_board(spark: SparkSession, location_folder: str | DataFrame, info_folder: str | DataFrame, output: str,
                        location_glob: str | None = None, info_glob: str | None = None,
                        trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the board of users in ``output/checkpoint`` from both streamed logs; return it as it stands."""
    ev, ch = (_stream(spark, *log, max_files) for log in ((location_folder, location_glob), (info_folder, info_glob)))
    _run(live_tables.keep_board(ev, ch, f"{output}/checkpoint", trigger), trigger)
    board = default_unmatched(live_tables.read_board(spark, f"{output}/checkpoint"))
    return board.select("key", "name", "is_matched", "location", "located_at")


def live_user_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where everybody is now, under their current name, kept current from both streamed logs."""
    return run_live_user_board(spark, tables_dir, tables_dir, new_run_dir(spark, "live_user_board"), LOCATION_GLOB, INFO_GLOB)


LIVE_USER_BOARD_SQL = with_logs(
    "SELECT l.key, coalesce(n.value, 'unknown') AS name, n.value IS NOT NULL AS is_matched, l.value AS location, l.ts AS located_at "
    "FROM (SELECT * FROM loc QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, part_id DESC) = 1) l "
    "LEFT JOIN latest n ON n.key = l.key"
)


# --- live enrichment ----------------------------------------------------------------------------


def run_stream_table_left_join(spark: SparkSession, location_folder: str | DataFrame, info_folder: str | DataFrame, output: str,
                               location_glob: str | None = None, info_glob: str | None = None,
                               trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Live as-of enrichment committed under ``output/batches``, once per event; return the rows read back."""
    ev = _stream(spark, location_folder, location_glob, max_files, joined=True)
    ch = _stream(spark, info_folder, info_glob, max_files, joined=True)
    q = (
        tagged_stream(ev, ch).writeStream
        .foreachBatch(join_batches(f"{output}/batches", lambda joined: {"rows": (joined, "parquet")}))
        .option("checkpointLocation", f"{output}/checkpoint").trigger(**_trigger(trigger)).start()
    )
    _run(q, trigger)
    return sinks.read_committed(spark, f"{output}/batches", JOINED_SCHEMA)


def stream_table_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs streamed; each event looks up the name state built from the changelog stream."""
    out = new_run_dir(spark, "stream_table_left_join")
    rows = run_stream_table_left_join(spark, tables_dir, tables_dir, out, LOCATION_GLOB, INFO_GLOB)
    return rows.select("part_id", "seq", "key", "location", "name")


ENRICHED_SCHEMA = "part_id INT, seq BIGINT, key STRING, value STRING, is_matched BOOLEAN, line STRING"


def enrich_rows(joined: DataFrame) -> DataFrame:
    name = F.coalesce(F.col("name"), F.lit(DEFAULT_NAME))
    return joined.select(
        "part_id", "seq", name.alias("key"), F.col("location").alias("value"),
        F.col("name").isNotNull().alias("is_matched"), location_line(name, F.col("location")).alias("line"),
    )


def run_enrich_locations_live(spark: SparkSession, location_folder: str | DataFrame, info_folder: str | DataFrame, output: str,
                              location_glob: str | None = None, info_glob: str | None = None,
                              trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """The enricher as a stream: rows and report lines per committed batch under ``output/batches``."""
    ev = _stream(spark, location_folder, location_glob, max_files, joined=True)
    ch = _stream(spark, info_folder, info_glob, max_files, joined=True)
    q = (
        tagged_stream(ev, ch).writeStream
        .foreachBatch(join_batches(f"{output}/batches", lambda joined: _with_lines(enrich_rows(joined))))
        .option("checkpointLocation", f"{output}/checkpoint").trigger(**_trigger(trigger)).start()
    )
    _run(q, trigger)
    return sinks.read_committed(spark, f"{output}/batches", ENRICHED_SCHEMA)


def enrich_locations_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enricher run continuously over both logs, surviving restarts."""
    out = new_run_dir(spark, "enrich_locations_live")
    return run_enrich_locations_live(spark, tables_dir, tables_dir, out, LOCATION_GLOB, INFO_GLOB)


def run_enrich_broker_feed(spark: SparkSession, feed: DataFrame, output: str, trigger: dict | None = None) -> DataFrame:
    """The enricher on one stream of broker records that carries both topics; other topics are ignored."""
    events, names = (from_kafka(feed.where(F.col("topic") == t)) for t in ("user_location", "user_info"))
    return run_enrich_locations_live(spark, events, names, output, trigger=trigger)


def run_snapshot_enrich_live(spark: SparkSession, location_folder: str | DataFrame, info_folder: str | DataFrame, output: str,
                             location_glob: str | None = None, info_glob: str | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Streamed events joined, batch by batch, to the name table as it stands when the batch runs.

    Before each micro-batch the maintained table takes in what is new in the
    name log, so new names reach later batches. Unlike the keyed-state join, an
    event also gets a name written after it, if that arrives before its batch.
    """
    names = _stream(spark, info_folder, info_glob)

    def usable(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("key").isNotNull() & F.col("value").isNotNull())

    def enrich(new: DataFrame) -> dict:
        _run(live_tables.materialize(names, f"{output}/checkpoint-names"), None)
        snapshot = live_tables.scan(spark, f"{output}/checkpoint-names")
        j = new.join(
            snapshot.select(F.col("key").alias("_k"), F.col("value").alias("name")), F.col("key") == F.col("_k"), "left"
        )
        return _with_lines(enrich_rows(j.select("part_id", "seq", "key", F.col("value").alias("location"), "name")))

    q = (
        _stream(spark, location_folder, location_glob).writeStream
        .foreachBatch(sinks.exactly_once(f"{output}/batches", usable, enrich))
        .option("checkpointLocation", f"{output}/checkpoint").trigger(**_trigger(trigger)).start()
    )
    _run(q, trigger)
    return sinks.read_committed(spark, f"{output}/batches", ENRICHED_SCHEMA)


def snapshot_enrich_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed location events enriched from a per-batch snapshot of the current name table."""
    out = new_run_dir(spark, "snapshot_enrich_live")
    return run_snapshot_enrich_live(spark, tables_dir, tables_dir, out, LOCATION_GLOB, INFO_GLOB)


# --- alerts and windows -------------------------------------------------------------------------


def run_endpoint_alerts_live(spark: SparkSession, folder: str | DataFrame, output: str, glob: str | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """End-of-line alerts from the streamed location log into ``output/batches``, each once."""

    def alerts(batch: DataFrame) -> DataFrame:
        return positions.endpoint_alerts(batch.where(F.col("key").isNotNull() & F.col("value").isNotNull()))

    q = (
        _stream(spark, folder, glob).writeStream
        .foreachBatch(sinks.exactly_once(f"{output}/batches", alerts, lambda new: {"rows": (new, "parquet")}))
        .option("checkpointLocation", f"{output}/checkpoint").trigger(**_trigger(trigger)).start()
    )
    _run(q, trigger)
    schema = "part_id INT, seq BIGINT, key STRING, x DOUBLE, endpoint DOUBLE, direction INT"
    return sinks.read_committed(spark, f"{output}/batches", schema)


def endpoint_alerts_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint alerts as a continuous job, each alert written once across restarts."""
    return run_endpoint_alerts_live(spark, tables_dir, new_run_dir(spark, "endpoint_alerts_live"), LOCATION_GLOB)


WINDOW_SCHEMA = "key STRING, window_start TIMESTAMP, events BIGINT, parsed BIGINT, min_x DOUBLE, max_x DOUBLE"


def run_hourly_activity(spark: SparkSession, folder: str | DataFrame, output: str, glob: str | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Per key and UTC hour of event time: events, parsed events and the position range.

    Each micro-batch commits the ids of its new usable records and its
    per-window partial counts; a window's row is the sum (and min, max) of
    its partials, so late events still count in their own hour and no
    aggregation state is kept between batches.
    """

    def usable(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("key").isNotNull() & F.col("value").isNotNull())

    def outputs(new: DataFrame) -> dict:
        x = parse_position("value")
        partial = new.groupBy("key", utc_hour("ts").alias("window_start")).agg(
            F.count(F.lit(1)).alias("events"), F.count(x).alias("parsed"), F.min(x).alias("min_x"), F.max(x).alias("max_x")
        )
        return {"ids": (new.select("part_id", "seq"), "parquet"), "windows": (partial, "parquet")}

    q = (
        _stream(spark, folder, glob).writeStream
        .foreachBatch(sinks.exactly_once(f"{output}/batches", usable, outputs, ids="ids"))
        .option("checkpointLocation", f"{output}/checkpoint").trigger(**_trigger(trigger)).start()
    )
    _run(q, trigger)
    return window_totals(spark, f"{output}/batches")


def window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per (key, window): the committed partials combined."""
    from keyledger.sources import store

    schema = WINDOW_SCHEMA
    batches = store.committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(*[f"{b}/windows" for b in batches])
    return parts.groupBy("key", "window_start").agg(
        F.sum("events").alias("events"), F.sum("parsed").alias("parsed"), F.min("min_x").alias("min_x"),
        F.max("max_x").alias("max_x"),
    )


HOURLY_ACTIVITY_SQL = (
    "SELECT key, date_trunc('hour', ts) AS window_start, count(*) AS events, count(x) AS parsed, "
    "min(x) AS min_x, max(x) AS max_x FROM (SELECT key, ts, {x} AS x FROM (SELECT DISTINCT * FROM user_location_log) "
    "WHERE key IS NOT NULL AND value IS NOT NULL) GROUP BY 1, 2"
).replace("{x}", parse_sql("value"))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-user activity in hourly event-time windows."""
    return run_hourly_activity(spark, tables_dir, new_run_dir(spark, "hourly_activity"), LOCATION_GLOB)


SESSION_SCHEMA = "key STRING, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT"


def run_movement_sessions_live(spark: SparkSession, folder: str | DataFrame, output: str, glob: str | None = None,
                               trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Movement sessions of all records received so far.

    Each micro-batch commits the ids of its new usable records and the
    sessions these form among themselves; the session table joins them with
    those of earlier batches when it is read. A late event thus extends or
    joins sessions reported before, and nothing written is ever changed.
    """
    q = (
        _stream(spark, folder, glob, max_files).writeStream
        .foreachBatch(sinks.exactly_once(
            f"{output}/batches", lambda batch: usable_events(batch).select("key", "ts", "part_id", "seq"),
            lambda new: {"ids": (new.select("part_id", "seq"), "parquet"), "sessions": (batch_positions.sessions(new), "parquet")},
            ids="ids", copies=True))
        .option("checkpointLocation", f"{output}/checkpoint").trigger(**_trigger(trigger)).start()
    )
    _run(q, trigger)
    return session_table(spark, f"{output}/batches")


def session_table(spark: SparkSession, root: str) -> DataFrame:
    """The sessions as of the last committed micro-batch."""
    return batch_positions.merged_sessions(sinks.read_committed(spark, root, SESSION_SCHEMA, "sessions"))


def movement_sessions_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement sessions kept current from the streamed location log, late events included."""
    return run_movement_sessions_live(spark, tables_dir, new_run_dir(spark, "movement_sessions_live"), LOCATION_GLOB)


# --- the monitor --------------------------------------------------------------------------------


def run_monitor_locations(spark: SparkSession, location_folder: str | DataFrame, info_folder: str | DataFrame, output: str,
                          location_glob: str | None = None, info_glob: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """The monitor: location lines streamed to a text folder, plus a dump of the caught-up name table."""
    def lines(batch: DataFrame) -> DataFrame:
        return batch.select("part_id", "seq", "key", location_line("key", "value").alias("line"))

    q_lines = (
        _stream(spark, location_folder, location_glob).writeStream
        .foreachBatch(sinks.exactly_once(f"{output}/batches", lines, _with_lines))
        .option("checkpointLocation", f"{output}/checkpoint-lines").trigger(**_trigger(trigger)).start()
    )
    q_table = live_tables.materialize(_stream(spark, info_folder, info_glob), f"{output}/checkpoint-names", trigger=trigger)
    _run(q_table, trigger)
    _run(q_lines, trigger)
    dump = live_tables.scan(spark, f"{output}/checkpoint-names")
    loc = sinks.read_committed(spark, f"{output}/batches", "part_id INT, seq BIGINT, key STRING, line STRING")
    return loc.select(F.lit("location").alias("kind"), "part_id", "seq", "key", "line").unionByName(
        dump.select(
            F.lit("user").alias("kind"), F.lit(None).cast("int").alias("part_id"), F.lit(None).cast("bigint").alias("seq"),
            "key", user_line("key", "value").alias("line"),
        )
    )


def monitor_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per location record plus the dump of the caught-up name table."""
    out = new_run_dir(spark, "monitor_locations")
    return run_monitor_locations(spark, tables_dir, tables_dir, out, LOCATION_GLOB, INFO_GLOB)


# The streamed jobs end in the same rows as their batch counterparts.
STREAM_TABLE_LEFT_JOIN_SQL = batch_enrich.ASOF_LEFT_JOIN_SQL
ENRICH_LOCATIONS_LIVE_SQL = batch_enrich.ENRICH_LOCATIONS_SQL
MATERIALIZED_TABLE_SQL = batch_tables.LATEST_TABLE_SQL
STORE_SCAN_SQL = with_logs(
    "SELECT key, value, 'user info. id: ' || key || ', name: ' || value AS line FROM latest WHERE value IS NOT NULL"
)
MOVEMENT_SESSIONS_LIVE_SQL = batch_positions.MOVEMENT_SESSIONS_SQL
ENDPOINT_ALERTS_LIVE_SQL = batch_positions.ENDPOINT_ALERTS_SQL
MONITOR_LOCATIONS_SQL = with_logs(
    "SELECT 'location' AS kind, part_id, seq, key, 'user [' || coalesce(key, 'null') || '] current location [' || "
    "coalesce(value, 'null') || ']' AS line FROM loc_all UNION ALL SELECT 'user', NULL, NULL, key, "
    "'user info. id: ' || key || ', name: ' || value FROM latest WHERE value IS NOT NULL"
)
