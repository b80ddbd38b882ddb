"""Jobs over positions: rounding, projection, end-of-line alerts and movement statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.columns import epoch_micros, utc_hour
from keyledger.operators import joins, keyed, positions, sketches
from keyledger.plans.sql import with_logs
from keyledger.sources.logs import dedup_records, read_log, read_table, table_path, usable_events

# DuckDB text of the position rule: trimmed, plain number, finite.
_TRIMMED = "trim({c}, ' ' || chr(9))"
PARSE_SQL = (
    "CASE WHEN regexp_full_match(" + _TRIMMED + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(" + _TRIMMED + " AS DOUBLE)) THEN TRY_CAST(" + _TRIMMED + " AS DOUBLE) END"
)


def parse_sql(column: str) -> str:
    return PARSE_SQL.replace("{c}", column)


def two_decimals_sql(x: str) -> str:
    """Half-up rounding of the shortest text of a double, keeping the sign of a negative zero."""
    d = f"CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR)"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN signbit({x}) AND {d} NOT LIKE '-%' THEN '-' || {d} ELSE {d} END"


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "user_location_log"))


def normalize_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot positions parsed and written with exactly two decimals."""
    snaps = read_table(spark, tables_dir, "position_snapshots")
    return positions.normalize_positions(snaps, "x", keep=("snapshot_id", "user_id"))


NORMALIZE_POSITIONS_SQL = (
    f"SELECT snapshot_id, user_id, x, {two_decimals_sql('x')} AS location FROM "
    f"(SELECT snapshot_id, user_id, {parse_sql('x')} AS x FROM position_snapshots)"
)


def project_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot projected one round ahead from its user's signed speed."""
    snaps = read_table(spark, tables_dir, "position_snapshots")
    speeds = read_table(spark, tables_dir, "user_speeds")
    return positions.project_positions(snaps, speeds)


PROJECT_POSITIONS_SQL = (
    "SELECT s.snapshot_id, s.user_id, s.x, p.speed, s.x + p.speed / CAST(3600 AS DOUBLE) * CAST(1000 AS DOUBLE) AS next_x "
    f"FROM (SELECT snapshot_id, user_id, {parse_sql('x')} AS x FROM position_snapshots) s "
    "LEFT JOIN user_speeds p ON s.user_id = p.user_id"
)


def endpoint_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location events at or past either end of the line, with the direction to turn."""
    return positions.endpoint_alerts(usable_events(dedup_records(locations(spark, tables_dir))))


ENDPOINT_ALERTS_SQL = with_logs(
    "SELECT part_id, seq, key, x, CASE WHEN x <= 0 THEN 0.0 ELSE 500.0 END AS endpoint, "
    "CAST(CASE WHEN x <= 0 THEN 1 ELSE -1 END AS INTEGER) AS direction "
    f"FROM (SELECT part_id, seq, key, {parse_sql('value')} AS x FROM loc) WHERE x <= 0 OR x >= 500"
)


def current_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last usable location event in log order."""
    return positions.current_locations(usable_events(locations(spark, tables_dir)))


CURRENT_LOCATIONS_SQL = with_logs(
    f"SELECT key, part_id, seq, ts, value, {parse_sql('value')} AS x FROM loc "
    "QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1"
)


def observed_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed actually moved between consecutive parsed events of each user."""
    ev = locations(spark, tables_dir).where(F.col("key").isNotNull())
    return positions.observed_speeds(ev)


OBSERVED_SPEEDS_SQL = with_logs(
    "SELECT part_id, seq, key, x, prev_x, seconds, CASE WHEN seconds <> 0 THEN (x - prev_x) / seconds * 3.6 END AS speed_kmh "
    "FROM (SELECT part_id, seq, key, x, lag(x) OVER w AS prev_x, "
    "(epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000000.0 AS seconds "
    f"FROM (SELECT *, {parse_sql('value')} AS x FROM loc_all WHERE key IS NOT NULL) WHERE x IS NOT NULL "
    "WINDOW w AS (PARTITION BY key ORDER BY seq)) WHERE prev_x IS NOT NULL"
)


def end_to_end_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip from one end of the line to the other, with its times and speed."""
    return positions.end_to_end_trips(locations(spark, tables_dir).where(F.col("key").isNotNull()))


END_TO_END_TRIPS_SQL = with_logs(
    "SELECT part_id, seq, key, departed_at, ts AS arrived_at, direction, seconds, "
    "CASE WHEN seconds <> 0 THEN 500 / seconds * 3.6 END AS speed_kmh FROM (SELECT *, lag(direction) OVER w AS left_end, "
    "lag(ts) OVER w AS departed_at, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000000.0 AS seconds "
    "FROM (SELECT *, CAST(CASE WHEN x <= 0 THEN -1 WHEN x >= 500 THEN 1 END AS INTEGER) AS direction "
    f"FROM (SELECT *, {parse_sql('value')} AS x FROM loc)) WHERE direction IS NOT NULL "
    "WINDOW w AS (PARTITION BY key ORDER BY ts, seq, part_id)) WHERE left_end <> direction"
)


def endpoint_touch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: parsed events and how many reached each end of the line."""
    ev = dedup_records(locations(spark, tables_dir)).where(F.col("key").isNotNull())
    return positions.endpoint_touch_counts(ev)


ENDPOINT_TOUCH_COUNTS_SQL = with_logs(
    "SELECT key, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE x <= 0) AS at_low, "
    f"count(*) FILTER (WHERE x >= 500) AS at_high FROM (SELECT key, ts, {parse_sql('value')} AS x FROM loc_all "
    "WHERE key IS NOT NULL) WHERE x IS NOT NULL GROUP BY 1, 2"
)


def position_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed positions in 50-metre bins with event and user counts."""
    ev = dedup_records(locations(spark, tables_dir)).where(F.col("key").isNotNull())
    return positions.position_histogram(ev)


POSITION_HISTOGRAM_SQL = with_logs(
    "SELECT floor(x / 50) * 50.0 AS bin_start, count(*) AS events, count(DISTINCT key) AS users "
    f"FROM (SELECT key, {parse_sql('value')} AS x FROM loc_all WHERE key IS NOT NULL) WHERE x IS NOT NULL GROUP BY 1"
)


def hourly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per 50-metre section at every full hour, each where they were last seen."""
    events = joins.with_eff_ts(usable_events(locations(spark, tables_dir)), distinct_first=True)
    return positions.hourly_occupancy(events)


HOURLY_OCCUPANCY_SQL = with_logs(
    f"SELECT hour, floor(x / 50) * 50.0 AS section_start, count(*) AS users FROM (SELECT hour, key, arg_max(x, seq) AS x "
    f"FROM (SELECT key, seq, eff_ts, {parse_sql('value')} AS x FROM loc_e) k JOIN (SELECT unnest(generate_series("
    "date_trunc('hour', min(eff_ts) + INTERVAL 3599999999 MICROSECOND), "
    "date_trunc('hour', max(eff_ts) + INTERVAL 3599999999 MICROSECOND), INTERVAL 1 HOUR)) AS hour "
    f"FROM loc_e WHERE {parse_sql('value')} IS NOT NULL) h ON k.eff_ts <= h.hour WHERE x IS NOT NULL GROUP BY 1, 2) GROUP BY 1, 2"
)


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with at least one per cent of usable events, from one bounded-memory pass."""
    ev = usable_events(dedup_records(locations(spark, tables_dir)))
    return sketches.heavy_hitters(ev.select("key"), share=0.01)


def approx_hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per hour of event time, from HLL sketches; copies of a record do not change them."""
    ev = usable_events(locations(spark, tables_dir))
    hourly = ev.select(utc_hour("ts").alias("hour"), "key")
    return sketches.approx_distinct_by(hourly, "hour", "key").select("hour", F.col("est").alias("est_users"))


def approx_position_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each user's positions, with exact counts."""
    ev = dedup_records(locations(spark, tables_dir)).where(F.col("key").isNotNull())
    kept = ev.select("key", positions.parse_position("value").alias("x")).where(F.col("x").isNotNull())
    q = F.percentile_approx("x", [0.5, 0.9], 10_000)
    return kept.groupBy("key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def key_skew_top(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The keys with the most usable events, with their share of all usable events."""
    ev = usable_events(dedup_records(locations(spark, tables_dir)))
    counts = ev.groupBy("key").agg(F.count(F.lit(1)).alias("events"))
    # Both sides reuse one exchange of the counts, so the log is read once; the total is one row.
    total = counts.agg(F.sum("events").alias("total"))
    ranked = counts.orderBy(F.col("events").desc(), F.col("key").asc()).limit(top).crossJoin(F.broadcast(total))
    w = Window.orderBy(F.col("events").desc(), F.col("key").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"), "key", "events",
        (F.col("events") / F.col("total")).alias("share"),
    )


KEY_SKEW_TOP_SQL = with_logs(
    "SELECT CAST(row_number() OVER (ORDER BY events DESC, key) AS INTEGER) AS rank, key, events, "
    "events / sum(events) OVER () AS share FROM (SELECT key, count(*) AS events FROM loc GROUP BY key) "
    "QUALIFY rank <= 20"
)


def hot_key_chunks(spark: SparkSession, tables_dir: str, limit: int = 250) -> DataFrame:
    """The chunks, of at most ``limit`` events, that each key with more events needs, and the log positions they cover."""
    ev = usable_events(locations(spark, tables_dir)).select("key", "seq", "part_id")
    ranked = keyed.rank_in_key(ev, ["key"], ["seq", "part_id"], "seq", "rank", distinct_first=True)
    chunk = (F.floor((F.col("rank") - 1) / limit) + 1).cast("int")
    covered = ranked.groupBy("key", chunk.alias("chunk")).agg(
        F.count(F.lit(1)).alias("events"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return covered.withColumn("chunks", F.max("chunk").over(Window.partitionBy("key"))).where("chunks > 1").select(
        "key", "chunk", "chunks", "events", "first_seq", "last_seq")


HOT_KEY_CHUNKS_SQL = with_logs(
    "SELECT key, CAST(chunk AS INTEGER) AS chunk, CAST(ceil(max(n) / 250) AS INTEGER) AS chunks, count(*) AS events, "
    "min(seq) AS first_seq, max(seq) AS last_seq FROM (SELECT key, seq, count(*) OVER (PARTITION BY key) AS n, "
    "(row_number() OVER (PARTITION BY key ORDER BY seq, part_id) - 1) // 250 + 1 AS chunk FROM loc) "
    "WHERE n > 250 GROUP BY key, chunk"
)


def movement_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events split into sessions by silences of more than a minute."""
    return sessions(usable_events(locations(spark, tables_dir)))


def sessions(events: DataFrame, gap_seconds: int = 60, rows_per_task: int | None = None) -> DataFrame:
    """Sessions per key: a new one starts where the gap to the previous event's ts exceeds the limit.

    ``events`` may hold copied rows; they are dropped on the partitioning by
    key. Hot keys are cut by time (see :func:`_joined_spans`).
    """
    d = events.select("key", epoch_micros("ts").alias("_from"), "seq", "part_id")
    plan = keyed.hot_key_ranges(d, ["key"], "_from", rows_per_task)
    once = keyed.chunked(d, ["key"], "_from", plan, distinct_first=True)
    return _joined_spans(once.withColumn("_to", F.col("_from")).withColumn("events", F.lit(1)), gap_seconds, plan)


def _joined_spans(spans: DataFrame, gap_seconds: int, plan: DataFrame | None) -> DataFrame:
    """Sessions from the spans ``_from`` to ``_to`` of each key, joined where they are no further apart than the gap.

    The spans of each chunk are joined in one pass. Where ``plan`` cuts a hot
    key, only the first and the last session of a chunk can go on in another
    one. These few are joined in a second pass, which reads only the hot keys
    again; all others are final. A span that ends in a later chunk must be known
    there as ``_reach``, the latest end in the chunks before.
    """
    result = ["key", F.timestamp_micros("_from").alias("session_start"), F.timestamp_micros("_to").alias("session_end"), "events"]
    joined = _joined_in_chunks(spans, gap_seconds)
    if plan is None:
        return joined.select(*result)
    hot = _joined_in_chunks(spans.where(F.col(keyed._N).isNotNull()), gap_seconds)
    edges = keyed.with_chunks(hot.where("_at_edge").select("key", "_from", "_to", "events"), ["key"], "_from", None)
    return joined.where("not _at_edge").select(*result).unionByName(_joined_spans(edges, gap_seconds, None))


def _joined_in_chunks(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions within each chunk; ``_at_edge`` marks those of hot keys that may go on in another chunk."""
    in_order = Window.partitionBy("key", keyed.CHUNK).orderBy("_from")
    reach = F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    if "_reach" in spans.columns:
        reach = F.greatest(reach, "_reach")
    d = spans.withColumn("_before", reach).withColumn("_next", F.lead("_from").over(in_order))
    apart = F.col("_before").isNull() | (F.col("_from") - F.col("_before") > gap_seconds * 1_000_000)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_session", F.max(F.when(apart, F.col("_from"))).over(so_far))
    at_edge = F.col("_session").isNull() | F.col("_before").isNull() | F.col("_next").isNull()
    return d.groupBy("key", keyed.CHUNK, "_session").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("events").alias("events"),
        F.max(F.col(keyed._N).isNotNull() & at_edge).alias("_at_edge"))


MOVEMENT_SESSIONS_SQL = with_logs(
    "SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM ("
    "SELECT key, ts, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY key ORDER BY ts, seq, part_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid "
    "FROM (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts, seq, part_id) AS prev FROM loc)) GROUP BY key, sid"
)


def merged_sessions(parts: DataFrame, gap_seconds: int = 60, rows_per_task: int | None = None) -> DataFrame:
    """Sessions of all events together, from the sessions of any division of the events.

    ``parts`` holds ``key, session_start, session_end, events`` rows that may
    overlap; those no further apart than the gap become one.
    """
    d = parts.select("key", epoch_micros("session_start").alias("_from"), epoch_micros("session_end").alias("_to"), "events")
    plan = keyed.hot_key_ranges(d, ["key"], "_from", rows_per_task)
    d = keyed.chunked(d, ["key"], "_from", plan)
    if plan is not None:
        ends = d.where(F.col(keyed._N).isNotNull()).groupBy("key", keyed.CHUNK).agg(F.max("_to").alias("_end"))
        before = Window.partitionBy("key").orderBy(keyed.CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        d = d.join(ends.select("key", keyed.CHUNK, F.max("_end").over(before).alias("_reach")), ["key", keyed.CHUNK], "left")
    return _joined_spans(d, gap_seconds, plan)


def peak_active_users(spark: SparkSession, tables_dir: str, active_seconds: int = 60) -> DataFrame:
    """The most users active at one moment of each hour; an event keeps its user active for a minute."""
    active = sessions(usable_events(locations(spark, tables_dir)), active_seconds)  # a user's times without overlaps
    closes = epoch_micros("session_end") + F.lit(active_seconds * 1_000_000)
    peaks = positions.peak_concurrency(active.select(epoch_micros("session_start").alias("opens"), closes.alias("closes")))
    return peaks.withColumnRenamed("peak", "peak_users")


# Cuts every user's active times at the full hours, and counts within each hour alone.
PEAK_ACTIVE_USERS_SQL = (
    "WITH spans AS (SELECT epoch_us(session_start) AS a, epoch_us(session_end) + 60000000 AS b FROM ("
    + MOVEMENT_SESSIONS_SQL + ")), cut AS (SELECT h, greatest(a, h) AS a, least(b, h + 3600000000) AS b FROM "
    "(SELECT a, b, unnest(range(a - a % 3600000000, b, 3600000000)) AS h FROM spans)), "
    "steps AS (SELECT h, us, sum(step) AS step FROM (SELECT h, a AS us, 1 AS step FROM cut UNION ALL SELECT h, b, -1 FROM cut) "
    "GROUP BY h, us), counted AS (SELECT h, us, sum(step) OVER (PARTITION BY h ORDER BY us) AS n FROM steps) "
    "SELECT make_timestamp(h) AS hour, CAST(n AS BIGINT) AS peak_users, make_timestamp(us) AS peak_at FROM counted "
    "QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, us) = 1"
)
