"""Changelog to table: current, as-of, versioned and compacted forms.

A changelog's records replace their key's value in ``seq`` order; a null value
(a tombstone) deletes the key and a later write brings it back. All reductions
here are aggregations with a map-side partial step, so a key holding a third
of the log is reduced in every map task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.columns import utc_date, utc_moment
from keyledger.operators import keyed
from keyledger.sources.logs import RECORD_COLUMNS, keyed_changelog


def _last_record(changelog: DataFrame, columns: list[str]) -> DataFrame:
    """Per key, the record with the highest seq (copies share it, so no dedup is needed)."""
    rec = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("seq")).alias("_last")
    return keyed_changelog(changelog).groupBy("key").agg(rec)


def latest(changelog: DataFrame) -> DataFrame:
    """Current table ``(key, value)``: last write per key wins, tombstones delete."""
    return (
        _last_record(changelog, ["value"])
        .where(F.col("_last.value").isNotNull())
        .select("key", F.col("_last.value").alias("value"))
    )


def compact(changelog: DataFrame) -> DataFrame:
    """Each key's last record with all five columns, tombstones included."""
    cols = [c for c in RECORD_COLUMNS if c != "key"]
    return _last_record(changelog, cols).select("key", *[F.col(f"_last.{c}").alias(c) for c in cols])


def _as_ts(moment: dt.datetime | str):
    """A moment as a timestamp literal; wall times without a zone are UTC."""
    if isinstance(moment, str):
        return utc_moment(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment).cast("timestamp")


def _with_eff(changelog: DataFrame, rows_per_task: int | None) -> DataFrame:
    from keyledger.operators.joins import with_eff_ts

    return with_eff_ts(keyed_changelog(changelog), rows_per_task=rows_per_task, distinct_first=True)


def _in_force(moment_col) -> F.Column:
    """Per-key aggregate: the value of the last record with ``eff_ts <= moment`` (a struct, null if none)."""
    return F.max_by(F.struct("value"), F.when(F.col("eff_ts") <= moment_col, F.col("seq")))


def as_of(changelog: DataFrame, moment: dt.datetime | str, rows_per_task: int | None = None) -> DataFrame:
    """The table as it stood at ``moment``: per key, the last record with ``eff_ts <= moment``.

    ``eff_ts`` comes from the skew-safe per-key scan; the deciding record is
    then an aggregation whose ordering is null for records after the moment.
    Without hot keys the scan and the aggregation share one exchange.
    """
    ch = _with_eff(changelog, rows_per_task)
    last = ch.groupBy("key").agg(_in_force(_as_ts(moment)).alias("_r"))
    return last.where(F.col("_r.value").isNotNull()).select("key", F.col("_r.value").alias("value"))


def changes_between(changelog: DataFrame, before: dt.datetime | str, after: dt.datetime | str,
                    rows_per_task: int | None = None) -> DataFrame:
    """Keys added, removed or changed between the tables as of two moments, in one pass."""
    ch = _with_eff(changelog, rows_per_task)
    both = ch.groupBy("key").agg(
        _in_force(_as_ts(before)).alias("_a"), _in_force(_as_ts(after)).alias("_b")
    )
    return _label_changes(both.select("key", F.col("_a.value").alias("old_value"), F.col("_b.value").alias("new_value")))


def history(changelog: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Versioned table: ``key, seq, value, valid_from, valid_to`` for each non-tombstone record.

    ``valid_from`` is the record's ``eff_ts``; ``valid_to`` is the ``eff_ts``
    of the key's next record in ``seq`` order (null if none). A tombstone
    closes the interval before it and gives no row.
    """
    from keyledger.operators.joins import EFF_TS, with_eff_ts

    keyed_log = keyed_changelog(changelog)
    plan = keyed.hot_key_ranges(keyed_log, ["key"], "seq", rows_per_task)
    ch = with_eff_ts(keyed_log, rows_per_task=rows_per_task, distinct_first=True, plan=plan)
    nxt = keyed.neighbour_row(ch, ["key"], ["seq"], "seq", [EFF_TS], "_next", +1, rows_per_task, plan=plan)
    return nxt.where(F.col("value").isNotNull()).select(
        "key", "seq", "value", F.col(EFF_TS).alias("valid_from"), F.col("_next.eff_ts").alias("valid_to")
    )


def merged_history(changelog: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """The versioned table with neighbouring versions of one name merged.

    A record starts a version if the key's record before it held another value
    or was a tombstone; the version lasts until the next record that differs.
    """
    from keyledger.operators.joins import EFF_TS, with_eff_ts

    keyed_log = keyed_changelog(changelog)
    plan = keyed.hot_key_ranges(keyed_log, ["key"], "seq", rows_per_task)
    ch = with_eff_ts(keyed_log, rows_per_task=rows_per_task, distinct_first=True, plan=plan)
    ch = keyed.neighbour_row(ch, ["key"], ["seq"], "seq", ["value"], "_before", -1, rows_per_task, plan=plan)
    differs = F.col("_before").isNull() | ~F.col("value").eqNullSafe(F.col("_before.value"))
    nxt = keyed.neighbour_row(ch.where(differs), ["key"], ["seq"], "seq", [EFF_TS], "_next", +1, rows_per_task, plan=plan)
    return nxt.where(F.col("value").isNotNull()).select(
        "key", "seq", "value", F.col(EFF_TS).alias("valid_from"), F.col("_next.eff_ts").alias("valid_to")
    )


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys added, removed or changed between two tables ``(key, value)``."""
    a = before.select("key", F.col("value").alias("old_value"))
    b = after.select("key", F.col("value").alias("new_value"))
    return _label_changes(a.join(b, "key", "full_outer"))


def _label_changes(pairs: DataFrame) -> DataFrame:
    """Rows ``key, old_value, new_value`` (null for absent) that differ, labelled by kind of change."""
    change = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "removed")
        .otherwise("changed")
    )
    return pairs.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "key", "old_value", "new_value", change.alias("change")
    )


def daily_live(changelog: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Live keys at the end of each UTC day, from the first to the last day of the log.

    Each version adds one to the days whose following midnight falls inside
    ``(valid_from, valid_to]``: +1 on its first day, -1 from the day of
    ``valid_to``. A running sum over the days (one row per day) gives the count.
    """
    versions = history(changelog, rows_per_task)
    start = utc_date("valid_from")
    stop = utc_date("valid_to")
    spans_midnight = versions.where(F.col("valid_to").isNull() | (stop > start))
    deltas = spans_midnight.select(start.alias("day"), F.lit(1).alias("d")).unionByName(
        spans_midnight.where(F.col("valid_to").isNotNull()).select(stop.alias("day"), F.lit(-1).alias("d"))
    )
    per_day = deltas.groupBy("day").agg(F.sum("d").alias("d"))
    span = changelog.agg(utc_date(F.min("ts")).alias("lo"), utc_date(F.max("ts")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    # One row per calendar day: the running sum runs in one small task.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(per_day, "day", "left").select(
        "day", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long").alias("live_users")
    )


def rename_stats(changelog: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Per key: records, tombstones, renames, revivals and distinct names, in seq order."""
    ch = keyed_changelog(changelog)
    prev = keyed.neighbour_row(ch, ["key"], ["seq"], "seq", ["value"], "_prev", -1, rows_per_task, distinct_first=True)
    has_prev = F.col("_prev").isNotNull()
    pv = F.col("_prev.value")
    v = F.col("value")
    rename = v.isNotNull() & has_prev & pv.isNotNull() & (pv != v)
    revival = v.isNotNull() & has_prev & pv.isNull()
    return prev.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(v.isNull(), 1)).alias("tombstones"),
        F.count(F.when(rename, 1)).alias("renames"),
        F.count(F.when(revival, 1)).alias("revivals"),
        F.count_distinct(v).alias("distinct_names"),
    )


def name_collisions(table: DataFrame) -> DataFrame:
    """Values held by at least two keys of a current table."""
    return (
        table.groupBy(F.col("value").alias("name"))
        .agg(F.count(F.lit(1)).alias("keys"))
        .where(F.col("keys") >= 2)
    )


def save_by_key(table: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Save a keyed table as ``name`` in the session's catalog, its files under the new folder ``path``, and read it back.

    The rows lie in buckets by key, so a join with the saved table shuffles
    only the other side, however often it is looked up. ``buckets`` should be at
    least ``spark.sql.shuffle.partitions``, or Spark may shuffle both sides for
    more tasks; by default it follows the size of the table.
    """
    buckets = buckets or keyed.partitions_for(table)
    # One task for each bucket, so that it becomes one file.
    placed = table.repartition(buckets, "key").write.bucketBy(buckets, "key").sortBy("key")
    placed.option("path", path).format("parquet").saveAsTable(name)
    return table.sparkSession.table(name)
