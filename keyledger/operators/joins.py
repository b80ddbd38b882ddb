"""Enrich an event log with a changelog: as-of (batch replay) and snapshot joins.

Event time for both sides is ``eff_ts``: the largest ``ts`` among the key's
records of the same log up to and including the record, in ``seq`` order. A
clock that runs backwards therefore never lets a later record overtake an
earlier one. Records apply in ``(eff_ts, log, seq)`` order with changelog
records first, so an update is visible to an event with the same ``eff_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.columns import epoch_micros
from keyledger.operators import keyed
from keyledger.operators.keyed import CHUNK
from keyledger.session import shared_dir
from keyledger.sources.logs import INFO_LOG, LOCATION_LOG, RECORD_COLUMNS

EFF_TS = "eff_ts"


def hashed(table: DataFrame) -> DataFrame:
    """A table with few rows for each key, to be hashed where it is joined.

    The other side then passes by row for row instead of being sorted, so a
    key that holds much of a log takes no memory.
    """
    return table.hint("shuffle_hash")


def with_eff_ts(records: DataFrame, keys: tuple[str, ...] = ("key",), rows_per_task: int | None = None,
                distinct_first: bool = False, plan=keyed.AUTO) -> DataFrame:
    """Add ``eff_ts``: running max of ``ts`` per key in ``seq`` order.

    Pass ``keys=("log", "key")`` to compute it for several logs in one pass,
    ``distinct_first`` to drop copied rows on the way, and a hot-key ``plan``
    over ``seq`` to share one with a following scan.
    """
    return keyed.running_max(
        records, list(keys), ["seq", "part_id"], "seq", "ts", EFF_TS, rows_per_task, distinct_first, plan
    )


def logs_with_eff_ts(events: DataFrame, changelog: DataFrame, rows_per_task: int | None = None, plan=keyed.AUTO):
    """Usable events and keyed changelog records, both once each and with ``eff_ts``.

    Copies are dropped in the same windowed pass over both logs, keyed by
    ``(log, key)``, as is a given hot-key ``plan`` over ``seq``.
    """
    both = events.select(F.lit(LOCATION_LOG).alias("log"), *RECORD_COLUMNS).unionByName(
        changelog.select(F.lit(INFO_LOG).alias("log"), *RECORD_COLUMNS)
    )
    both = with_eff_ts(both, ("log", "key"), rows_per_task, distinct_first=True, plan=plan)
    ev = both.where(F.col("log") == LOCATION_LOG).drop("log")
    ch = both.where(F.col("log") == INFO_LOG).drop("log")
    return ev, ch


def asof_lookup(events: DataFrame, changelog: DataFrame, rows_per_task: int | None = None,
                plan=keyed.AUTO) -> DataFrame:
    """Each event with ``_deciding``: the changelog record in force at its ``eff_ts``.

    Inputs carry the record columns and ``eff_ts``. ``_deciding`` is a struct
    ``(value, seq, eff_ts)`` of the same key's changelog record with the
    highest ``seq`` among those with ``eff_ts`` at most the event's, or null
    when there is none. A tombstone decides with a null ``value``.

    Plan: one tagged union of both sides, one window per ``(key, chunk)``
    ordered by ``(eff_ts, side, seq)`` carrying the last changelog record
    forward; no inequality join and no pairs of events and versions. Hot keys
    are cut into ``eff_ts`` ranges (by ``plan``, if given); each chunk starts
    from the last changelog record of the chunks before it.
    """
    pos_ev = epoch_micros(EFF_TS)
    sides = events.select(
        F.lit(1).alias("_side"), "key", "part_id", "seq", "value", "ts", EFF_TS,
        F.lit(None).cast("struct<value:string,seq:bigint,eff_ts:timestamp>").alias("_rec"),
    ).unionByName(
        changelog.select(
            F.lit(0).alias("_side"), "key", "part_id", "seq",
            F.lit(None).cast("string").alias("value"), F.lit(None).cast("timestamp").alias("ts"), EFF_TS,
            F.struct(F.col("value"), F.col("seq"), F.col(EFF_TS)).alias("_rec"),
        )
    )
    if isinstance(plan, str):
        # Raw times, which need no scan, spread much like eff_ts.
        raw_times = events.select("key", "ts").unionByName(changelog.select("key", "ts"))
        plan = keyed.hot_key_ranges(raw_times, ["key"], epoch_micros("ts"), rows_per_task)
    d = keyed.with_chunks(sides, ["key"], pos_ev, plan).withColumn("_first", F.lit(1))
    if plan is not None:
        names = d.where((F.col("_side") == 0) & F.col(keyed._N).isNotNull())
        last_per_chunk = names.groupBy("key", CHUNK).agg(
            F.max_by("_rec", F.struct(epoch_micros(EFF_TS), F.col("seq"))).alias("_last")
        )
        before = Window.partitionBy("key").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        carry = (
            keyed.all_chunks(plan, ["key"])
            .join(last_per_chunk, ["key", CHUNK], "left")
            .select("key", CHUNK, F.last("_last", ignorenulls=True).over(before).alias("_rec"))
            .where(F.col("_rec").isNotNull())
        )
        carry_rows = carry.select(
            F.lit(-1).alias("_side"), "key", F.lit(None).cast("int").alias("part_id"),
            F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("timestamp").alias(EFF_TS),
            "_rec", F.lit(None).cast("int").alias(keyed._N), CHUNK, F.lit(0).alias("_first"),
        )
        d = d.unionByName(carry_rows)
    w = (
        Window.partitionBy("key", CHUNK)
        .orderBy("_first", EFF_TS, "_side", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    deciding = F.last(F.when(F.col("_side") <= 0, F.col("_rec")), ignorenulls=True).over(w)
    return (
        d.withColumn("_deciding", deciding)
        .where(F.col("_side") == 1)
        .select("key", "part_id", "seq", "value", "ts", EFF_TS, "_deciding")
    )


def asof_enrich(events: DataFrame, changelog: DataFrame, rows_per_task: int | None = None,
                last_named: bool = False) -> DataFrame:
    """Usable events of raw logs with ``eff_ts`` and ``_deciding`` (see :func:`asof_lookup`).

    When no key holds more than ``keyledger.rowsPerKeyTask`` rows of the two
    logs together, the whole job runs on one hash partitioning by key: copy
    removal, both ``eff_ts`` scans and the as-of scan share a single
    exchange. Otherwise only the rows of hot keys take the chunked path. With ``last_named``
    the result also carries ``_last_named``, the key's latest ``eff_ts`` of a
    non-null changelog value.
    """
    from keyledger.operators.records import prepare_logs

    ev = events.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    ch = changelog.where(F.col("key").isNotNull())
    tagged = ev.select(F.lit(1).alias("_side"), *RECORD_COLUMNS).unionByName(
        ch.select(F.lit(0).alias("_side"), *RECORD_COLUMNS)
    )
    hot = keyed.hot_keys(tagged, ["key"], rows_per_task)
    if hot is None:
        return _asof_in_one_exchange(tagged, last_named)
    by_seq, by_time = _hot_key_plans(tagged.join(hot, "key", "left_semi"), rows_per_task)
    some_ev, some_ch = events.join(hot, "key", "left_semi"), changelog.join(hot, "key", "left_semi")
    ev_e, ch_e = prepare_logs(some_ev.select(*RECORD_COLUMNS), some_ch.select(*RECORD_COLUMNS), rows_per_task, by_seq)
    out = asof_lookup(ev_e, ch_e, rows_per_task, by_time)
    if last_named:
        named = ch_e.where(F.col("value").isNotNull()).groupBy(F.col("key").alias("_k")).agg(
            F.max(EFF_TS).alias("_last_named")
        )
        out = out.join(named, out["key"] == named["_k"], "left").drop("_k")
    rest = tagged.join(hot, "key", "left_anti").select(*tagged.columns)
    return _asof_in_one_exchange(rest, last_named).unionByName(out)


def _hot_key_plans(tagged: DataFrame, rows_per_task: int | None) -> tuple[DataFrame | None, DataFrame | None]:
    """Chunk plans of the hot keys' rows for both scans, from one pass: by ``seq`` in each log, by time over both."""
    log = F.when(F.col("_side") == 1, LOCATION_LOG).otherwise(INFO_LOG).alias("log")
    sketches = tagged.groupBy(log, "key").agg(
        keyed.position_sketch("seq").alias("seqs"), keyed.position_sketch(epoch_micros("ts")).alias("times")
    )
    shared_dir(tagged.sparkSession)
    sketches = sketches.checkpoint()
    times = sketches.groupBy("key").agg(F.kll_merge_agg_bigint("times").alias("times"))
    return (keyed.chunk_plan(sketches, ["log", "key"], "seqs", rows_per_task),
            keyed.chunk_plan(times, ["key"], "times", rows_per_task))


def _asof_in_one_exchange(tagged: DataFrame, last_named: bool) -> DataFrame:
    """The as-of lookup of keys that each fit one task."""
    d = keyed.repartition_by_key(tagged, ["key"]).distinct()
    per_log = Window.partitionBy("key", "_side").orderBy("seq", "part_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = d.withColumn(EFF_TS, F.max("ts").over(per_log))
    rec = F.struct(F.col("value"), F.col("seq"), F.col(EFF_TS)).cast("struct<value:string,seq:bigint,eff_ts:timestamp>")
    in_order = Window.partitionBy("key").orderBy(EFF_TS, "_side", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = d.withColumn("_deciding", F.last(F.when(F.col("_side") == 0, rec), ignorenulls=True).over(in_order))
    cols = ["key", "part_id", "seq", "value", "ts", EFF_TS, "_deciding"]
    if last_named:
        whole_key = Window.partitionBy("key")
        named = F.when((F.col("_side") == 0) & F.col("value").isNotNull(), F.col(EFF_TS))
        d = d.withColumn("_last_named", F.max(named).over(whole_key))
        cols.append("_last_named")
    return d.where(F.col("_side") == 1).select(*cols)


def asof_left_join(events: DataFrame, changelog: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """As-of left join: ``part_id, seq, key, location, name, eff_ts``; name null on a miss.

    ``events`` and ``changelog`` are raw logs; copies are dropped, events
    without key or value and changelog records without key are skipped.
    """
    looked = asof_enrich(events, changelog, rows_per_task)
    return looked.select(
        "part_id", "seq", "key", F.col("value").alias("location"),
        F.col("_deciding.value").alias("name"), EFF_TS, "_deciding",
    )


def snapshot_left_join(events: DataFrame, table: DataFrame) -> DataFrame:
    """Left join of events with a current table (one row per key) by exact key text.

    Planned as a sort-merge join, which AQE turns into a broadcast join when
    the table is small at run time and splits when one key is skewed.
    """
    t = table.select(F.col("key").alias("_tkey"), F.col("value").alias("name"))
    return events.join(t, events["key"] == t["_tkey"], "left").select(
        "part_id", "seq", "key", F.col("value").alias("location"), "name"
    )
