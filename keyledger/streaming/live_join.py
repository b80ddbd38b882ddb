"""Live stream-table left join: events look up the name their key has at that moment.

Both logs arrive as one tagged stream. Every micro-batch runs the as-of join
of the batch jobs over its own records, in ``(eff_ts, log, seq)`` order with
changelog records first, and adds what earlier batches left behind: one row for
each key. Every event is emitted at once with the name in force (or null), and
no row is revised. There is no watermark and no timeout; a key's row lives as
long as the key. It holds

* the last applied changelog ``seq`` and its value (a tombstone is kept, so an
  older write arriving later cannot undo a delete),
* the largest ``ts`` of each log, from which ``eff_ts`` goes on.

A batch's rows and the state after it are committed together, so a replayed
batch finds the state it began with. Keys with many records are split as in the
batch join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.joins import EFF_TS, asof_enrich
from keyledger.sources import store
from keyledger.sources.logs import INFO_LOG, LOCATION_LOG, RECORD_COLUMNS, keyed_changelog, usable_events
from keyledger.streaming import sinks

STATE_SCHEMA = "key STRING, last STRUCT<seq: BIGINT, name: STRING>, name_ts TIMESTAMP, event_ts TIMESTAMP"
JOINED_SCHEMA = "part_id INT, seq BIGINT, key STRING, location STRING, name STRING, eff_ts TIMESTAMP"


def tagged_stream(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """One stream of both logs: usable events and keyed changelog records, with their log."""
    both = [usable_events(events).select(F.lit(LOCATION_LOG).alias("log"), *RECORD_COLUMNS),
            keyed_changelog(changelog).select(F.lit(INFO_LOG).alias("log"), *RECORD_COLUMNS)]
    return both[0].unionByName(both[1])


def join_batch(events: DataFrame, names: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The rows of ``JOINED_SCHEMA`` of one micro-batch, and the state of all keys after it.

    ``state`` is what the batch before returned; None before the first.
    """
    if state is not None:
        # Names at or below the last applied seq are old news; times never run backwards between batches.
        before = state.select("key", F.col("last.seq").alias("last_seq"), "name_ts", "event_ts")
        later = lambda t: F.greatest("ts", t).alias("ts")
        names = names.join(before, "key", "left").where("last_seq is null or seq > last_seq").select(
            "key", "value", later("name_ts"), "part_id", "seq")
        events = events.join(before, "key", "left").select("key", "value", later("event_ts"), "part_id", "seq")
    looked = asof_enrich(events, names)
    name = F.col("_deciding.value")
    if state is not None:
        looked = looked.join(state.select("key", "last"), "key", "left")
        name = F.when(F.col("_deciding").isNotNull(), name).otherwise(F.col("last.name"))
    joined = looked.select("part_id", "seq", "key", F.col("value").alias("location"), name.alias("name"), EFF_TS)

    none = lambda kind: F.lit(None).cast(kind)
    last = F.struct("seq", F.col("value").alias("name")).alias("last")
    parts = [names.select("key", last, F.col("ts").alias("name_ts"), none("timestamp").alias("event_ts")),
             events.select("key", none("struct<seq:bigint,name:string>").alias("last"), none("timestamp").alias("name_ts"),
                           F.col("ts").alias("event_ts"))]
    parts = parts[0].union(parts[1]) if state is None else parts[0].union(parts[1]).union(state)
    return joined, parts.groupBy("key").agg(*[F.max(c).alias(c) for c in ("last", "name_ts", "event_ts")])


def join_batches(root: str, outputs: Callable[[DataFrame], dict[str, tuple[DataFrame, str]]]):
    """A ``foreachBatch`` function for a :func:`tagged_stream`: each event's outputs are committed once under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_committed(spark, root, f"{batch_id:012d}"):
            return
        before = store.committed_attempt(spark, sinks.batch_folder(root, batch_id - 1)) if batch_id else None
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{before}/state") if before else None
        events = batch.where(F.col("log") == LOCATION_LOG).select(*RECORD_COLUMNS)
        events = sinks.unseen(events, root, batch_id, copies=True)  # the join drops copies within the batch
        joined, after = join_batch(events, batch.where(F.col("log") == INFO_LOG).select(*RECORD_COLUMNS), state)
        joined = joined.persist()
        try:
            sinks.commit_outputs(spark, root, batch_id, outputs(joined) | {"state": (after, "parquet")})
        finally:
            joined.unpersist()

    return write
