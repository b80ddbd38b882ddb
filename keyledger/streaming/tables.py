"""Tables of last records kept current from streams, queryable at any time and safe across restarts.

Each table is the state of a streaming aggregation: the last record of every
key, tombstones included. Spark keeps it in its state store beside the query's
checkpoint and commits it with each micro-batch; a scan reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.sources.logs import INFO_LOG, LOCATION_LOG, RECORD_COLUMNS, keyed_changelog, usable_events
from keyledger.sources.store import file_system


def materialize(changelog: DataFrame, checkpoint: str, name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the changelog's current table in ``checkpoint`` as records stream in.

    The record with the highest ``seq`` decides a key, so one at or below a
    key's applied ``seq`` changes nothing, in whatever order records arrive.
    """
    last = keyed_changelog(changelog).groupBy("key").agg(F.max(F.struct("seq", "value")).alias("last"))
    writer = last.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def keep_board(events: DataFrame, changelog: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each key's last usable event and last name record in ``checkpoint`` as both logs stream in.

    The highest ``seq`` decides on either side, so the order in which records
    and logs arrive does not matter, and copies change nothing.
    """
    both = usable_events(events).select(F.lit(LOCATION_LOG).alias("log"), *RECORD_COLUMNS).unionByName(
        keyed_changelog(changelog).select(F.lit(INFO_LOG).alias("log"), *RECORD_COLUMNS))
    last = lambda log: F.max(F.when(F.col("log") == log, F.struct("seq", "part_id", "value", "ts")))
    board = both.groupBy("key").agg(last(LOCATION_LOG).alias("place"), last(INFO_LOG).alias("name"))
    writer = board.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_board(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``key, name, location, located_at`` as of the last committed micro-batch; ``name`` is null where none is in force."""
    if not has_state(spark, checkpoint):
        return spark.createDataFrame([], "key STRING, name STRING, location STRING, located_at TIMESTAMP")
    record = "STRUCT<seq: BIGINT, part_id: INT, value: STRING, ts: TIMESTAMP>"
    last = F.col("value").cast(f"STRUCT<place: {record}, name: {record}>").alias("last")  # the aggregation's buffers, in order
    board = spark.read.format("statestore").load(checkpoint).select("key.key", last).where("last.place is not null")
    return board.select("key", F.col("last.name.value").alias("name"), F.col("last.place.value").alias("location"),
                        F.col("last.place.ts").alias("located_at"))


def has_state(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a query has committed a micro-batch under ``checkpoint``."""
    fs, commits = file_system(spark, f"{checkpoint}/commits/[0-9]*")
    return bool(fs.globStatus(commits))


def scan(spark: SparkSession, checkpoint: str, view: str | None = None) -> DataFrame:
    """``key, value`` of the live entries of a maintained table as of its last committed micro-batch.

    The query may be running or stopped. Before its first micro-batch the
    table is empty. With ``view`` the result is also registered under that name.
    """
    if has_state(spark, checkpoint):
        state = spark.read.format("statestore").load(checkpoint)
        (last,) = state.schema["value"].dataType.names  # the aggregation's only buffer
        table = state.select("key.key", F.col(f"value.{last}.value").alias("value")).where("value is not null")
    else:
        table = spark.createDataFrame([], "key STRING, value STRING")
    if view:
        table.createOrReplaceTempView(view)
    return table
