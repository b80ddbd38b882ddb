"""Keyed record logs: the five-column record schema, reads, dedup and appends.

A log is a folder of Parquet files whose rows are records::

    key STRING, value STRING, ts TIMESTAMP, part_id INT, seq BIGINT

``seq`` is the record's position in its source partition ``part_id``; a key
always lands in the same partition, so ``seq`` orders the records of a key.
Replayed rows repeat a whole record, so rows equal in ``(part_id, seq)`` are
one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_COLUMNS = ["key", "value", "ts", "part_id", "seq"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("part_id", T.IntegerType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)

# Names of the two logs as they appear in a ``log`` column.
INFO_LOG = "info"
LOCATION_LOG = "location"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log with the declared record schema, keeping every row.

    The schema is enforced rather than inferred, so a log folder written by a
    producer with extra columns or a wider type still reads as records.
    """
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None, max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Read a log folder as a stream from its earliest file.

    Each file is read once; the query's checkpoint records which files were
    taken, so a restart resumes after the last committed micro-batch.
    ``file_glob`` selects the log's file when a folder holds several tables; a
    table of that name that is itself a folder is read whole.
    A cap per trigger (files or bytes) bounds each micro-batch, and with it
    what one key can bring to one task of a stateful step.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob and is_folder(spark, f"{folder.rstrip('/')}/{file_glob}"):
        folder = f"{folder.rstrip('/')}/{file_glob}"
    elif file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per record: rows equal in ``(part_id, seq)`` are copies of one record.

    A replay repeats the whole row, so removing equal rows removes copies.
    Grouping on whole rows plans as a hash aggregate with a map-side partial
    step (no sort), so a record replayed many times is collapsed in each map
    task before the shuffle.
    """
    return records.distinct()


def usable_events(records: DataFrame) -> DataFrame:
    """Events the enricher can use: key and value both present."""
    return records.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def keyed_changelog(records: DataFrame) -> DataFrame:
    """Changelog records a table can use: key present; tombstones kept."""
    return records.where(F.col("key").isNotNull())


def to_records(df: DataFrame, key: str | Column, value: str | Column, ts: str | Column,
               seq: str | Column, part_id: str | Column | int = 0) -> DataFrame:
    """Project any table to the record schema, naming its key, value, time and order."""

    def col(c):
        return F.col(c) if isinstance(c, str) else c

    pid = F.lit(part_id) if isinstance(part_id, int) else col(part_id)
    return df.select(
        col(key).cast("string").alias("key"),
        col(value).cast("string").alias("value"),
        col(ts).cast("timestamp").alias("ts"),
        pid.cast("int").alias("part_id"),
        col(seq).cast("bigint").alias("seq"),
    )


def number_rows(rows: DataFrame, folder: str, after: int = 0, order: Sequence[str | Column] = (),
                out: str = "seq") -> DataFrame:
    """``rows`` with ``out`` = ``after + 1``, ``after + 2`` and so on without gaps, in the given order.

    The rows are written to the new ``folder`` with their partition and place
    in it, and read back, so the numbers stay the same when a task is
    repeated. Each number is the count of rows in the partitions before, plus
    the place: only these counts meet in one task. Without ``order`` the
    rows are numbered as they lie.
    """
    placed = (rows.orderBy(*order) if order else rows).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(folder)
    back = rows.sparkSession.read.parquet(folder)
    # The id holds the partition above its lower 33 bits and the place below.
    back = back.withColumn("_task", F.shiftright("_place", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = back.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each task of the write, so small enough to broadcast.
    return back.join(F.broadcast(starts), "_task").select(
        *rows.columns, (F.lit(after + 1) + F.col("_start") + place).cast("long").alias(out))


def append_records(records: DataFrame, folder: str) -> None:
    """Append records to a log folder with the record schema."""
    records.select(*RECORD_COLUMNS).write.mode("append").parquet(folder)


def from_kafka(df: DataFrame) -> DataFrame:
    """Records from a DataFrame shaped like Spark's Kafka source.

    ``key`` and ``value`` bytes become UTF-8 text, the broker ``timestamp`` the
    record time, ``partition`` and ``offset`` the record's ``part_id`` and
    ``seq``. Works for ``spark.read`` and ``spark.readStream`` with
    ``startingOffsets=earliest``; the Kafka connector itself must be on the
    classpath.
    """
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("ts"),
        F.col("partition").cast("int").alias("part_id"),
        F.col("offset").cast("bigint").alias("seq"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Records as the ``key``/``value`` columns Spark's Kafka sink writes (nulls stay tombstones)."""
    return records.select(F.col("key").alias("key"), F.col("value").alias("value"))


def read_kafka_log(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """A Kafka topic as records, from its earliest offset (needs Spark's Kafka connector).

    Streaming reads resume from the query's checkpoint after a restart.
    """
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return from_kafka(df)


def publish_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Append records to a Kafka topic (batch); a null value is sent as a tombstone."""
    (
        to_kafka(records).write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
