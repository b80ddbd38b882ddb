"""Idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
micro-batch with the same id. Each batch here goes to its own folder named by
the batch id and is committed by a marker (see ``keyledger.sources.store``);
a replay of a committed batch writes nothing, so the output holds every
batch exactly once.

Copies of a record that arrive in different micro-batches are dropped
against the record ids ``(part_id, seq)`` already committed, read back from
the output itself for the seq range of the new batch. The output is the
state: nothing grows in Spark's state store with the number of records.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.sources import store

RANGES = "_ranges"  # names of the files in this folder tell which seqs each batch holds


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def read_committed(spark: SparkSession, rows_root: str, schema: T.StructType | str, sub: str = "rows") -> DataFrame:
    """All committed rows of a sink's ``sub`` output."""
    batches = store.committed_batches(spark, rows_root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{b}/{sub}" for b in batches])


def committed_lines(spark: SparkSession, rows_root: str) -> DataFrame:
    """All committed text of a rows-and-lines sink, cut at line feeds only: carriage returns belong to the lines."""
    batches = store.committed_batches(spark, rows_root)
    if not batches:
        return spark.createDataFrame([], "value string")
    return spark.read.text([f"{b}/lines" for b in batches], lineSep="\n")


def check_lines(spark: SparkSession, rows_root: str, rows: DataFrame) -> None:
    """Raise an error unless the committed text holds exactly the ``line`` of every row.

    A line feed inside a line is written as it is, so both sides are compared by their pieces.
    """
    pieces = rows.select(F.explode(F.split("line", "\n", -1)).alias("value"))
    digest = F.sum(F.xxhash64("value").cast("decimal(38,0)"))
    written, kept = (df.agg(F.count(F.lit(1)), digest).first() for df in (committed_lines(spark, rows_root), pieces))
    if written != kept:
        raise ValueError(f"the text under {rows_root} does not hold the lines of its rows")


def commit_outputs(spark: SparkSession, root: str, batch_id: int, outputs: dict[str, tuple[DataFrame, str]]) -> bool:
    """Write several outputs of one micro-batch (name -> (frame, format)) and commit them together."""
    if store.is_committed(spark, root, f"{batch_id:012d}"):
        return False

    def write(target: str) -> None:
        for name, (frame, fmt) in outputs.items():
            frame.write.format(fmt).save(f"{target}/{name}")

    return store.commit_attempt(spark, batch_folder(root, batch_id), write)


def note_range(spark: SparkSession, root: str, batch_id: int, low: int, high: int) -> None:
    """Record that batch ``batch_id`` may commit ids with ``seq`` from ``low`` to ``high``, in the name of an empty file."""
    fs, path = store.file_system(spark, f"{root}/{RANGES}/{batch_id:012d}.{low}.{high}")
    fs.create(path, True).close()


def overlapping_batches(spark: SparkSession, root: str, low: int, high: int) -> list[str]:
    """Committed batches that may hold ids with ``seq`` from ``low`` to ``high``; only their markers are opened."""
    fs, folder = store.file_system(spark, f"{root}/{RANGES}")
    if not fs.exists(folder):
        return []
    jvm = spark._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(folder))
    names = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)  # all in one call
    noted = re.findall(r"/(\d{12,})\.(-?\d+)\.(-?\d+)(?=[,}])", names)
    found = {b for b, first, last in noted if int(first) <= high and int(last) >= low}
    return [path for b in sorted(found) if (path := store.committed_attempt(spark, store.batch_path(root, b)))]


def unseen(batch: DataFrame, root: str, batch_id: int, ids: str = "rows", copies: bool = False) -> DataFrame:
    """The batch's rows once per ``(part_id, seq)``, minus ids that earlier batches committed in output ``ids``.

    With ``copies``, those within the batch are left to the caller.

    Only earlier batches whose ``seq`` range meets this one's are read, so the
    cost does not grow with the history; Parquet statistics skip the files of
    other ranges within them.
    """
    spark, once = batch.sparkSession, batch if copies else batch.dropDuplicates(["part_id", "seq"])
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return once
    earlier = overlapping_batches(spark, root, low, high)
    note_range(spark, root, batch_id, low, high)
    if not earlier:
        return once
    known = spark.read.schema("part_id INT, seq BIGINT").parquet(*[f"{b}/{ids}" for b in earlier])
    return once.join(known.where(F.col("seq").between(low, high)), ["part_id", "seq"], "left_anti")


def exactly_once(root: str, prepare: Callable[[DataFrame], DataFrame],
                 outputs: Callable[[DataFrame], dict[str, tuple[DataFrame, str]]], ids: str = "rows", copies: bool = False):
    """A ``foreachBatch`` function: each record's outputs are committed once across batches and restarts.

    ``prepare`` maps the micro-batch to rows carrying ``part_id`` and
    ``seq``; rows whose id an earlier batch committed (in output ``ids``)
    are dropped; ``outputs`` turns the new rows into the named outputs. With
    ``copies``, it also drops those within the batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_committed(spark, root, f"{batch_id:012d}"):
            return
        new = unseen(prepare(batch), root, batch_id, ids, copies).persist()
        try:
            commit_outputs(spark, root, batch_id, outputs(new))
        finally:
            new.unpersist()

    return write


def for_each_record(stream: DataFrame, action: Callable, checkpoint: str, trigger: dict | None = None):
    """Run ``action(row)`` on every row of a stream, on the executors (at least once).

    For side effects such as printing or calling a service; an action that
    must not repeat after a failure should be idempotent or use the batch
    sinks above.
    """
    return (
        stream.writeStream.foreach(action).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )
