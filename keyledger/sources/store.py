"""A keyed table kept as a folder of committed change batches.

Plain Parquet folders cannot be updated in place, so a table is stored as a
base batch plus one batch per merge or micro-batch, each holding only the
keys it changed: ``key, value, seq`` with a null value for a deleted key.
Reading applies the changes in ``seq`` order (last write per key wins).

Each attempt at a batch writes a fresh ``attempt-<id>`` folder and then a
marker naming it, which appears whole as the batch's ``_COMMITTED`` by a
rename; the rename fails if another attempt got there first. Any other
failure to commit is raised, so a stream does not pass over the batch. Readers take only the attempt a
marker names, so a scan sees the state after some committed batch, never
half of one, and nothing is ever overwritten or deleted. Writing a batch
that is already committed does nothing, so a retried micro-batch or a
repeated merge leaves the table unchanged. Folders of failed attempts are
ignored and may be removed by the operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)


def file_system(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def batch_path(path: str, batch_id: str) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


MARKER = "_COMMITTED"


def is_committed(spark: SparkSession, path: str, batch_id: str) -> bool:
    fs, p = file_system(spark, f"{batch_path(path, batch_id)}/{MARKER}")
    return bool(fs.exists(p))


def _read_marker(spark: SparkSession, fs, marker) -> str:
    stream = fs.open(marker)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")).strip()
    finally:
        stream.close()


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the attempt that a batch's marker names, or None before its commit."""
    fs, marker = file_system(spark, f"{folder}/{MARKER}")
    return f"{folder}/{_read_marker(spark, fs, marker)}" if fs.exists(marker) else None


def committed_batches(spark: SparkSession, path: str) -> list[str]:
    """Paths of the committed attempts of a store's batches, in batch order."""
    fs, root = file_system(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if fs.exists(marker):
                attempt = _read_marker(spark, fs, marker)
                out.append((name, f"{status.getPath().toString()}/{attempt}"))
    return [p for _, p in sorted(out)]


def commit_attempt(spark: SparkSession, folder: str, write) -> bool:
    """Run ``write(attempt_path)`` into a fresh attempt folder under ``folder``, then commit it.

    Returns False, writing nothing, when ``folder`` already holds a commit.
    """
    fs, marker = file_system(spark, f"{folder}/{MARKER}")
    if fs.exists(marker):
        return False
    attempt = f"attempt-{uuid.uuid4().hex}"
    write(f"{folder}/{attempt}")
    jvm = spark._jvm
    draft = jvm.org.apache.hadoop.fs.Path(f"{folder}/_{attempt}.marker")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(marker.toUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(draft, marker, no_options)  # never replaces a marker
    except Exception:
        if fs.exists(marker):
            return False  # another attempt was first
        raise
    return True


def last_per_key(changelog: DataFrame) -> DataFrame:
    """Each key's highest-seq record ``(key, value, seq)``, tombstones included."""
    rec = F.max_by(F.struct("value", "seq"), "seq").alias("_r")
    return (
        changelog.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(rec)
        .select("key", F.col("_r.value").alias("value"), F.col("_r.seq").alias("seq"))
    )


def write_batch(spark: SparkSession, rows: DataFrame, path: str, batch_id: str) -> bool:
    """Write ``(key, value, seq)`` rows as batch ``batch_id`` unless it is already committed."""
    return commit_attempt(
        spark, batch_path(path, batch_id), lambda target: rows.select("key", "value", "seq").write.parquet(target)
    )


def write_table(spark: SparkSession, changelog: DataFrame, path: str, batch_id: str = "base") -> bool:
    """Store a changelog's current state (tombstones kept as deletions) as a batch."""
    return write_batch(spark, last_per_key(changelog), path, batch_id)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    batches = committed_batches(spark, path)
    if not batches:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*batches)


def read_table_state(spark: SparkSession, path: str) -> DataFrame:
    """Live rows ``(key, value)`` of the committed state of a store."""
    last = last_per_key(read_changes(spark, path))
    return last.where(F.col("value").isNotNull()).select("key", "value")


def merge_changes(spark: SparkSession, path: str, changelog: DataFrame, batch_id: str,
                  only_changed: bool = True) -> bool:
    """Merge a changelog slice into a store as batch ``batch_id``.

    Each key's last record in the slice replaces the key or deletes it. With
    ``only_changed`` the batch holds just the keys whose record is newer than
    the stored one, also where the value is the same: the newer ``seq`` keeps
    older records that arrive later from replacing it. Otherwise it holds
    every key the slice touched. A batch already committed is skipped.
    """
    if is_committed(spark, path, batch_id):
        return False
    new = last_per_key(changelog)
    if only_changed:
        cur = last_per_key(read_changes(spark, path)).select(
            F.col("key").alias("_k"), F.col("seq").alias("_old_seq")
        )
        j = new.join(cur, new["key"] == cur["_k"], "left")
        keep = F.col("_old_seq").isNull() | (F.col("seq") > F.col("_old_seq"))
        new = j.where(keep).select("key", "value", "seq")
    return write_batch(spark, new, path, batch_id)


def compact_into(spark: SparkSession, path: str, new_path: str) -> bool:
    """Write a store's committed state as the base batch of a new store at ``new_path``.

    Reads of a store reduce every committed batch, so their cost grows with
    its history; the compacted store holds one row per key. Nothing is
    removed: the caller points readers and writers at ``new_path`` once this
    returns and retires the old folder itself. Deleted keys keep their
    tombstones, so an older record that arrives later stays deleted.
    """
    last = last_per_key(read_changes(spark, path))
    return write_batch(spark, last, new_path, "base")
