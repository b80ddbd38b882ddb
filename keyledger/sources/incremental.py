"""Load log export files into a clean record table, run after run.

The table is Parquet partitioned by ``log`` and ``part_id`` and holds one row
per record ``(log, part_id, seq)``. A run reads its export files with the
record schema, drops copies, and appends only records the table lacks. The
check reads just the ``(log, part_id, seq)`` columns of the partitions the run
touches, from the run's lowest ``seq`` up, which Parquet statistics prune. A
finished run leaves a marker, so repeating it does nothing; a run that died
half-way is completed by its retry without loading anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.sources.logs import RECORD_COLUMNS, RECORD_SCHEMA

TABLE_COLUMNS = ["log", *RECORD_COLUMNS]


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _marker(table: str, run_id: str) -> str:
    return f"{table.rstrip('/')}/_runs/{run_id}"


def read_loaded(spark: SparkSession, table: str) -> DataFrame | None:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return None
    return spark.read.parquet(table).select(*TABLE_COLUMNS)


def load_run(spark: SparkSession, exports: dict[str, list[str]], table: str, run_id: str) -> bool:
    """Load the export files of one run (log name -> file paths); False if the run was done before."""
    fs, marker = _fs(spark, _marker(table, run_id))
    if fs.exists(marker):
        return False
    parts = [
        spark.read.schema(RECORD_SCHEMA).parquet(*paths).select(F.lit(log).alias("log"), *RECORD_COLUMNS)
        for log, paths in exports.items() if paths
    ]
    if not parts:
        return False
    new = parts[0]
    for p in parts[1:]:
        new = new.unionByName(p)
    new = new.dropDuplicates(["log", "part_id", "seq"])
    loaded = read_loaded(spark, table)
    if loaded is not None:
        low = new.agg(F.min("seq")).first()[0]
        seen = loaded.where(F.col("log").isin(list(exports)) & (F.col("seq") >= F.lit(low))).select("log", "part_id", "seq")
        new = new.join(seen, ["log", "part_id", "seq"], "left_anti")
    new.select(*TABLE_COLUMNS).write.mode("append").partitionBy("log", "part_id").parquet(table)
    fs.create(marker).close()
    return True
