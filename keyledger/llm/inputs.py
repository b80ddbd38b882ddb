"""What the corpus operators share: tables, tokenizer files and batches of texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` and read them from there: a cut in the lineage whose size the planner knows."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def small_batches(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 8 << 20,
                  max_rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one piece holds about ``max_bytes`` of the given string column.

    A batch is limited by rows, so very long texts could make it huge; the
    results made from one piece stay small. A single longer text is a piece.
    """
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if i > start and (size + (n or 0) > max_bytes or i - start >= max_rows):
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)
