"""Small logs built by the tests; names and positions are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from keyledger.sources.logs import RECORD_SCHEMA

EPOCH = dt.datetime(2026, 2, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows ``(seq, t, key, value)`` (t in seconds) as a log with part_id 0."""
    return spark.createDataFrame(
        [(k, v, at(t), 0, s) for (s, t, k, v) in rows], RECORD_SCHEMA
    )


# A name changelog with renames, a delete and a write after it, a null key,
# a clock going backwards, a final delete and an empty name.
NAMES = [
    (0, 0, "1", "Alice"),
    (1, 0, "2", "Bob"),
    (2, 0, "3", "Charlie"),
    (3, 0, "4", "unknown"),
    (4, 20, "4", "Webber"),
    (5, 30, "2", None),
    (6, 30, None, "Ghost"),
    (7, 50, "2", "Bobby"),
    (8, 45, "2", "Rob"),
    (9, 60, "3", None),
    (10, 60, "5", ""),
]

# Location events with the expected as-of name, is_matched and current name.
EVENTS = [
    (0, 10, "1", "0.00", "Alice", True, "Alice"),
    (1, 10, "4", "0.00", "unknown", True, "Webber"),
    (2, 20, "4", "25.00", "Webber", True, "Webber"),
    (3, 20, "9", "16.67", "unknown", False, "unknown"),
    (4, 25, "2", "50.00", "Bob", True, "Rob"),
    (5, 40, "2", "100.00", "unknown", False, "Rob"),
    (6, 40, None, "1.00", None, None, None),
    (7, 40, "1", None, None, None, None),
    (8, 47, "2", "150.00", "unknown", False, "Rob"),
    (9, 55, "2", "200.00", "Rob", True, "Rob"),
    (10, 55, "3", "516.67", "Charlie", True, "unknown"),
    (11, 70, "5", "-8.33", "", True, ""),
    (12, 15, "4", "50.00", "Webber", True, "Webber"),
]


def event_log(spark: SparkSession) -> DataFrame:
    return records(spark, [(s, t, k, v) for (s, t, k, v, *_rest) in EVENTS])


def name_log(spark: SparkSession) -> DataFrame:
    return records(spark, NAMES)
