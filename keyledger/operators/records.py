"""Record-level operators: drop unusable records, default misses, re-key, render."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.columns import location_line
from keyledger.operators.keyed import AUTO
from keyledger.sources.logs import (
    INFO_LOG, LOCATION_LOG, RECORD_COLUMNS, dedup_records, keyed_changelog, usable_events,
)

DEFAULT_NAME = "unknown"


def prepare_logs(events: DataFrame, changelog: DataFrame, rows_per_task: int | None = None, plan=AUTO):
    """Deduplicate both logs, drop unusable records and add ``eff_ts`` to each (see ``joins.logs_with_eff_ts``)."""
    from keyledger.operators.joins import logs_with_eff_ts

    return logs_with_eff_ts(usable_events(events), keyed_changelog(changelog), rows_per_task, plan)


def drop_null_records(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Records the join and the table can use, from both logs, tagged by ``log``.

    Events need key and value; changelog records need a key (tombstones stay).
    """
    ev = usable_events(dedup_records(events)).select(F.lit(LOCATION_LOG).alias("log"), *RECORD_COLUMNS)
    ch = keyed_changelog(dedup_records(changelog)).select(F.lit(INFO_LOG).alias("log"), *RECORD_COLUMNS)
    return ev.unionByName(ch)


def default_unmatched(joined: DataFrame, name: str = "name", default: str = DEFAULT_NAME) -> DataFrame:
    """Replace a missing ``name`` with ``default`` and flag real matches in ``is_matched``.

    A real name equal to the default, or empty, still counts as matched.
    """
    return joined.withColumn("is_matched", F.col(name).isNotNull()).withColumn(
        name, F.coalesce(F.col(name), F.lit(default))
    )


def rekey(df: DataFrame, key: str | Column, value: str | Column, keep: tuple[str, ...] = ("part_id", "seq")) -> DataFrame:
    """The ``key`` column becomes the record key and ``value`` the value; one row in, one out."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(*keep, k.alias("key"), v.alias("value"))


def render_lines(df: DataFrame, key: str = "key", value: str = "value",
                 keep: tuple[str, ...] = ("part_id", "seq")) -> DataFrame:
    """The monitor's report line for each record; nulls print as ``null``."""
    return df.select(*keep, location_line(key, value).alias("line"))
