"""keyledger: keyed record logs, changelog tables and stream enrichment on Spark.

A *log* is an append-only set of keyed records with the five columns
``key, value, ts, part_id, seq``.  A *changelog* is a log read as a table: the
record with the highest ``seq`` decides a key, and a null value (a tombstone)
deletes it.  The library reduces changelogs to tables, replays them as of a
moment, and enriches event logs with the value their key had at each event,
as batch DataFrame jobs and as Structured Streaming queries.
"""

__version__ = "0.1.0"
