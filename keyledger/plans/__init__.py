"""Named jobs: each reads a folder of Parquet tables and returns its result DataFrame.

Every job is a function ``(spark, tables_dir) -> DataFrame``. Jobs that write
(logs, text folders, stores) put their output in a new run folder under the
session's shared ``spark.checkpoint.dir`` and return what they read back.
Each job module also holds DuckDB SQL stating the result over the same
tables, used by the test suite as an independent check.
"""
