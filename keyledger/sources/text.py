"""Hand-typed ``key:value`` lines as changelog records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.operators import keyed

SEPARATOR = ":"


def split_keyed_lines(lines: DataFrame, line: str = "line", sep: str = SEPARATOR) -> DataFrame:
    """Add ``accepted``, ``key`` and ``value``: the text before and after the first separator.

    Both parts are kept exactly (no trimming or normalisation); ``6:`` gives
    the empty value and ``:x`` the empty key. A line without the separator is
    not accepted and gets null key and value.
    """
    text: Column = F.col(line)
    at = F.instr(text, sep)
    accepted = F.coalesce(at > 0, F.lit(False))
    key = F.when(accepted, text.substr(F.lit(1), at - 1))
    value = F.when(accepted, text.substr(at + len(sep), F.length(text) + 1))
    return lines.withColumn("accepted", accepted).withColumn("key", key).withColumn("value", value)


def number_by_key(split: DataFrame, order: str = "line_id", base: int = 0, rows_per_task: int | None = None) -> DataFrame:
    """``seq`` = ``base`` + rank of each accepted line among accepted lines of its key; null for rejects."""
    acc = split.where("accepted")
    ranked = keyed.rank_in_key(acc, ["key"], [order], order, "_rank", rows_per_task)
    ranked = ranked.withColumn("seq", (F.lit(base) + F.col("_rank")).cast("long")).drop("_rank")
    rej = split.where(~F.col("accepted")).withColumn("seq", F.lit(None).cast("long"))
    return ranked.unionByName(rej)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, place, line`` for every line of the text files under ``folder``.

    ``file_name`` is the path within the folder, ``line_no`` counts the lines of
    a file from 1, and ``place`` those of all files in order of their names. A
    line ends at LF, CR LF or CR; a byte-order mark at the start of a file is
    no text.

    Files may be read in any number of pieces. Spark numbers rows in the order
    in which a task reads them, so a row's distance from the first row of its
    piece is its place there, and only the sizes of the pieces are summed up.
    """
    within = F.substring_index("_metadata.file_path", f"/{folder.rstrip('/').rpartition('/')[2]}/", -1)
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("value").alias("line"), F.url_decode(F.replace(within, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("row"))
    pieces = lines.groupBy("file_name", "piece").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file_name", "piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.withColumn("before", before).withColumn("file_before", F.min("before").over(Window.partitionBy("file_name")))
    place = F.col("row") - F.col("first") + F.col("before") + 1
    return lines.join(pieces, ["file_name", "piece"]).select(
        "file_name", (place - F.col("file_before")).alias("line_no"), place.alias("place"), "line")
