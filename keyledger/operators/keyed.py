"""Ordered per-key scans that stay balanced when one key holds much of the data.

Running maxima, previous and next rows and as-of lookups are window functions
partitioned by key. A window puts all rows of one key into one task, so a key
holding a third of a 100 TB log would be sorted by a single task. These
helpers split every *hot* key (more rows than ``keyledger.rowsPerKeyTask``)
into ordered chunks along its ordering position, run the window per
``(key, chunk)``, and repair the chunk boundaries with a small per-chunk
summary (the carry) scanned over the chunks of each key. Keys below the
threshold keep a single chunk and pay nothing but a broadcast lookup.

The chunk of a row is a monotone function of its position, so rows in chunk
``c`` precede rows in chunk ``c + 1`` and equal positions share a chunk. Cuts
follow the quantiles of the key's positions, so that chunks hold similar
numbers of rows even where most records fall into one busy hour.
Scans chained over the same keys and position can share one plan (pass
``plan=``), so the second scan does not recount rows over the first one's
output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.session import max_broadcast_keys, rows_per_key_task, shared_dir

CHUNK = "_chunk"
_N, _CUTS = "_n_chunks", "_chunk_cuts"

# A hot key's positions are cut at this many quantiles (a power of two), evenly in between.
PIECES = 64
# Accuracy of the quantiles: about 0.4% of a key's rows.
SKETCH_K = 1_024

# Keys longer than this are joined with a shuffle instead of being broadcast.
MAX_KEY_BYTES = 512

# Default for the ``plan`` argument of the scans: compute the hot-key plan from the input.
AUTO = "auto"

# Upper bound on the partitions of an explicit repartition.
MAX_PARTITIONS = 100_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_small(table: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """A table about hot keys, computed once and the same for every later use; None if it is empty.

    With at most ``keyledger.maxBroadcastKeys`` rows and no key above
    ``MAX_KEY_BYTES`` it is broadcast from the driver, so its size is bounded.
    Any other table is checkpointed to the shared folder and joined with a
    shuffle. Long keys are never fetched.
    """
    spark = table.sparkSession
    cap = max_broadcast_keys(spark)
    size = sum((F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)) for k in keys), F.lit(0))
    short = size <= MAX_KEY_BYTES
    rows = table.select(short.alias("_short"), *[F.when(short, F.col(c)).alias(c) for c in table.columns]).limit(cap + 1).collect()
    if not rows:
        return None
    if len(rows) <= cap and all(r["_short"] for r in rows):
        return F.broadcast(spark.createDataFrame([tuple(r)[1:] for r in rows], schema=table.schema))
    shared_dir(spark)
    return table.checkpoint()


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None) -> DataFrame | None:
    """The keys with more than ``rows_per_task`` rows, or None if there are none."""
    limit = rows_per_task or rows_per_key_task(df.sparkSession)
    return fixed_small(df.groupBy(*keys).count().where(F.col("count") > F.lit(limit)).select(*keys), keys)


def position_sketch(position: str | Column) -> Column:
    """Aggregate: a quantile sketch of the positions, from which :func:`chunk_plan` takes its cuts."""
    return F.kll_sketch_agg_bigint(_col(position).cast("long"), SKETCH_K)


def chunk_plan(sketches: DataFrame, keys: Sequence[str], sketch: str, rows_per_task: int | None = None) -> DataFrame | None:
    """Chunk plan from one position sketch for each key: the number of chunks and the quantiles to cut at."""
    limit = rows_per_task or rows_per_key_task(sketches.sparkSession)
    ranks = F.array(*[F.lit(i / PIECES) for i in range(PIECES + 1)])
    plan = sketches.where(F.col(sketch).isNotNull()).select(
        *keys, F.kll_sketch_get_n_bigint(sketch).alias("_rows"), F.col(sketch).alias("_sketch")
    ).where("_rows > 0").select(
        *keys, F.ceil(F.col("_rows") / F.lit(float(limit))).cast("int").alias(_N),
        F.kll_sketch_get_quantile_bigint("_sketch", ranks).alias(_CUTS),
    )
    return fixed_small(plan, keys)


def hot_key_ranges(df: DataFrame, keys: Sequence[str], position: str | Column,
                   rows_per_task: int | None = None) -> DataFrame | None:
    """Chunk plan for keys with more than ``rows_per_task`` rows, or None if there are none.

    The rows are counted by key; only those of hot keys are read again, for
    the quantiles of their positions.
    """
    hot = hot_keys(df, keys, rows_per_task)
    if hot is None:
        return None
    pos = df.select(*keys, _col(position).cast("long").alias("_pos"))
    sketches = pos.join(hot, list(keys), "left_semi").groupBy(*keys).agg(position_sketch("_pos").alias("_s"))
    return chunk_plan(sketches, keys, "_s", rows_per_task)


def _share_before(pos: Column, cuts: Column) -> Column:
    """Estimated share, 0 to 1, of a key's rows that lie before ``pos``: even between two cuts."""
    steps = F.array(*[F.lit(PIECES >> i) for i in range(1, PIECES.bit_length())])
    piece = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step) <= pos, at + step).otherwise(at))
    # As doubles: the distance of two far positions can exceed a long.
    within = lambda at: (pos.cast("double") - F.get(cuts, at)) / (F.get(cuts, at + 1).cast("double") - F.get(cuts, at))
    share = F.transform(F.array(piece), lambda at: (at + F.least(F.lit(1.0), within(at))) / PIECES)[0]
    return F.when(pos >= F.get(cuts, F.lit(PIECES)), 1.0).when(pos <= F.get(cuts, F.lit(0)), 0.0).otherwise(share)


def with_chunks(df: DataFrame, keys: Sequence[str], position: str | Column,
                plan: DataFrame | None) -> DataFrame:
    """Add ``_chunk``: 0 for ordinary keys, a position-ordered chunk for hot keys.

    Also keeps ``_n_chunks`` (null for ordinary keys) so callers can tell hot rows apart.
    """
    if plan is None:
        return df.withColumn(CHUNK, F.lit(0)).withColumn(_N, F.lit(None).cast("int"))
    pos = _col(position).cast("long")
    joined = df.join(plan, list(keys), "left")
    raw = F.floor(_share_before(pos, F.col(_CUTS)) * F.col(_N)).cast("int")
    chunk = F.when(F.col(_N).isNull() | pos.isNull(), F.lit(0)).otherwise(F.least(F.col(_N) - 1, raw))
    return joined.select(*[F.col(c) for c in df.columns], F.col(_N), chunk.alias(CHUNK))


def partitions_for(df: DataFrame) -> int:
    """Shuffle partitions for an explicit repartition of ``df``.

    At least ``spark.sql.shuffle.partitions``, and enough that each holds
    about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of the input as
    the optimizer estimates it (file sizes for a scan). AQE coalesces the
    partitions that come out small; it cannot split the ones that come out
    large, so the count errs on the side of more.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    target = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    target_bytes = int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(target))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= 1 << 62:
        # No estimate (Spark reports a huge default): keep the session's setting.
        return base
    return int(min(max(base, -(-size // max(target_bytes, 1))), MAX_PARTITIONS))


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into :func:`partitions_for` partitions."""
    return df.repartition(partitions_for(df), *keys)


def chunked(df: DataFrame, keys: Sequence[str], position: str | Column, plan: DataFrame | None,
            distinct_first: bool = False) -> DataFrame:
    """``df`` with its chunks (see :func:`with_chunks`); with ``distinct_first`` equal rows are dropped.

    Equal rows share their position and so their chunk. They meet on the
    partitioning by key and chunk that the scan needs anyway, and no key or
    chunk, so no group of copies, exceeds the task budget by much.
    """
    d = with_chunks(df, keys, position, plan)
    if not distinct_first:
        return d
    by = keys if plan is None else [*keys, CHUNK]
    return d.repartition(partitions_for(df), *by).distinct()


def all_chunks(plan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every ``(key, chunk)`` of the hot keys, from the plan alone."""
    return plan.select(*keys, F.explode(F.sequence(F.lit(0), F.col(_N) - 1)).alias(CHUNK))


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], position: str | Column,
                value: str, out: str, rows_per_task: int | None = None, distinct_first: bool = False,
                plan: DataFrame | None | str = AUTO) -> DataFrame:
    """``out`` = the largest ``value`` among rows of the same key up to and including this one.

    Rows are taken in ``order``; ``position`` must lead that order (a numeric
    column such as the log position) and is used to cut hot keys.
    """
    if isinstance(plan, str):
        plan = hot_key_ranges(df, keys, position, rows_per_task)
    d = chunked(df, keys, position, plan, distinct_first)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if plan is None:
        return d.withColumn(out, F.max(value).over(w)).drop(CHUNK, _N)
    chunk_max = (
        d.where(F.col(_N).isNotNull()).groupBy(*keys, CHUNK).agg(F.max(value).alias("_chunk_max"))
    )
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*keys, CHUNK, F.max("_chunk_max").over(before).alias("_carry"))
    d = d.join(carry, [*keys, CHUNK], "left")
    return d.withColumn(out, F.greatest(F.max(value).over(w), F.col("_carry"))).select(*df.columns, out)


def neighbour_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], position: str | Column,
                  columns: Sequence[str], out: str, direction: int = -1,
                  rows_per_task: int | None = None, distinct_first: bool = False,
                  plan: DataFrame | None | str = AUTO) -> DataFrame:
    """``out`` = struct of ``columns`` from the previous (-1) or next (+1) row of the same key.

    Null for the first (or last) row of a key. ``order`` names the ordering
    columns, led by ``position``; they must order a key's rows strictly.
    """
    if isinstance(plan, str):
        plan = hot_key_ranges(df, keys, position, rows_per_task)
    d = chunked(df, keys, position, plan, distinct_first)
    row = F.struct(*[F.col(c) for c in columns])
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = F.lag(row, 1).over(w) if direction < 0 else F.lead(row, 1).over(w)
    if plan is None:
        return d.withColumn(out, local).drop(CHUNK, _N)
    sort_key = F.struct(*[F.col(c) for c in order])
    edge = F.max_by(row, sort_key) if direction < 0 else F.min_by(row, sort_key)
    edges = d.where(F.col(_N).isNotNull()).groupBy(*keys, CHUNK).agg(edge.alias("_edge"))
    over_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    step = F.lag("_edge", 1) if direction < 0 else F.lead("_edge", 1)
    carry = edges.select(*keys, CHUNK, step.over(over_chunks).alias("_carry"))
    d = d.join(carry, [*keys, CHUNK], "left")
    return d.withColumn(out, F.coalesce(local, F.col("_carry"))).select(*df.columns, out)


def rank_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], position: str | Column, out: str,
                rows_per_task: int | None = None, distinct_first: bool = False,
                plan: DataFrame | None | str = AUTO) -> DataFrame:
    """``out`` = 1-based rank of the row among its key's rows in ``order`` (led by ``position``)."""
    if isinstance(plan, str):
        plan = hot_key_ranges(df, keys, position, rows_per_task)
    d = chunked(df, keys, position, plan, distinct_first)
    local = F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(*order))
    if plan is None:
        return d.withColumn(out, local.cast("long")).drop(CHUNK, _N)
    counts = d.where(F.col(_N).isNotNull()).groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(*keys, CHUNK, F.sum("_c").over(before).alias("_carry"))
    d = d.join(carry, [*keys, CHUNK], "left")
    return d.withColumn(out, (local + F.coalesce(F.col("_carry"), F.lit(0))).cast("long")).select(*df.columns, out)
