"""Near-duplicate documents: groups linked by the overlap of their word shingles.

1. Every text is reduced to its set of hashed shingles, and the set to a
   one-permutation MinHash signature: the range of hashes is cut into bins and
   each bin keeps its smallest hash. Empty bins borrow from filled ones along
   fixed random paths (optimal densification).
2. Texts with equal sets are one node from here on, however many copies exist.
3. Bands of the signature name buckets. A bucket of any size yields one
   star of candidate edges, from its centre to every other member, never all
   pairs. The centre is the member that shares most buckets with others: in a
   group of edited copies that is the text they were made from.
4. Edges are confirmed on the full sets, and the links joined to components.
5. Members that remain apart from the rest of a bucket are compared with it
   once more, so that a link missed by the star is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.inputs import read_table, small_batches, stored
from keyledger.llm.shingles import PLACES, mix, shingle_sets
from keyledger.operators.graph import components
from keyledger.session import new_run_dir

BANDS, ROWS = 40, 6  # a pair with similarity 0.8 shares no bucket with probability 5e-6, with 0.85 6e-9
BINS = BANDS * ROWS
PATH = 4_096
BLOCK_MEMBERS = 128


@lru_cache(maxsize=1)
def _paths() -> np.ndarray:
    """For every bin, the random sequence of bins it may borrow from."""
    return np.random.default_rng(7).integers(0, BINS, (PATH, BINS))


EDGES = np.array([(i << 64) // BINS for i in range(BINS)], dtype=np.uint64)
BAND_SALT = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Bucket names of a non-empty sorted set of hashes, one for each band."""
    first = np.searchsorted(hashes, EDGES)
    filled = first < np.append(first[1:], len(hashes))
    signature = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    start, step = 0, 8
    while len(empty) and start < PATH:
        donors = _paths()[start : start + step, empty]
        usable = filled[donors]
        found = usable.any(0)
        signature[empty[found]] = signature[donors[usable.argmax(0)[found], np.flatnonzero(found)]]
        empty, start, step = empty[~found], start + step, step * 4
    signature[empty] = hashes[0]
    rows = mix(signature).reshape(BANDS, ROWS) * PLACES[:ROWS]
    return mix(rows.sum(1) + BAND_SALT)


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 2 << 20):
            sets = shingle_sets([t or "" for t in batch.column(1).to_pylist()], size)
            bands = [band_keys(s).astype(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "bands"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    return rows.mapInArrow(signed, "id long, n_shingles long, set_key binary, bands array<long>")


def _sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 2 << 20):
            sets = shingle_sets([t or "" for t in batch.column(1).to_pylist()], size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "hashes"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(hashed, "id long, hashes binary")


def _with_sets(rows: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for c in columns:
        # Stored sets look small to the planner but are large in memory: never broadcast them.
        rows = rows.join(sets.select(F.col("id").alias(c), F.col("hashes").alias(f"{c}_hashes")).hint("merge"), c)
    return rows


def _star_overlaps(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``centre, id, linked`` for every candidate edge, decided on the full sets."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(p) > len(q):
                    p, q = q, p
                both = int((q[np.minimum(np.searchsorted(q, p), len(q) - 1)] == p).sum())
                linked.append(100 * both >= percent * (len(p) + len(q) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["centre", "id", "linked"])

    return (_with_sets(stars, sets, "centre", "id").select("centre", "id", "centre_hashes", "id_hashes")
            .mapInArrow(compared, "centre long, id long, linked boolean"))


def _missed_links(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``centre, id`` links of members apart from a star's centre with the other members of the star.

    Such outsiders and the members meet in blocks of bounded size. Each
    outsider needs one link to the linked members, who are together already,
    and one to each other outsider it overlaps.
    """
    counts = stars.groupBy("centre").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("linked"), 1)).alias("n_out")
    ).where("n > 1 and n_out > 0")
    blocks = lambda c: F.ceil(F.col(c) / BLOCK_MEMBERS).cast("int")
    at = lambda c: F.pmod(F.xxhash64("id"), blocks(c)).cast("int")
    each = lambda c: F.explode(F.sequence(F.lit(0), blocks(c) - 1))
    groups = _with_sets(stars.join(counts, "centre"), sets, "id")
    columns = ["id", "linked", "id_hashes"]
    outsiders = groups.where(~F.col("linked")).select(
        "centre", at("n_out").alias("i"), each("n").alias("j"), *columns, F.lit(True).alias("asks"))
    members = groups.select("centre", each("n_out").alias("i"), at("n").alias("j"), *columns, F.lit(False).alias("asks"))

    def linked(table: pa.Table) -> pa.Table:
        asks = np.array(table["asks"].to_pylist())
        ids = np.array(table["id"].to_pylist(), np.int64)
        together = np.array(table["linked"].to_pylist())
        hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["id_hashes"]]
        members = np.flatnonzero(~asks)
        found: list[tuple[int, int]] = []
        if len(members) and asks.any():
            sizes = np.array([len(hashes[m]) for m in members])
            known, all_hashes = np.unique(np.concatenate([hashes[m] for m in members]), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for u in np.flatnonzero(asks):
                own = hashes[u]
                mark = np.zeros(len(known), np.int32)
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                mark[place[known[place] == own]] = 1
                both = np.add.reduceat(mark[all_hashes], starts)
                close = 100 * both >= percent * (sizes + len(own) - both)
                near = members[close & (ids[members] != ids[u])]
                apart = near[~together[near]]
                found += [(int(ids[u]), int(ids[v])) for v in [*apart[ids[apart] < ids[u]], *near[together[near]][:1]]]
        return pa.table({"centre": pa.array([f[1] for f in found], pa.int64()), "id": pa.array([f[0] for f in found], pa.int64())})

    return outsiders.union(members).groupBy("centre", "i", "j").applyInArrow(linked, "centre long, id long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id, kept``: one row per row of ``docs``.

    Two texts are linked if their sets of ``size``-word shingles share at least
    ``percent`` per cent of their union. ``component_id`` is the smallest id
    reachable over links; the row with that id is kept. Texts that are null or
    without words are linked with nothing, nor are rows without an id, which
    are kept. Ids are whole numbers; rows with the same id count as linked.
    Other columns are ignored.
    """
    run = new_run_dir(docs.sparkSession, "near-duplicates")

    signed = stored(_signatures(docs, id_col, text_col, size), f"{run}/signatures")
    has_set = F.col("id").isNotNull() & F.col("set_key").isNotNull()
    nodes = signed.where(has_set).groupBy("set_key").agg(F.min(F.struct("id", "bands")).alias("first"))
    nodes = stored(nodes.select("set_key", "first.*"), f"{run}/nodes")

    banded = nodes.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(shared, "bucket"), f"{run}/members")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    centres = members.join(company, "id").groupBy("bucket").agg(
        F.min(F.struct((-F.col("company")).alias("c"), "id"))["id"].alias("centre"))
    stars = stored(members.join(centres, "bucket").where("id <> centre").select("centre", "id").distinct(), f"{run}/stars")

    involved = stars.select("id").union(stars.select("centre")).distinct()
    needed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(involved.hint("merge"), "id")
    sets = stored(_sets(needed, "id", "text", size), f"{run}/sets")
    stars = stored(_star_overlaps(stars, sets, percent), f"{run}/overlaps")
    links = stars.where("linked").select("centre", "id").union(_missed_links(stars, sets, percent))
    links = stored(links, f"{run}/links")
    links = links.union(links.select("centre", F.col("centre").alias("id")))
    groups = components(links, "id", "centre").select("id", F.col("group_id").alias("component_id"))

    labels = nodes.select("set_key", "id").join(groups, "id", "left").select(
        "set_key", F.coalesce("component_id", "id").alias("component_id"))
    linked = signed.where(has_set).join(labels, "set_key").select("id", "n_shingles", "component_id")
    alone = signed.where(~has_set).select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, by 3-word shingles and a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=85)
