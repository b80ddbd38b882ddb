"""Exact top-k search by inner product, with candidates ruled out by their distances to pivots.

Every vector's distances to a few pivots are computed once. For a query q and
a candidate x, the largest ``|d(q, p) - d(x, p)|`` over the pivots is a lower
bound of ``d(q, x)``, hence ``(|q|^2 + |x|^2 - bound^2) / 2`` is an upper bound
of their inner product. Candidates are scored in the order of that bound until
it falls below the k-th best score, so the result is exact.

Vectors travel in blocks. Each block of queries meets each block of
candidates once, and only the k best of every meeting go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.inputs import read_table

N_PIVOTS = 16
BLOCK_BYTES = 8 << 20
QUERIES_PER_BLOCK = 1_024
SCORE_AT_ONCE = 256
LONG = np.iinfo(np.int64)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact; results beyond a long are held at its limits."""
    if not len(vectors):
        return np.zeros(0, np.int64)
    if np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1] < 2**53:
        return (vectors @ queries).astype(np.int64)
    q = [int(v) for v in queries]
    sums = [sum(a * int(b) for a, b in zip(q, row, strict=True)) for row in vectors]
    return np.array([min(max(s, int(LONG.min)), int(LONG.max)) for s in sums], np.int64)


def pivot_distances(vectors: np.ndarray, pivots: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in pivots], 1)


def best_of_block(q_id: int, q: np.ndarray, q_dist: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  dist: np.ndarray, norms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates of a block, ties to the smaller id."""
    apart = np.abs(dist - q_dist).max(1)
    size = norms + q @ q
    bound = (size - apart**2) / 2 + 1e-9 * size + 1e-6  # room for rounding
    order = np.argsort(-bound)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in range(0, len(order), SCORE_AT_ONCE):
        if len(best) == k and bound[order[i]] < best[-1]:
            break
        at = order[i : i + SCORE_AT_ONCE]
        at = at[ids[at] != q_id]
        all_ids, scores = np.append(best_ids, ids[at]), np.append(best, inner_products(q, vectors[at]))
        top = np.lexsort((all_ids, -scores))[:k]
        best_ids, best = all_ids[top], scores[top]
    return best_ids, best


def _blocks(rows: DataFrame, pivots: dict[int, list[np.ndarray]], scale: int,
            rows_per_block: int | None) -> DataFrame:
    """Pack ``id, vector`` rows into blocks of one length of vector, with their pivot distances."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(n: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(n), strict=True)
            v = np.array(vectors)
            data = [n, np.array(ids, np.int64).tobytes(), v.tobytes(), pivot_distances(v, pivots[n]).tobytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(data, (pa.int32(), *[pa.binary()] * 3), strict=True)],
                names=["n", "ids", "vectors", "dist"])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                n = len(v)
                held.setdefault(n, []).append((i, np.floor(scale * np.array(v))))
                if len(held[n]) >= (rows_per_block or max(1, BLOCK_BYTES // (8 * n))):
                    yield block(n)
        for n in list(held):
            yield block(n)

    return rows.mapInArrow(packed, "n int, ids binary, vectors binary, dist binary")


def search(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 256, n_pivots: int = N_PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query row, its k best other rows by inner product.

    A vector x counts as ``floor(scale * x)``. Rows whose id or vector is
    null, whose vector is empty or holds a null or non-finite component take
    no part. A query meets vectors of its own length; rows with its id are
    never its results, and repeated ids count once, with their smallest
    vector. Ties go to the smaller id. The pivots are the
    ``n_pivots`` vectors of each length with the smallest hashes.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asked"))
    by_hash = Window.partitionBy(F.size("v")).orderBy(F.xxhash64("v"), "id")
    pivots: dict[int, list] = {}
    for r in rows.select("id", "v").withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= n_pivots).collect():
        pivots.setdefault(len(r["v"]), []).append(np.floor(scale * np.array(r["v"])))

    rows = rows.groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked"))
    queries = _blocks(rows.where("asked").select("id", "v"), pivots, scale, QUERIES_PER_BLOCK)
    queries = queries.select("n", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                             *[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "dist")])
    blocks = _blocks(rows.select("id", "v"), pivots, scale, None)
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    meetings = blocks.join(queries, ["n", "part"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                n = r["n"]
                ids, q_ids = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["q_ids"], np.int64)
                v, q = (np.frombuffer(r[c]).reshape(-1, n) for c in ("vectors", "q_vectors"))
                d, q_d = (np.frombuffer(r[c]).reshape(len(x), -1) for c, x in (("dist", ids), ("q_dist", q_ids)))
                norms = (v * v).sum(1)
                found = [best_of_block(i, x, y, ids, v, d, norms, k) for i, x, y in zip(q_ids.tolist(), q, q_d, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(q_ids, [len(f[0]) for f in found])),
                     pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    names=["query_id", "vec_id", "score"])

    found = meetings.mapInArrow(scored, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
