"""Ranked lexical search without an index of the documents.

The terms of all items form one Aho-Corasick automaton. Each term is guarded
by a blank on both sides, and a text is scanned with every separator turned
into a blank, so the automaton finds whole terms only and all of them in one
pass. The pass leaves the counts of matched terms per document. From these come
the terms' weights, and then the scores: a match leads to the items that hold
its term, and each task keeps the best documents of every item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.inputs import read_table, small_batches, stored
from keyledger.session import new_run_dir

# Every ASCII character but letters and digits parts terms; A-Z count as a-z.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"

BLOCK_BYTES = 16 << 20  # terms of one automaton, about; more items are searched for block by block
SCORES = 1 << 22  # document-item scores held at once
LAST_ID = np.iinfo(np.int64).max  # stands for a missing document id, which comes last among equals


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item, term``: the distinct terms of each item; rows with the same id are one item."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return items.select(F.col(id_col).alias("item"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), 1)).alias("term")).distinct()


@lru_cache(maxsize=1)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(f" {term} ", i)
    automaton.make_automaton()
    return automaton


def match_terms(texts: list[str], terms: tuple[str, ...]) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text with repeats, and ``(text, term, count)`` of those in ``terms``, sorted."""
    automaton = _automaton(terms)
    sizes, owners, found = [], [], []
    for text in texts:
        plain = text.encode().translate(PLAIN)
        sizes.append(len(plain.split()))
        hits = [term for _, term in automaton.iter(f" {plain.decode()} ")]
        owners.append(len(hits))
        found += hits
    pairs = np.repeat(np.arange(len(texts)), owners) * len(terms) + np.array(found, np.int64)
    pairs, counts = np.unique(pairs, return_counts=True)
    return sizes, pairs // len(terms), pairs % len(terms), counts


def _matches(docs: DataFrame, terms: tuple[str, ...], id_col: str, text_col: str) -> DataFrame:
    """``doc, n, terms, counts`` for every document with a term of its own."""
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sizes, doc, term, count = match_terms([t or "" for t in batch.column(1).to_pylist()], terms)
            ends = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(count, pa.int32()))], names=["doc", "n", "terms", "counts"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST_ID))).alias("doc"), text_col)
    return rows.mapInArrow(matched, "doc long, n long, terms array<int>, counts array<int>").where("n > 0")


class Best:
    """The ``k`` highest-scoring documents of each item so far; of equal scores, the smaller ids."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, np.int64)  # a score must be above 0, and later reach the k-th best
        self.rows = [np.zeros((3, 0), np.int64)]
        self.size, self.prune_at = 0, 4 * k * n_items + 100_000

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Scores of some documents (rows) for all items (columns)."""
        doc, item = np.nonzero(scores >= self.least)
        self.rows.append(np.stack([item, scores[doc, item], docs[doc]]))
        self.size += len(doc)
        if self.size > self.prune_at:
            self.result()

    def result(self) -> np.ndarray:
        """``item, score, document`` as three rows."""
        rows = np.concatenate(self.rows, 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = last[1]
        rows = rows[:, place < self.k]
        self.rows, self.size = [rows], rows.shape[1]
        return rows


def _scored(matches: DataFrame, weights: np.ndarray, holders: list[np.ndarray], n_items: int, n_docs: int, n_terms: int,
            k: int) -> DataFrame:
    """``place, score, doc`` of the best documents of every item in each task."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(n_items, k)
        sizes = np.array([len(h) for h in holders])
        starts, items = np.cumsum(sizes) - sizes, np.concatenate(holders)
        rows = max(1, SCORES // n_items)
        for whole in batches:
            for batch in (whole.slice(i, rows) for i in range(0, whole.num_rows, rows)):
                docs, n, terms, counts = batch.columns
                per_doc = np.diff(terms.offsets.to_numpy())
                doc = np.repeat(np.arange(len(docs)), per_doc)
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                m = 50 + 50 * n.to_numpy() * n_docs // n_terms
                part = weights[term] * (1_000_000_000 * tf // (1_000 * tf + 20 * m[doc]))
                # Each match counts for all items that hold its term; the sums are whole numbers far below 2**53.
                many = sizes[term]
                nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                cell = np.repeat(doc * n_items, many) + items[np.repeat(starts[term], many) + nth]
                sums = np.bincount(cell, np.repeat(part, many), len(docs) * n_items)
                best.add(docs.to_numpy(), sums.astype(np.int64).reshape(len(docs), n_items))
        item, score, doc = best.result()
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), pa.array(doc)], names=["place", "score", "doc"])

    return matches.select("doc", "n", "terms", "counts").mapInArrow(scored, "place long, score long, doc long")


def _search_block(docs: DataFrame, wanted: DataFrame, k: int, id_col: str, text_col: str, path: str) -> DataFrame | None:
    """``item, rank, doc, score`` for one block of items; None if nothing can match."""
    held = wanted.groupBy("term").agg(F.collect_list(F.struct("item")).alias("items")).collect()  # a block, so its size is bounded
    if not held:
        return None
    items = list({i: None for row in held for (i,) in row["items"]})
    place = {item: i for i, item in enumerate(items)}
    holders = [np.array([place[i] for (i,) in row["items"]], np.int64) for row in held]
    matches = stored(_matches(docs, tuple(row["term"] for row in held), id_col, text_col), path)
    n_docs, n_terms = matches.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_docs:
        return None
    df = np.zeros(len(held))
    for term, count in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = count
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    best = _scored(matches, weights, holders, len(items), n_docs, n_terms, k)
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(items)), f"place long, item {wanted.schema['item'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "place").select(
        "item", "rank", F.nullif("doc", F.lit(int(LAST_ID))).alias("doc"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters. Only scores
    above 0 count; of equal ones the smaller document id comes first, and a
    missing id last. Null and empty texts have no terms. Every row of ``docs``
    is a document, also a repeated one; rows of ``items`` with one id are one
    item. Other columns are ignored. Without documents or items there are no rows.
    """
    run = new_run_dir(docs.sparkSession, "lexical-search")
    wanted = stored(item_terms(items, item_col, item_text_col), f"{run}/items")
    size = wanted.agg(F.sum(F.octet_length("term") + 8)).first()[0] or 0
    n_blocks = -(-size // block_bytes)
    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks))
    found = [_search_block(docs, wanted.where(block == b), k, id_col, text_col, f"{run}/matches-{b}") for b in range(n_blocks)]
    none = wanted.where(F.lit(False)).select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("score"))
    both = reduce(DataFrame.union, [f for f in found if f is not None], none)
    return both.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each item of the benchmark."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
