"""Files of token ids: the texts of a table, encoded and compressed in the order of their ids.

A file is a Parquet part of *segments*. A segment holds consecutive documents:
their ids, how many tokens each has, and the tokens as the independent,
checksummed blocks of :mod:`keyledger.llm.id_coder`. The parts divide the
range of document ids, and Spark commits each part as a whole, so a lost
executor only repeats its own parts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.id_coder import decode_blocks, encode_blocks
from keyledger.llm.inputs import read_table, small_batches, tokenizer_path
from keyledger.llm.token_counts import load_tokenizer
from keyledger.operators.keyed import partitions_for
from keyledger.session import new_run_dir

SEGMENT_BYTES = 8 << 20  # of text
MAX_REMEMBERED_WORDS = 300_000  # about 200 bytes each, in every Python process
LONGEST_REMEMBERED = 64
WORDS_AT_ONCE = 64  # encoded as one text
MARKS = r"""!"#$%&()*+,-./:;=?@[\]^_`{}~"""
# Small letters that neither normalisation nor lower-casing changes, alone or next to each other.
LETTERS = re.compile("[a-zà-öø-ÿа-яё]+")


class WordEncoder:
    """Encodes texts word by word with a tokenizer that splits at white space and drops it.

    No token of such a tokenizer spans white space, so the ids of a text are
    those of its words in turn. Each distinct word is looked up once for many
    texts, and words are remembered. If the tokenizer ignores case, or splits
    words from the punctuation after them, then so does the memory. New words
    of letters alone are encoded many at a time, if the vocabulary marks the
    tokens that end a word.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = load_tokenizer(tokenizer_file)
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.any_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = "".join(m for m in MARKS if splitter is not None and len(splitter.pre_tokenize_str(f"a{m}")) == 2
                             and not any(m in t for t in self.added))
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and the ids of all texts; a null text has none."""
        split = pc.split_pattern(pc.replace_substring(self._lowered(pc.fill_null(texts, "")), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        pieces = self._ids(words.dictionary)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        which = words.indices.to_numpy()
        n = size[which]
        upto = np.concatenate([[0], np.cumsum(n)])
        first = (np.cumsum(size) - size)[which]
        ids = np.frombuffer(b"".join(pieces), "<u4")[np.repeat(first - upto[:-1], n) + np.arange(upto[-1])]
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        return np.diff(upto[ends], prepend=0), ids

    def _lowered(self, texts: pa.Array) -> pa.Array:
        """``texts`` with A-Z in lower case, unless case matters."""
        if not self.any_case:
            return texts
        low = pc.ascii_lower(texts)
        for token in self.added:  # these are found before a text is put in lower case
            found = pc.match_substring(low, token)
            if found.true_count:
                low = pc.if_else(found, texts, low)
        return low

    def _ids(self, words: pa.Array) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        stems = pc.utf8_rtrim(words, self.marks) if self.marks else words
        stems = pc.if_else(pc.match_substring_regex(stems, f"{LETTERS.pattern}$"), stems, words)
        stems, words = (a.to_numpy(zero_copy_only=False).tolist() for a in (stems, words))  # far faster than to_pylist
        tails = [w[len(s):] for w, s in zip(words, stems, strict=True)]
        distinct = set(stems).union(tails)
        new = distinct - self.words.keys()
        if len(self.words) >= MAX_REMEMBERED_WORDS and 2 * len(new) > len(distinct):  # other texts than before
            self.words, new = {}, distinct
        room = MAX_REMEMBERED_WORDS - len(self.words)
        self.words.update(self._encode_joined([w for w in new if LETTERS.fullmatch(w)] if self.ends.any() else []))
        rest = list(new - self.words.keys())
        for w, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.words[w] = np.array(e.ids, "<u4").tobytes()
        pieces = list(map(add, map(self.words.__getitem__, stems), map(self.words.__getitem__, tails)))
        for i, w in enumerate(new):
            if i >= room or len(w) > LONGEST_REMEMBERED:
                del self.words[w]
        return pieces

    def _encode_joined(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters; those that do not end where the vocabulary says are left out."""
        known: dict[str, bytes] = {}
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, e in zip(groups, encoded, strict=True):
            ids = np.array(e.ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                known.update((w, data[a:b]) for w, a, b in zip(group, [0, *ends], ends))
        return known


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> WordEncoder:
    """Kept by the Python process, so that later parts find the words of earlier ones."""
    return WordEncoder(tokenizer_file)


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``id_col``.

    A null text counts as empty. Repeated rows are repeated; other columns
    are not written. Document ids are whole numbers; rows without one come first.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        before = 0  # tokens of this part before the segment
        for batch in small_batches(batches, 1, SEGMENT_BYTES, SEGMENT_BYTES):
            lengths, tokens = encoder.encode(batch.column(1))
            tokens = np.insert(tokens, np.cumsum(lengths), end_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([before], pa.int64()), pa.array([len(tokens)], pa.int64()), pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([lengths + 1], pa.list_(pa.int64())), pa.array([encode_blocks(tokens)], pa.binary())],
                names=["before", "size", "ids", "lengths", "blocks"])
            before += len(tokens)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    rows = rows.repartitionByRange(partitions_for(rows), "id").sortWithinPartitions("id")
    written = rows.mapInArrow(segments, "before long, size long, ids array<long>, lengths array<long>, blocks binary")
    written.withColumn("part", F.spark_partition_id()).write.parquet(path)


def read_ids(spark: SparkSession, path: str, id_col: str = "doc_id", digests: bool = False) -> DataFrame:
    """``id, start, n_tokens, tokens`` for every document of the files at ``path``.

    ``start`` is the number of tokens of all documents before it. ``tokens``
    packs little-endian unsigned 32-bit integers; with ``digests`` their
    CRC-32 comes instead, as ``ids_crc32``.
    """
    files = spark.read.parquet(path)
    # One row for each part of the files, so their running sum is a small window.
    parts = files.groupBy("part").agg(F.sum("size").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, lengths, blocks = (c[row] for c in batch.columns)
                tokens = decode_blocks(blocks.as_py())
                n = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(n)
                pieces = (tokens[a:b].tobytes() for a, b in zip(ends - n, ends, strict=True))
                data = pa.array([zlib.crc32(p) for p in pieces], pa.int64()) if digests else pa.array(pieces, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + ends - n), pa.array(n), data],
                    names=[id_col, "start", "n_tokens", "ids_crc32" if digests else "tokens"])

    placed = files.join(F.broadcast(starts), "part")  # at most one row for each partition written
    return placed.select((F.col("part_start") + F.col("before")).alias("start"), "ids", "lengths", "blocks").mapInArrow(
        documents, f"`{id_col}` long, start long, n_tokens long, " + ("ids_crc32 long" if digests else "tokens binary"))


def document_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to files in the shared folder, and describe them as read back."""
    path = f"{new_run_dir(spark, 'token-ids')}/ids"
    write_ids(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_ids(spark, path, digests=True)
