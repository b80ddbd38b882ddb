"""Byte-pair encoding and decoding of whole texts.

A text is cut into words by the tokenizer's pattern. Within a word, a
priority queue holds the mergeable neighbours by merge rank; the symbols form
a doubly linked list, so a merge touches only its neighbours, and queue
entries whose symbols have changed since are skipped. Decoding joins the
vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from keyledger.llm.inputs import read_table, small_batches, tokenizer_path

# How byte-level vocabularies of this kind cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Encoded words remembered per Python process (about 150 bytes each).
MAX_REMEMBERED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    for b in range(256):
        if b not in letters:
            letters[b] = chr(256 + len(letters) - len(plain))
    return [letters[b] for b in range(256)]


class BytePairs:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        vocab: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in vocab.items() if s not in special}
        self.strings |= {i: s.encode() for s, i in special.items()}
        self.byte_ids = [vocab[c] for c in letters]
        # (left id, right id) -> (rank, merged id)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.special = {s: np.array([i], "<u4").tobytes() for s, i in special.items()}
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words: dict[str, bytes] = {}

    def merge_word(self, word: bytes) -> list[int]:
        """Ids of one word: apply the lowest-ranked merge, leftmost first, until none is left."""
        ids: list[int | None] = [self.byte_ids[b] for b in word]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(*m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # a merge since then has changed one of the two symbols
            ids[i], ids[j] = merged, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (*m, i, merged, ids[k]))
            h = before[i]
            if h >= 0 and (m := merges.get((ids[h], merged))):
                heapq.heappush(queue, (*m, h, ids[h], merged))
        return [x for x in ids if x is not None]

    def _word(self, word: str) -> bytes:
        packed = np.array(self.merge_word(word.encode()), "<u4").tobytes()
        if len(word) <= 64:
            if len(self.words) >= MAX_REMEMBERED_WORDS:
                self.words.clear()
            self.words[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        known = self.words.get
        for part in self.special_at.split(text) if self.special_at else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                out.extend([known(w) or self._word(w) for w in WORDS.findall(part)])
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        strings = self.strings
        return b"".join([strings[i] for i in np.frombuffer(packed, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False) -> DataFrame:
    """``id, n_tokens, ids`` for every row; ``ids`` packs little-endian unsigned 32-bit integers.

    With ``digests``, the ids are decoded again and the result has
    ``ids_sha256`` and ``decoded_sha256`` (lowercase hex) instead of ``ids``.
    A null text counts as empty. Repeated rows give repeated results; other
    columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ["ids_sha256", "decoded_sha256"] if digests else ["ids"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_pairs(vocabulary_file)
        for batch in small_batches(batches, 1):
            ids = [pairs.encode(t or "") for t in batch.column(1).to_pylist()]
            if digests:
                out = [pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                       pa.array([hashlib.sha256(pairs.decode(x).encode()).hexdigest() for x in ids], pa.string())]
            else:
                out = [pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), *out],
                names=[id_col, "n_tokens", *columns])

    kind = "string" if digests else "binary"
    return docs.select(id_col, text_col).mapInArrow(
        encoded, f"`{id_col}` {id_type}, n_tokens long, " + ", ".join(f"{c} {kind}" for c in columns))


def decode_ids(encoded: DataFrame, vocabulary_file: str, id_col: str = "doc_id") -> DataFrame:
    """``id, text`` from the rows of :func:`encode_texts`; null ids give a null text."""
    id_type = encoded.schema[id_col].dataType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_pairs(vocabulary_file)
        for batch in small_batches(batches, 1):
            texts = [None if x is None else pairs.decode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    return encoded.select(id_col, "ids").mapInArrow(decoded, f"`{id_col}` {id_type}, text string")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded text."""
    return encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), digests=True)
