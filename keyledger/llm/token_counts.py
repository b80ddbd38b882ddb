"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A huge text is never encoded in one piece. Consecutive chunks overlap, and
their encodings are spliced at a boundary that both contain and that no
context can move: a character that is not white space followed by white
space. No token of a byte-level vocabulary spans such a place, so the tokens
before it depend only on the text before it, and the tokens after it only on
the text after it. If an overlap holds no such boundary it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyledger.llm.inputs import read_table, small_batches, tokenizer_path

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer without truncation or padding, loaded once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one process per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_starts(tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """Where each token of ``text[start:end]`` starts, as positions in ``text``."""
    offsets = tokenizer.encode(text[start:end], add_special_tokens=False).offsets
    return np.fromiter((o[0] for o in offsets), np.int64, len(offsets)) + start


def common_boundary(text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
    """The last position in ``(start, end)`` where both encodings start a token that no context can move."""
    shared = np.intersect1d(left[(left > start) & (left < end)], right)
    for b in shared[::-1].tolist():
        if text[b] in " \n" and not text[b - 1].isspace():
            return b
    return None


def count_spliced(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total = done = 0  # tokens before the proven boundary `done` are counted
    end = min(len(text), chunk)
    left = token_starts(tokenizer, text, 0, end)
    while end < len(text):
        width = overlap
        while (start := end - width) > done:
            new_end = min(len(text), end + chunk)
            right = token_starts(tokenizer, text, start, new_end)
            cut = common_boundary(text, left, right, start, end)
            if cut is not None:
                total += int(((left >= done) & (left < cut)).sum())
                done, end, left = cut, new_end, right
                break
            width *= 4
        else:  # no boundary since `done`: encode a stretch twice as long from there
            end = min(len(text), done + 2 * (end - done))
            left = token_starts(tokenizer, text, done, end)
    return total + int((left >= done).sum())


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = 512, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty: no bytes, no tokens. Repeated rows give
    repeated results; other columns are ignored. The file must describe a
    byte-level tokenizer that splits before white space.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in small_batches(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            short = [i for i, t in enumerate(texts) if len(t) <= chunk]
            counts = [0] * len(texts)
            encoded = tokenizer.encode_batch_fast([texts[i] for i in short], add_special_tokens=False)
            for i, e in zip(short, encoded, strict=True):
                counts[i] = len(e)
            for i, t in enumerate(texts):
                if len(t) > chunk:
                    counts[i] = count_spliced(tokenizer, t, chunk, overlap)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > max_tokens for n in counts], pa.bool_()),
                ],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(id_col, text_col).mapInArrow(
        counted, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte and token counts of every document under the 50k byte-level vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
