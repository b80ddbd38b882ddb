"""Token counts that encode each distinct word only once.

A byte-level vocabulary that splits before white space has no token across
the end of a word and the white space after it, nor across letters and the
punctuation after them. So a text's count is the sum of the counts of its words,
each with the white space before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from keyledger.llm.inputs import small_batches
from keyledger.llm.token_counts import load_tokenizer

# Separators from U+001C to U+001F are white space to Python, but not to the vocabularies.
WORD = re.compile(r"[^\S\x1c-\x1f]*+(?:[A-Za-z]++(?=[.,;:!?])|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+")
MAX_REMEMBERED_WORDS = 400_000  # about 120 bytes each
LONGEST_REMEMBERED = 64


class WordCounts:
    """Number of tokens of texts under one vocabulary."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.known: dict[str, int] = {}
        self.earlier: dict[str, int] = {}  # words are forgotten unless they occur again

    def __call__(self, texts: list[str]) -> list[int]:
        split = [WORD.findall(t) for t in texts]
        if len(self.known) > MAX_REMEMBERED_WORDS // 2:
            self.known, self.earlier = {}, self.known
        missing = set().union(*split) - self.known.keys()
        self.known.update((w, self.earlier[w]) for w in missing & self.earlier.keys())
        new = list(missing - self.earlier.keys())
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return counts


@lru_cache(maxsize=1)
def load_counts(tokenizer_file: str) -> WordCounts:
    return WordCounts(tokenizer_file)


def count_by_words(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens`` for every row of ``docs``; null and empty texts have none.

    Repeated rows give repeated results; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counts(tokenizer_file)
        for batch in small_batches(batches, 1):
            n = count([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], names=[id_col, "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(counted, f"`{id_col}` {kind}, n_tokens long")
