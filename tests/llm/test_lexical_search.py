"""Ranked search against a plain count of every term in every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from keyledger.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, all_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, ts in wanted.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * n // all_terms
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in ts)
            scores.append((-score, doc is None, doc))
        out |= {(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k]) if s < 0}
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_equals_a_plain_search(spark, block_bytes):
    draw = random.Random(3)
    words = ["The", "cat", "CAT", "catalogue", "é", "\xa0", "中文", "İx", "don't", "a-b", "7", "\n", "x" * 3_000, *[f"w{i}" for i in range(40)]]
    text = lambda n: " ".join(draw.choices(words, k=draw.randrange(n)))
    docs = [(i * 7 % 301, text(60)) for i in range(300)] + [(400, None), (401, ""), (402, " -;\t"), (None, "cat w1 w2"), (3, "w5 w5"), (3, "w5 w5")]
    docs += [(1_000 + i, docs[5][1]) for i in range(30)]
    items = [(i, text(9)) for i in range(25)] + [(50, None), (51, "absent"), (1, "w3 cat"), (None, "cat")]
    got = search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                 spark.createDataFrame(items, "item_id long, text string"), k=20, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_search(docs, items, 20)))


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
