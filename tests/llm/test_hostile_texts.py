"""Texts that could stop a job, and searches against plain loops. All personal data and credentials are made up."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import pytest

from keyledger.llm import secrets, surrogates


def plain_spans(text):
    """The three plain formats, one match after the other."""
    checks = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = []
    for kind, (pattern, holds) in checks.items():
        at = 0
        while m := re.compile(pattern, re.ASCII).search(text, at):
            found += [(kind, *m.span())] if holds(m) else []
            at = m.end()
    return sorted(found, key=lambda s: (s[1], list(checks).index(s[0])))


def test_plain_formats_equal_a_loop():
    draw = random.Random(4)
    parts = ["password", "API_KEY", "apikey", "Token", "secret", "AKIA", "AKIAB2", "0af", "deadbeef" * 3, "=", ":", " ", '"', "'", "x7", "é", "\n", "B2" * 8, "ſecret"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        assert [s for s in secrets.secret_spans(text) if s[0] != "literal"] == plain_spans(text), text


HOSTILE = {
    "doubled constant": lambda n: "a = xxxxxx\n" + "a = a + a\n" * n,
    "long query": lambda n: "&".join(f"k{i}=v{i}" for i in range(n)),
    "keys in a query": lambda n: "&".join(f"key{i}=v{i}" for i in range(n)),
    "unbroken chain": lambda n: "x=" * n + " + b" * n,
    "colons": lambda n: "a:" * n,
    "open quotes": lambda n: 'key="' * n,
    "one long name": lambda n: "a" * n + "_password = Zr92xLm4Qp",
}


@pytest.mark.parametrize("name", HOSTILE)
def test_secrets_cost_grows_with_the_text(name):
    text = HOSTILE[name](20_000)
    start = time.process_time()
    secrets.secret_spans(text)
    assert time.process_time() - start < 10
    tracemalloc.start()
    secrets.secret_spans(HOSTILE[name](5_000))
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()


def test_literals_of_long_names_and_joined_constants():
    text = HOSTILE["one long name"](5_000) + '\nbase = "s3cr3tPart"\nsigning_key = base + "MoreStuff99"\nhttps://x.example/?auth=qW3rTy7u8&pwd=aB3dE5gH7'
    found = [text[a:b] for kind, a, b in secrets.secret_spans(text) if kind == "literal"]
    assert found == ["MoreStuff99", "aB3dE5gH7"] and "assign" in {s[0] for s in secrets.secret_spans(text)}


def test_surrogates_of_odd_addresses(spark):
    texts = ["E-mail: ____@____.com", "İbrahim@example.com and İBRAHIM@EXAMPLE.COM", "call +13895555010 or +1 389 555 5010",
             "+380 44 123 4567, +44 20 7946 0958", "Herr Straße Weiß, Mr. 王 小明", "ǅ@ǅ.ǆ ß@ß.ß ＡＢ@ＣＤ.com", "Mr. ŉAbc ŉAbc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert new[0] == texts[0]
    low, high = new[1].split(" and ")
    assert "brahim" not in low and low[1:].lower() == high[1:].lower()
    a, b = re.findall(r"\+1 ?\d[\d ]+", new[2])
    assert a.replace(" ", "").strip() == b.replace(" ", "") and "555" not in a
    assert new[3].startswith("+380 ") and ", +44 " in new[3]


def test_surrogates_of_crowded_hosts_stay_distinct(spark):
    """Every one-letter user of many one-letter hosts: few surrogates have the same shape."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(f"{u}@{h}.com" for u in letters) for h in letters]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r["text"].split() for r in surrogates.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    addresses = {a for row in new for a in row}
    assert len(addresses) == 26 * 26 and len({a.partition("@")[2] for a in addresses}) == 26
    assert not addresses & {a for t in texts for a in t.split()}
    assert all(len({a.partition("@")[2] for a in row}) == 1 for row in new)
