"""Formatted conversations: round trips, spans, and templates that rewrite history. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyledger.llm.chat_format import (
    CONTEXT, describe_formatted, escape, format_conversations, format_turns, marked_turns, read_marked_turns, unescape,
)

PIECES = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "<", "|", "\\", "\n", "n", "assistant", "é", ""]), max_size=6).map("".join)


@settings(deadline=None)
@given(st.lists(st.tuples(PIECES | st.just("assistant"), PIECES), max_size=5))
def test_default_format_is_read_back(turns):
    assert read_marked_turns(marked_turns(turns)) == turns
    assert all("<|" not in escape(t) and unescape(escape(t)) == t for _, t in turns)
    found = format_turns(turns)
    assert not found.rewritten and len(found.ends) == len(turns)
    assert [unescape(found.text[a:b]) for a, b in found.learned] == [t for r, t in turns if r == "assistant"]


def plain(turns):  # begins with a fixed line
    return "BEGIN\n" + "".join(f"{r}: {t.strip()}\n" for r, t in turns)


def numbered(turns):  # every turn depends on how many came before it
    return "".join(f"{i} {r}: {t}\n" for i, (r, t) in enumerate(turns))


def closed(turns):  # ends the last turn only
    return plain(turns) + "END"


def forgetful(turns):  # shortens turns once they are old
    return "".join(f"{r}: {t if len(turns) - i <= 40 else '...'}\n" for i, (r, t) in enumerate(turns))


@pytest.mark.parametrize("template", [marked_turns, plain, numbered])
def test_spans_of_long_conversations(template):
    turns = [("assistant" if i % 2 else "user", f"text {i}" * (i % 5)) for i in range(5 * CONTEXT + 3)]
    found = format_turns(turns, template)
    assert not found.rewritten and found.text == template(turns)
    assert found.ends == [len(template(turns[: k + 1])) for k in range(len(turns))]
    assert [found.text[a:b] for a, b in found.learned] == [t for r, t in turns if r == "assistant"]


def test_rewritten_history_is_detected():
    turns = [("assistant" if i % 2 else "user", f"text {i}") for i in range(100)]
    assert format_turns(turns, closed).rewritten
    found = format_turns(turns, forgetful)
    assert found.rewritten and found.ends == []
    assert not format_turns(turns[:40], forgetful).rewritten


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, learned int"
    rows = [(1, 2, "assistant", "b", 0), (1, None, None, None, 0), (1, 2, "assistant", "b", 0), (None, 1, "user", "x", 0),
            (2, 1, "assistant", "long " * 300_000, 0)]
    got = {r["conv_id"]: r for r in describe_formatted(format_conversations(spark.createDataFrame(rows, schema))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert got[1]["turns_sha256"] == digest("\n\nassistant\nb\nassistant\nb\n")
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["loss_sha256"]) == (3, 2, digest("bb"))
    assert (got[2]["loss_chars"], got[None]["loss_chars"]) == (1_500_000, 0)
    assert describe_formatted(format_conversations(spark.createDataFrame([], schema))).count() == 0
