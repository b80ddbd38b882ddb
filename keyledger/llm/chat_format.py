"""Conversations as training texts, with a mask of what a model should learn to say.

The template that renders a conversation is a black box: a function from
turns to text. To find each turn's part of the output, ever longer beginnings
of the conversation are rendered and consecutive outputs compared. What a
longer output adds is the new turn's span. If it changes what was there before,
the template rewrites history, and no span after that point can be trusted.
Within a span, the learned text is found by rendering the turn once more with
a marker in place of its text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[Sequence[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
MARKER = "\ue000"  # a character for private use
CONTEXT = 32  # at least so many turns before a new one are rendered with it


def escape(text: str) -> str:
    """The text with one more backslash in all that is or could be mistaken for the beginning of a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: each turn between control strings, its role on a line of its own."""
    role = lambda r: escape(r.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join(f"{START}{role(r)}\n{escape(t)}{END}\n" for r, t in turns)


def read_marked_turns(text: str) -> list[Turn]:
    """The turns of a text that :func:`marked_turns` made."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    parts = (part.split("\n", 1) for part in text.split(START)[1:])
    return [(role(r), unescape(t[: -len(END) - 1])) for r, t in parts]


class Formatted(NamedTuple):
    text: str
    ends: list[int]  # where each turn's span ends; spans follow one another
    learned: list[tuple[int, int]]  # the parts under the loss mask
    rewritten: bool  # a later turn changed earlier output; spans stop where it did


def format_turns(turns: Sequence[Turn], template: Template = marked_turns, roles: Sequence[str] = ("assistant",)) -> Formatted:
    """Render a conversation and locate its turns and the texts of ``roles`` in the output.

    Beginnings of long conversations are rendered without the turns far before
    the new one. If the parts found do not make up the whole output, the
    template looks further back, and every beginning is rendered in full.
    """
    whole = template(turns)
    found = _locate(turns, template, roles, whole, CONTEXT)
    if found.rewritten and len(turns) > 2 * CONTEXT:
        found = _locate(turns, template, roles, whole, len(turns))
    return found


def _locate(turns: Sequence[Turn], template: Template, roles: Sequence[str], whole: str, context: int) -> Formatted:
    at, ends, learned = len(template([])), [], []
    for k, (role, _) in enumerate(turns):
        start = max(0, k - k % context - context)
        if k % context == 0:
            before = template(turns[start:k])
        after = template(turns[start : k + 1])
        added = after[len(before):]
        if not after.startswith(before) or not whole.startswith(added, at):
            return Formatted(whole, ends, learned, True)
        if role in roles:
            marked = template([*turns[start:k], (role, MARKER)])
            head, _, tail = marked[len(before):].partition(MARKER)
            if len(head) + len(tail) <= len(added) and added.startswith(head) and added.endswith(tail):
                learned.append((at + len(head), at + len(added) - len(tail)))
        at += len(added)
        ends.append(at)
        before = after
    return Formatted(whole, ends, learned, at != len(whole))


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def format_conversations(rows: DataFrame, template: Template = marked_turns, roles: Sequence[str] = ("assistant",),
                         conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """``conv_id, formatted, turn_ends, learned, rewritten`` for every conversation.

    ``rows`` are turns; they are ordered by turn (null first), then role and
    text. Null roles and texts count as empty, rows without a conversation as
    one of their own; repeated rows are repeated turns. ``turn_ends`` and
    ``learned`` count characters of ``formatted``. A conversation must fit in
    a task, as its output is one text. Other columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in (role_col, text_col)])
    grouped = rows.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                out = [format_turns([(t[role_col], t[text_col]) for t in turns], template, roles) for turns in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([f.text for f in out]), pa.array([f.ends for f in out], pa.list_(pa.int32())),
                     pa.array([[{"start": a, "end": b} for a, b in f.learned] for f in out], SPANS), pa.array([f.rewritten for f in out])],
                    names=["conv_id", "formatted", "turn_ends", "learned", "rewritten"])

    kind = rows.schema[conv_col].dataType.simpleString()
    return grouped.mapInArrow(
        formatted, f"conv_id {kind}, formatted string, turn_ends array<int>, learned array<struct<start:int,end:int>>, rewritten boolean")


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """What conversations in the default format hold, read back from their text and mask.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    the digests are of all turns (role and text, each followed by a line feed)
    and of all learned text, both without escapes.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_marked_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        described, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
