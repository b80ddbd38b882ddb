"""Secrets in texts: fixed formats, and literals assigned to names that tell of a secret.

Besides three plain formats, a text is read as source code or configuration:
every assignment becomes a name and a literal, references to constants are
followed, adjacent string pieces are joined, and the literal is scored by
what its name says and by how it looks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.inputs import read_table, small_batches

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
FORMATS = ("assign", "access", "hex")

# What parts of a name say about its value.
NAME_WORDS = {
    "password": 4, "passwd": 4, "passphrase": 4, "pwd": 4, "pass": 3, "secret": 4, "token": 3, "apikey": 4,
    "credential": 3, "credentials": 3, "private": 2, "access": 1, "auth": 2, "bearer": 3, "api": 1, "key": 2,
    "signing": 2, "encryption": 2, "dsn": 2, "passwort": 4, "contraseña": 4, "clave": 3, "motdepasse": 4,
}
SECRET_AT = 6  # score from which a literal counts as a secret

OPERATOR = re.compile(r"(?<![=!<>:+*/%&|^-])(?::=|=>|=|:)(?![=:/])")
NAME_BEFORE = re.compile(r"""(?:^|[^\w.-])([^\W\d][\w.-]*)["'\]]*[ \t]*(?::[ \t]*[A-Za-z_][\w\[\]]*[ \t]*)?$""")
QUOTED = re.compile(r"""[rbuRBU]?(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`)""")
RUN = re.compile(r"""[^\s"'`,;(){}\[\]<>]*""")
BLANKS, PLUS = re.compile(r"[ \t]*"), re.compile(r"[ \t]*\+[ \t]*")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\dA-Z_]+|\d+")
PLACEHOLDER = re.compile(
    r"(?i)^(?:true|false|null|none|nil|undefined|string|str|int|text|.*(?:example|change_?me|your[_-]|placeholder|dummy).*"
    r"|(.)\1*|\$.*|%.*|<.*|\{.*|\w+://[^:@]*)$")


class Literal(NamedTuple):
    """A string value: where its longest piece stands, and for several pieces how often each character occurs."""

    start: int
    end: int
    size: int
    counts: Counter | None = None


class Assignment(NamedTuple):
    name: str
    name_at: int
    value_at: int
    says: int


ENOUGH = 256  # so many characters tell what a value made of several pieces looks like


def name_score(name: str) -> int:
    """How strongly the parts of a name tell of a secret."""
    parts = {p.lower() for p in NAME_PARTS.findall(name)}
    return sum(NAME_WORDS.get(p, 0) for p in parts | {name.lower()} if p in NAME_WORDS)


def literal_score(counts: Counter) -> int:
    """How much the characters of a literal look like a key or password rather than prose or a flag."""
    n = counts.total()
    if n < 6 or " " in counts:
        return -10
    bits = -sum(c / n * math.log2(c / n) for c in counts.values())
    kinds = sum(any(f(c) for c in counts) for f in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum()))
    return (kinds >= 2) + (kinds >= 3) + (bits >= 3) + (n >= 16)


def _assignments(text: str) -> list[Assignment]:
    """All names that the text gives a value, in order.

    A name is looked for back to the operator before the last one, as a type
    may stand between them; so no part of a text is searched again and again.
    """
    found, before, last = [], 0, 0
    for op in OPERATOR.finditer(text):
        line = max(before, text.rfind("\n", before, op.start()) + 1)
        if name := NAME_BEFORE.search(text, max(0, line - 1), op.start()):
            found.append(Assignment(name[1], name.start(1), op.end(), name_score(name[1])))
        before, last = last, op.end()
    return found


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that an assignment in the text shows to be secrets.

    Pieces joined by ``+`` are one value, and references to constants are
    followed. An unquoted value ends where another telling name begins, as in
    the query of a web address. Time and memory grow with the text's length.
    """
    assignments = _assignments(text)
    names, telling = [a.name_at for a in assignments], [a.name_at for a in assignments if a.says >= 2]
    constants: dict[str, Literal] = {}
    scores: dict[tuple[int, int, int], int] = {}
    found: list[tuple[int, int]] = []

    def following(places: list[int], at: int, end: int) -> int:
        """The first of ``places`` from ``at`` on, or ``end``."""
        i = bisect_left(places, at)
        return min(places[i], end) if i < len(places) else end

    def quoted(at: int) -> tuple[Literal, int] | None:
        m = QUOTED.match(text, at)
        return m and (Literal(*(span := m.span(m.lastindex or 1)), span[1] - span[0]), m.end())

    def one(pieces: list[Literal]) -> Literal:
        counts: Counter = Counter()
        for p in pieces:
            if counts.total() < ENOUGH:
                counts.update(text[p.start : min(p.end, p.start + ENOUGH)] if p.counts is None else p.counts)
        longest = max(pieces, key=lambda p: p.end - p.start)
        return Literal(longest.start, longest.end, counts.total(), counts)

    def joined(at: int) -> list[Literal]:
        """What follows ``at`` after a plus, as one piece; none if nothing does."""
        pieces = []
        while plus := PLUS.match(text, at):
            if piece := quoted(plus.end()):
                pieces.append(piece[0])
                at = piece[1]
            else:
                start, at = RUN.match(text, plus.end()).span()
                if at == start or following(names, start, at) < at:
                    break
                pieces.append(constants.get(text[start:at]) or Literal(start, at, at - start))
        return [one(pieces)] if pieces else []

    run_end, after_run = 0, []
    for a in assignments:
        at = BLANKS.match(text, a.value_at).end()
        if piece := quoted(at):
            pieces = [piece[0], *joined(piece[1])]
        else:
            if at >= run_end:  # all values within an unbroken run share its end and what follows
                run_end = RUN.match(text, at).end()
                after_run = joined(run_end)
            end = following(telling, at, run_end)
            while end > at and text[end - 1] in ".&?":
                end -= 1
            if end == at:
                continue
            known = constants.get(text[at:end]) if following(names, at, run_end) == run_end else None
            pieces = [known or Literal(at, end, end - at), *after_run]
        constants[a.name] = value = one(pieces) if len(pieces) > 1 else pieces[0]
        if a.says >= 2:
            if value[:3] not in scores:
                piece = text[value.start : value.end]
                scores[value[:3]] = -10 if PLACEHOLDER.match(piece) else literal_score(value.counts or Counter(piece))
            if a.says + scores[value[:3]] >= SECRET_AT:
                found.append((value.start, value.end))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start, then in the order assign, access, hex, literal."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    plain = sorted((a, b) for _, a, b in spans)
    starts, reach = [a for a, _ in plain], list(accumulate((b for _, b in plain), max))
    within = lambda a, b: (i := bisect_right(starts, a)) > 0 and reach[i - 1] >= b
    more = {("literal", a, b) for a, b in assigned_secrets(text) if not within(a, b)}
    order = [*FORMATS, "literal"]
    return sorted([*spans, *more], key=lambda s: (s[1], order.index(s[0]), s[2]))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, secrets`` for every row: the spans of :func:`secret_spans`; none for a null or empty text.

    Repeated rows give repeated results; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            rows = [
                [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t or "")]
                for t in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(item))], names=[id_col, "secrets"])

    return docs.select(id_col, text_col).mapInArrow(found, f"`{id_col}` {id_type}, secrets {SPANS}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the plain formats, and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: s["kind"].isin(*FORMATS))
    return found.select(
        "doc_id", *[count(k) for k in FORMATS], F.sha2(shown(plain), 256).alias("base_sha256"),
        shown(F.col("secrets")).alias("spans"))
