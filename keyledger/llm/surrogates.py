"""Replace personal data by surrogates of the same type and shape.

A surrogate is drawn from a keyed hash of the entity, so every mention of a
person, number or address gets the same one in every text, and nobody without
the key can tell which belongs to which. It keeps what readers and models rely
on: letter case, digits and punctuation, the country code of a phone number,
the check digit of a card, the gender and script of a name.

Hashes can collide. Before anything is replaced, the surrogates of all
entities of the corpus are compared with each other and with the real
entities; those that clash are drawn again until all are distinct.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.inputs import free_name, read_table, small_batches, stored
from keyledger.session import new_run_dir

KEY_CONF = "keyledger.surrogateKey"

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
NUMBERS = re.compile(
    rf"(?P<ip>(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d))"
    r"|(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?|\d{2,4}[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?![\w-]|\.\d))"
)
DATE = re.compile(r"(?:19|20)\d\d[-. ][01]?\d[-. ]")
EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
# Forms of address, by the gender they tell.
ADDRESS = {
    "m": "Mr Mister Sir Herr Herrn Monsieur Señor Don Господин",
    "f": "Mrs Ms Miss Madam Frau Madame Mme Mademoiselle Señora Señorita Doña Госпожа",
    "x": "Dr Prof Professor Doctor Doktor Docteur",
}
GENDER = {word: gender for gender, words in ADDRESS.items() for word in words.split()}
NAMED = re.compile(rf"\b({'|'.join(GENDER)})\b\.?((?: [^\W\d_a-z][^\W\d_]+(?:-[^\W\d_]+)*){{1,3}})")
# Consonants, vowels, and the last letter of male and female given names, by script.
LETTERS = {
    "LATIN": ("bdfgklmnprstv", "aeiou", "n", "a"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", "н", "а"),
    "GREEK": ("βγδκλμνπρστ", "αεηιο", "ς", "α"),
}


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    entity: str  # the same for all ways of writing it


# Country codes of one and of two digits; all others have three.
SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


def _phone(text: str) -> tuple[str, str]:
    """Country code as written, and the digits after it; both the same however the number is grouped."""
    if text[0] != "+":
        return "", re.sub(r"\D", "", text)
    short = SHORT_CODES.match(re.sub(r"\D", "", text))
    code = re.match(r"\+(?:\D*\d){%d}" % (len(short[0]) if short else 3), text)[0]
    return code, re.sub(r"\D", "", text[len(code):])


def _lower(text: str) -> str:
    """Lower case, character by character: the length stays."""
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


def _is_address(text: str) -> bool:
    """Whether both parts of an e-mail address have something to replace."""
    user, host = text.split("@")
    return any(map(str.isalnum, user)) and any(map(str.isalnum, host.rpartition(".")[0]))


def find_mentions(text: str) -> list[Mention]:
    """Personal data of a text, by position and without overlaps."""
    found = []
    if "@" in text:
        found += [Mention(*m.span(), "email", _lower(m[0])) for m in EMAIL.finditer(text) if _is_address(m[0])]
    for m in NUMBERS.finditer(text):
        kind, entity = m.lastgroup, m[0]
        if kind == "phone":
            entity = _phone(m[0])[1]
            if DATE.match(m[0]) or not (m[0][0] in "+(" or re.search("[ .-]", m[0])) or not 9 <= len(re.sub(r"\D", "", m[0])) <= 15:
                continue
        elif kind != "ip":
            entity = re.sub(r"\D", "", entity)
        found.append(Mention(*m.span(), kind, entity))
    names: dict[str, str] = {}
    for m in NAMED.finditer(text):
        words = m[2].split()
        for i, word in enumerate(words):
            given = i < len(words) - 1
            names[word] = f"given_{GENDER[m[1]]}" if given else "family"
    if names:
        anywhere = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?!\w)")
        found += [Mention(*m.span(), names[m[0]], _lower(m[0])) for m in anywhere.finditer(text)]
    out: list[Mention] = []
    for m in sorted(found, key=lambda m: (m.start, -m.end)):
        if not out or m.start >= out[-1].end:
            out.append(m)
    return out


def _host(mention: Mention) -> str | None:
    return mention.entity.partition("@")[2] if mention.kind == "email" else None


def _entities(text: str) -> set[tuple[str, str]]:
    """``(kind, entity)`` of all that needs a surrogate of its own; hosts of addresses count by themselves."""
    mentions = find_mentions(text)
    return {(m.kind, m.entity) for m in mentions} | {("host", h) for m in mentions if (h := _host(m))}


def _numbers(key: bytes, kind: str, entity: str, attempt: int) -> Iterator[int]:
    block = 0
    while True:
        digest = hashlib.blake2b(f"{kind}:{attempt}:{block}:{entity}".encode("utf-8", "surrogatepass"), key=key).digest()
        for i in range(0, 64, 2):
            yield int.from_bytes(digest[i : i + 2], "little")
        block += 1


def _alike(entity: str, draw: Iterator[int]) -> str:
    """The same shape: a digit for each digit and a letter for each letter."""
    return "".join(
        str(next(draw) % 10) if c.isdigit() else chr(97 + next(draw) % 26) if c.isalpha() else c for c in entity)


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _longer(name: str, attempt: int, draw: Iterator[int]) -> str:
    """Every third attempt adds a letter, so that there are always enough new names."""
    return name + "".join(chr(97 + next(draw) % 26) for _ in range(attempt // 3))


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0, host_attempt: int = 0) -> str:
    """The entity's replacement, in the form in which entities are compared.

    An e-mail address gets the surrogate of its host, one for all its users.
    """
    draw = _numbers(key, kind, entity, attempt)
    if kind == "email":
        user, host = entity.split("@")
        return f"{_longer(_alike(user, draw), attempt, draw)}@{surrogate(key, 'host', host, host_attempt)}"
    if kind == "host":
        name, _, top = entity.rpartition(".")
        return f"{_longer(_alike(name, draw), attempt, draw)}.{top}"
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if kind == "card":
        body = entity[0] + _alike(entity[1:-1], draw)
        return body + (_check_digit(body) if _check_digit(entity[:-1]) == entity[-1] else str(next(draw) % 10))
    if kind in ("phone", "ssn"):
        return str(1 + next(draw) % 9) + _alike(entity[1:], draw)
    script = unicodedata.name(entity[0], "LATIN").split()[0]
    if script not in LETTERS:  # scripts without case or vowels: other letters close by
        near = lambda c: chr(0x4E00 + next(draw) % 8_000) if script == "CJK" else chr(ord(c) ^ (next(draw) % 8))
        return "".join(near(c) for c in entity + entity[-1] * (attempt // 3))
    consonants, vowels, male, female = LETTERS[script]
    syllables = max(2, min(4, len(entity) // 2)) + attempt // 3
    name = "".join(consonants[next(draw) % len(consonants)] + vowels[next(draw) % len(vowels)] for _ in range(syllables))
    return name + male if kind == "given_m" else name[:-1] + female if kind == "given_f" else name + consonants[next(draw) % len(consonants)]


def written_like(mention: str, kind: str, entity: str) -> str:
    """The replacement with the punctuation and letter case of the mention."""
    if kind == "ip":
        return entity
    if kind.startswith(("given", "family")):
        return entity.upper() if mention.isupper() and len(mention) > 1 else entity.title()
    if kind == "email":
        shape = mention.partition("@")[0].ljust(entity.index("@"), "a") + mention[mention.index("@"):].ljust(len(entity), "a")
        return "".join(e.upper() if m.isupper() else e for m, e in zip(shape, entity))
    code = _phone(mention)[0] if kind == "phone" else ""
    digits = iter(entity)
    return code + "".join(next(digits) if c.isdigit() else c for c in mention[len(code):])


def replace_mentions(text: str, key: bytes, attempts: Mapping[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many mentions were replaced."""
    parts, at = [], 0
    mentions = find_mentions(text)
    for m in mentions:
        new = surrogate(key, m.kind, m.entity, attempts.get((m.kind, m.entity), 0), attempts.get(("host", _host(m)), 0))
        parts += [text[at : m.start], written_like(text[m.start : m.end], m.kind, new)]
        at = m.end
    return "".join([*parts, text[at:]]), len(mentions)


def _mentioned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, kind, entity`` for every entity of every text."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            rows = [(i, *e) for i, t in enumerate(batch.column(1).to_pylist()) if t
                    for e in sorted(_entities(t))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int32())),
                 *[pa.array([r[k] for r in rows], pa.string()) for k in (1, 2)]], names=["id", "kind", "entity"])

    return docs.select(id_col, text_col).mapInArrow(found, f"id {id_type}, kind string, entity string")


def redrawn(entities: DataFrame, key: bytes) -> DataFrame | None:
    """``kind, entity, attempt`` of distinct entities whose first surrogate clashes; None if there are none.

    A surrogate clashes if it is another entity's too, of whatever kind, or is
    itself an entity. Of several entities with one surrogate, the smallest
    keeps it. Addresses are compared with those of their own host, as hosts
    differ already.
    """
    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(key, k, e, a) for k, e, a in zip(*[c.to_pylist() for c in batch.columns], strict=True)]
            new = [n.partition("@")[0] + "@" + e.partition("@")[2] if "@" in e else n
                   for n, e in zip(new, batch.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], names=["kind", "entity", "attempt", "new"])

    draw = lambda rows: rows.mapInArrow(drawn, "kind string, entity string, attempt int, new string")
    owner = F.struct("kind", "entity")
    real = entities.select(F.col("entity").alias("new"), F.lit(None).cast("struct<kind:string,entity:string>").alias("owner"))
    state, changed = draw(entities.select("kind", "entity", F.lit(0).alias("attempt"))).checkpoint(), False
    while True:
        users = state.select("new", owner.alias("owner")).union(real).groupBy("new").agg(
            F.count(F.lit(1)).alias("n"), F.count("owner").alias("n_new"), F.min("owner").alias("first"))
        clashes = users.where("n > 1 and n_new > 0").withColumn("is_real", F.col("n") > F.col("n_new"))
        again = state.join(clashes, "new").where(F.col("is_real") | (owner != F.col("first"))).select("kind", "entity", "attempt").checkpoint()
        if again.isEmpty():
            return state.where("attempt > 0").select("kind", "entity", "attempt") if changed else None
        changed = True
        state = state.join(again, ["kind", "entity"], "left_anti").union(
            draw(again.withColumn("attempt", F.col("attempt") + 1))).checkpoint()


def surrogate_key(spark: SparkSession) -> str:
    """The secret that ``keyledger.surrogateKey`` names, or a new one that nobody knows."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text_col``; all else stays as it is.

    Found are e-mail and IP addresses, phone, card and social-security numbers,
    and names after a form of address, wherever they occur in that text. Null
    and empty texts stay, and so do repeated rows. ``count_col`` names a new
    column for the number of replaced mentions. Keep ``key`` secret; another
    key gives other surrogates.
    """
    secret = hashlib.blake2b(key.encode()).digest()
    mentions = stored(_mentioned(docs, id_col, text_col), f"{new_run_dir(docs.sparkSession, 'entities')}/mentions")
    again = redrawn(mentions.select("kind", "entity").distinct(), secret)

    fixes = free_name(docs, "attempts")
    if again is None:
        given = docs.withColumn(fixes, F.lit(None).cast("array<struct<kind:string,entity:string,attempt:int>>"))
    else:
        by_text = mentions.join(again, ["kind", "entity"]).groupBy(F.col("id").alias(f"{fixes}_id")).agg(
            F.collect_set(F.struct("kind", "entity", "attempt")).alias(fixes))
        given = docs.join(by_text, docs[id_col].eqNullSafe(by_text[f"{fixes}_id"]), "left").drop(f"{fixes}_id")
    at = docs.columns.index(text_col)
    schema = docs.select([F.col(f"`{c}`") for c in docs.columns]).schema
    if count_col:
        schema = schema.add(count_col, "long")

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            out = [
                (None, 0) if t is None else replace_mentions(t, secret, {(f["kind"], f["entity"]): f["attempt"] for f in a or ()})
                for t, a in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True)
            ]
            columns = batch.columns[:-1]
            columns[at] = pa.array([t for t, _ in out], pa.string())
            if count_col:
                columns.append(pa.array([n for _, n in out], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return given.mapInArrow(replaced, schema)


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data, and how many mentions were replaced."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), surrogate_key(spark), count_col="n_replaced")
