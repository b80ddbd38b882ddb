"""Trie of shared conversation beginnings, with what each shared beginning saves.

A turn is known by an id of fixed width, so a conversation is a byte string
and the trie an adaptive radix tree: a branching grows from a short list over
an index to a full table, and bytes without a branching are not stored as
nodes. Only depths at which a turn ends are nodes of the result.

The byte strings are sorted into ranges and each task builds the tree of its
range, so any beginning may be shared by any number of conversations. Nodes on
the first and last string of a range can go on in the next range; these few
are summed up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.inputs import stored
from keyledger.operators.keyed import partitions_for
from keyledger.session import new_run_dir

TURN_BYTES = 16  # length of the text (4 bytes, big-endian), then 12 bytes of a digest of role and text
SMALL, MEDIUM = 16, 48  # most branches of a list and of an index
BLOCK_BITS = 12  # this many bits of a conversation's id number it within a block of ids
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Node:
    """A place where keys end or part: all keys below it begin with ``key[:upto]``."""

    __slots__ = ("key", "upto", "labels", "kids", "ends", "start", "above", "n", "conv", "tops", "leaves", "saved")

    def __init__(self, key: bytes, upto: int, ends: tuple[int, int, str] | None = None):
        self.key, self.upto, self.ends = key, upto, ends
        self.labels: bytes | bytearray | None = b""
        self.kids: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.labels is None:
            return self.kids[byte]
        at = self.labels[byte] - 1 if len(self.kids) > SMALL else self.labels.find(byte)
        return self.kids[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        n = len(self.kids)
        if n < SMALL:
            self.labels += bytes([byte])
        elif self.labels is not None:
            if n == SMALL:
                index = bytearray(256)
                for i, b in enumerate(self.labels):
                    index[b] = i + 1
                self.labels = index
            if n == MEDIUM:
                self.kids, self.labels = [self.kids[i - 1] if i else None for i in self.labels], None
            else:
                self.labels[byte] = n + 1
        if self.labels is None:
            self.kids[byte] = node
        else:
            self.kids.append(node)


def insert(root: Node, key: bytes, ends: tuple[int, int, str]) -> None:
    """Add a key with its ``(number of conversations, smallest id, digest of ids)``."""
    node, at = root, 0
    while True:
        here, there = key[at : node.upto], node.key[at : node.upto]
        if here != there:
            n = min(len(here), len(there))
            apart = int.from_bytes(here[:n], "big") ^ int.from_bytes(there[:n], "big")
            cut = at + n - (apart.bit_length() + 7) // 8
            below = Node(node.key, node.upto, node.ends)
            below.labels, below.kids = node.labels, node.kids
            node.upto, node.ends, node.labels, node.kids = cut, None, b"", []
            node.add(below.key[cut], below)
        at = node.upto
        if len(key) == at:
            node.ends = ends
            return
        child = node.child(key[at])
        if child is None:
            node.add(key[at], Node(key, len(key), ends))
            return
        node = child


def _along(root: Node, key: bytes) -> dict[int, list[bytes]]:
    """Names of all beginnings of ``key``, under each node on its way."""
    names, digest = [hashlib.blake2b(digest_size=16)], hashlib.blake2b(digest_size=16)
    for i in range(0, len(key), TURN_BYTES):
        digest.update(key[i : i + TURN_BYTES])
        names.append(digest.copy())
    names = [n.digest() for n in names]
    node, found = root, {id(root): names}
    while node.upto < len(key):
        node = node.child(key[node.upto])
        found[id(node)] = names
    return found


COLUMNS = {
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
    "size": pa.int64(), "name": pa.binary(), "parent_name": pa.binary(), "is_first": pa.bool_(),
}


def tree_nodes(root: Node, first: bytes, last: bytes) -> Iterator[tuple]:
    """A row of ``COLUMNS`` for every depth at which a turn ends.

    Only nodes on the way to the ``first`` and ``last`` key have a name.
    """
    firsts, lasts = _along(root, first), _along(root, last)
    root.start, root.above = -TURN_BYTES, None
    order = [root]
    for node in order:  # grows: parents come before their children
        above = node if node.upto // TURN_BYTES > node.start // TURN_BYTES else node.above
        for kid in node.kids:
            if kid:
                kid.start, kid.above = node.upto, above
                order.append(kid)
    for node in order:
        node.n, node.conv = (node.ends[0], node.ends[1]) if node.ends else (0, None)
        node.tops = node.leaves = node.saved = 0
    rows = []
    for node in reversed(order):
        kids = [kid for kid in node.kids if kid]
        node.n += sum(k.n for k in kids)
        node.conv = min([k.conv for k in kids] + ([] if node.conv is None else [node.conv]), default=None)
        node.tops, node.leaves, node.saved = (sum(getattr(k, a) for k in kids) for a in ("tops", "leaves", "saved"))
        names = firsts.get(id(node)) or lasts.get(id(node))
        top, ends = node.start // TURN_BYTES + 1, node.ends[2] if node.ends else None
        for depth in range(node.upto // TURN_BYTES, top - 1, -1):
            at = (depth - 1) * TURN_BYTES
            size = int.from_bytes(node.key[at : at + 4], "big") if depth else 0
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * size
            rows.append((node, depth, depth == top, node.tops, node.leaves, node.saved, ends, size, names))
            node.tops, ends = 1, None
    for node, depth, is_top, children, leaves, saved, ends, size, names in rows:
        parent = node.above if is_top else node
        above = parent and (firsts.get(id(parent)) or lasts.get(id(parent)))
        yield (node.conv, depth, parent.conv if parent and not above else None, node.n, children, leaves, saved, ends, size,
               names[depth] if names else None, above[depth - 1] if above else None, id(node) in firsts)


def turn_id(role: str | Column, text: str | Column) -> Column:
    """Id of a turn in upper-case hexadecimal digits; null counts as empty."""
    role, text = (F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), F.upper(F.substring(digest, 1, 2 * TURN_BYTES - 8)))


def ordered_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """``conv_id, turns``: the ids of each conversation's turns in order, null first.

    Turns with one number come in the order of their ids. Rows without a
    conversation are left out. Only ids are moved between tasks, never texts.
    """
    turns = rows.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), turn_id(role_col, text_col).alias("id")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["id"].alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one down.

    ``conversations`` has ``conv_id`` (each once) and ``turns`` (see
    :func:`ordered_turns`; null counts as empty). A node's members are the
    conversations that begin with its ``depth`` turns. The result has
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of text
    that the subtree stores once instead of once for each member) and
    ``ends_sha256`` (digest of the ids of members without further turns, in
    ascending order, joined by commas). No conversations give no rows.
    The ids of one conversation's turns must fit in a task.
    """
    key = F.unhex(F.coalesce(F.array_join("turns", ""), F.lit("")))
    # Equal conversations meet in blocks of ids first, so that a key has few rows however many hold it.
    blocks = conversations.select("conv_id", key.alias("key"), F.shiftright("conv_id", BLOCK_BITS).alias("block")).groupBy(
        "key", "block").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    blocks = blocks.select("key", "block", F.size("ids").alias("n"), F.col("ids")[0].alias("conv"),
                           F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, first, last = Node(b"", 0), None, None
        n, conv, digest = 0, None, None
        for batch in batches:
            for key, more, smallest, ids in zip(*[batch.column(c).to_pylist() for c in ("key", "n", "conv", "ids")], strict=True):
                if key != last:
                    if digest:
                        insert(root, last, (n, conv, digest.hexdigest()))
                    n, conv, digest, last = 0, smallest, hashlib.sha256(), key
                    first = key if first is None else first
                digest.update(("," * (n > 0) + ids).encode())
                n += more
        if digest is None:
            return
        insert(root, last, (n, conv, digest.hexdigest()))
        rows = []
        for row in tree_nodes(root, first, last):
            rows.append(row)
            if len(rows) == 20_000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    in_order = blocks.repartitionByRange(partitions_for(blocks), "key").sortWithinPartitions("key", "block")
    types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary", pa.bool_(): "boolean"}
    nodes = in_order.mapInArrow(trees, ", ".join(f"{c} {types[t]}" for c, t in COLUMNS.items()))
    run = new_run_dir(conversations.sparkSession, "prefix-trie")
    nodes = stored(nodes.withColumn("part", F.spark_partition_id()), f"{run}/nodes")

    shared = stored(_joined(nodes.where("name is not null")), f"{run}/shared")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
              F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    whole = nodes.where("name is null")
    below = whole.where("parent_name is not null").select(*shared.columns).union(shared).drop("parent_conv_id")
    parents = shared.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    return whole.where("parent_name is null").select(*result).union(below.join(parents, "parent_name", "left").select(*result))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), COLUMNS.values(), strict=True)], names=list(COLUMNS))


def _joined(edges: DataFrame) -> DataFrame:
    """Named nodes of all ranges, one row for each, as if one task had seen all their conversations.

    Numbers of conversations add up. A node that the range before has too was
    counted twice as a child and in what is stored once; and if it had no
    children there, it was taken for a leaf.
    """
    before = F.lag("n_children").over(Window.partitionBy("name").orderBy("part"))
    edges = edges.withColumn("before", before)
    path = Window.partitionBy("part", "is_first").orderBy(F.desc("depth"))
    deeper = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    again = F.col("before").isNotNull()
    edges = edges.withColumns({
        "n_children": F.col("n_children") - F.coalesce(F.lag(again.cast("long")).over(path), F.lit(0)),
        "n_leaves": F.col("n_leaves") - F.sum(F.coalesce((F.col("before") == 0).cast("long"), F.lit(0))).over(deeper),
        "saved_tokens": F.col("saved_tokens") + F.sum(F.when(again, F.col("size")).otherwise(0)).over(deeper),
    })
    return edges.groupBy("name", "depth", "parent_name").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"))
