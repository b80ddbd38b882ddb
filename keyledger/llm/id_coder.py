"""A range coder for token ids, adaptive and context mixing, in independent checksummed blocks.

Each id is predicted from three orders of context: the id that last followed
the two ids before it, the id that last followed the one before it, and how
often each id occurred in the block. The first two predictions get a share of
the coder's range that follows how often they were right; the frequencies
share the rest. All that is learned is forgotten at the end of a block, so any
block can be decoded alone.

A block is cut into thousands of lanes of equal length. Every step codes one
id of each lane with array operations, and all lanes share what is learned. The
predictions are brought up to date after 1, 2, 4 and so on steps, then every
``REFRESH`` steps, so that they stay small enough for a processor's cache and
are prepared for many steps at once.

A block is: ids, lanes, distinct ids, ids stored as wide gaps, code words and
the CRC-32 of its ids (unsigned 32-bit integers), its distinct ids as gaps
(one byte each, 255 for a gap in the list of wide ones), the wide gaps (32
bits each), the code words of each lane (32 bits each), and the code words
(16 bits each), all little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 1 << 22
LANES = 4_096  # at most; a lane holds at least LANE_IDS ids if the block does
LANE_IDS = 256
REFRESH = 64
PAIRS = 1 << 16  # remembered contexts of two ids
LOW = (1 << 48) - 1
HEADER = np.dtype([(name, "<u4") for name in ("ids", "lanes", "distinct", "wide", "words", "crc")])


class Model:
    """Predictions for the next id of every lane; ids are places in the block's list of distinct ids.

    The range has ``1 << bits`` parts: first those of the prediction from two
    ids, then from one, then one or more for each id by its frequency.
    """

    def __init__(self, distinct: int):
        self.bits = max(16, distinct.bit_length() + 4)
        self.counts = np.zeros(distinct, np.int64)
        self.after_one = np.zeros(distinct, np.int32)
        self.after_two = np.zeros(PAIRS, np.int32)
        self.right_two = self.right_one = self.seen = 0
        self.refresh()

    def refresh(self) -> None:
        whole, n = 1 << self.bits, len(self.counts)
        most = whole * 7 // 8  # the rest is left to the frequencies
        share = [max(whole >> 10, most * right // max(self.seen, 1)) for right in (self.right_two, self.right_one)]
        self.two_share, self.taken = share[0], sum(share)
        upto = np.cumsum(self.counts) if self.seen else np.arange(1, n + 1)
        ends = self.taken + np.arange(1, n + 1) + upto * (whole - self.taken - n) // int(upto[-1])
        self.length = np.diff(ends, prepend=self.taken)
        self.start = ends - self.length
        self.at = np.repeat(np.arange(n, dtype=np.int32), self.length)  # the id of each part after those taken

    def predict(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.after_two[self._pair(before, last)], self.after_one[last]

    def _pair(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (last * 40_503 + before * 10_007) & (PAIRS - 1)

    def place(self, x: np.ndarray, two: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the part of the range that stands for each id."""
        is_two, is_one = x == two, x == one
        start = np.where(is_two, 0, np.where(is_one, self.two_share, self.start[x]))
        length = np.where(is_two | is_one, is_two * self.two_share + is_one * (self.taken - self.two_share), self.length[x])
        return start, length

    def find(self, part: np.ndarray, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        """The id whose part of the range holds ``part``."""
        x = self.at[np.maximum(part - self.taken, 0)]
        return np.where(part < self.two_share, two, np.where(part < self.taken, one, x))

    def learn(self, ids: np.ndarray) -> None:
        """Learn from steps of all lanes; the first two rows are only context."""
        before, last, x = ids[:-2].ravel(), ids[1:-1].ravel(), ids[2:].ravel()
        two, one = self.predict(before, last)
        self.right_two += int(np.count_nonzero(x == two))
        self.right_one += int(np.count_nonzero((x == one) & (x != two)))
        self.seen += len(x)
        self.counts += np.bincount(x, minlength=len(self.counts))
        for table, context in ((self.after_two, self._pair(before, last)), (self.after_one, last)):
            latest = np.full(len(table), -1)
            np.maximum.at(latest, context, np.arange(len(x)))
            known = latest >= 0
            table[known] = x[latest[known]]
        self.refresh()


def _stretches(steps: int) -> Iterator[tuple[int, int]]:
    """First and last step (exclusive) between two refreshes."""
    start = 0
    while start < steps:
        end = min(steps, start + max(1, min(start, REFRESH)))
        yield start, end
        start = end


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and the place of each id among them."""
    top = int(ids.max())
    if top >= 1 << 22:
        return np.unique(ids, return_inverse=True)
    seen = np.zeros(top + 1, bool)
    seen[ids] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[ids]


def _encode_block(ids: np.ndarray) -> bytes:
    n = max(1, min(LANES, len(ids) // LANE_IDS))
    steps = -(-len(ids) // n)
    distinct, numbers = _numbered(ids)
    places = np.zeros((steps + 2, n), np.int64)  # two rows of context before the first step
    places[2:] = np.pad(numbers, (0, n * steps - len(ids))).reshape(n, steps).T
    model = Model(len(distinct))
    low, span = np.zeros(n, np.int64), np.full(n, LOW)
    words, used = np.zeros((n, 2 * steps + 4), np.int32), np.zeros(n, np.int64)

    def put(lanes: np.ndarray) -> None:
        at, value = used[lanes] + 1, low[lanes]
        words[lanes, at] = value >> 32
        low[lanes] = (value & 0xFFFF_FFFF) << 16
        used[lanes] = at

    for a, b in _stretches(steps):
        x = places[a + 2 : b + 2]
        starts, lengths = model.place(x, *model.predict(places[a:b], places[a + 1 : b + 1]))
        for start, length in zip(starts, lengths, strict=True):
            part = span >> model.bits
            low += part * start
            span = part * length
            over = np.flatnonzero(low > LOW)
            if len(over):
                words[over, used[over]] += 1  # carried on below
                low[over] &= LOW
            while len(small := np.flatnonzero(span < 1 << 32)):
                put(small)
                span[small] <<= 16
        model.learn(places[a : b + 2])
    for _ in range(3):
        put(np.arange(n))
    while (words >> 16).any():
        carry = words >> 16
        words &= 0xFFFF
        words[:, :-1] += carry[:, 1:]
    gaps = np.diff(distinct.astype(np.int64), prepend=0)
    wide = gaps[gaps >= 255]
    code = words[:, 1:][np.arange(words.shape[1] - 1) < used[:, None]]
    head = np.array([(len(ids), n, len(distinct), len(wide), len(code), zlib.crc32(ids.tobytes()))], HEADER)
    return b"".join([head.tobytes(), np.minimum(gaps, 255).astype("u1").tobytes(), wide.astype("<u4").tobytes(),
                     used.astype("<u4").tobytes(), code.astype("<u2").tobytes()])


def encode_blocks(ids: np.ndarray) -> bytes:
    """Ids (unsigned, 32 bits) as a run of blocks."""
    ids = np.ascontiguousarray(ids, "<u4")
    return b"".join(_encode_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS))


def _decode_block(size: int, distinct: np.ndarray, used: np.ndarray, code_words: np.ndarray) -> np.ndarray:
    n = len(used)
    steps = -(-size // n)
    model = Model(len(distinct))
    words = np.concatenate([code_words.astype(np.int64), np.zeros(1, np.int64)])
    at = np.cumsum(used) - used
    code = words[at] << 32 | words[at + 1] << 16 | words[at + 2]
    at += 3
    span = np.full(n, LOW)
    places = np.zeros((steps + 2, n), np.int64)
    for a, b in _stretches(steps):
        for step in range(a, b):
            two, one = model.predict(places[step], places[step + 1])
            part = span >> model.bits
            x = model.find(np.minimum(code // part, (1 << model.bits) - 1), two, one)
            start, length = model.place(x, two, one)
            code -= part * start
            span = part * length
            while len(small := np.flatnonzero(span < 1 << 32)):
                here = at[small]
                code[small] = code[small] << 16 | words[here]
                span[small] <<= 16
                at[small] = here + 1
            places[step + 2] = x
        model.learn(places[a : b + 2])
    return distinct[places[2:].T.ravel()[:size]]


def decode_blocks(data: bytes) -> np.ndarray:
    """The ids of a run of blocks; an error if a block does not match its checksum."""
    out, at = [], 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, n, at)
        at += values.nbytes
        return values

    while at < len(data):
        size, lanes, distinct, wide, words, crc = map(int, take(HEADER, 1)[0])
        gaps = take("u1", distinct).astype(np.int64)
        gaps[gaps == 255] = take("<u4", wide)
        used = take("<u4", lanes).astype(np.int64)
        ids = _decode_block(size, np.cumsum(gaps).astype("<u4"), used, take("<u2", words))
        if zlib.crc32(ids.tobytes()) != crc:
            raise ValueError("a block of token ids does not match its checksum")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, "<u4")
