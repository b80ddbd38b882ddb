"""Sets of hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20_240_229)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
STEP = _random.integers(1, 2**63, dtype=np.uint64) | np.uint64(1)
PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin (one more entry at the end).

    Words are runs of anything but ASCII white space; A-Z count as a-z.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8)
    text_at = np.cumsum([1] + [len(r) + 1 for r in raw])
    letter = np.flatnonzero(~SPACE[data])
    if not len(letter):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = np.flatnonzero(np.diff(letter, prepend=-1) > 1)  # index in `letter` where each word starts
    length = np.diff(first, append=len(letter))
    in_word = np.arange(len(letter)) - np.repeat(first, length)
    powers = np.cumprod(np.full(length.max(), STEP))
    words = mix(np.add.reduceat(BYTE_VALUES[LOWER[data[letter]]] * powers[in_word], first))
    return words, np.searchsorted(letter[first], text_at)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has one shingle, its whole sequence of words; a text
    without words has none.
    """
    words, at = word_hashes(texts)
    n = max(0, len(words) - size + 1)
    shingles = mix(sum((words[i : n + i] * PLACES[i] for i in range(size)), np.zeros(n, np.uint64)))
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= size:
            s = np.sort(shingles[a : b - size + 1])
            sets.append(s[np.append(True, s[1:] != s[:-1])])
        elif b > a:
            sets.append(mix((words[a:b] * PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
