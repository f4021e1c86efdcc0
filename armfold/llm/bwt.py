"""Burrows-Wheeler transforms of string collections, merged without sorting again.

Each string ends in a mark of its own, which comes before all bytes and is equal to no other.
The transforms hold the two symbols before each suffix, so that a merge takes half the turns.
"""

from __future__ import annotations

import numpy as np

SYMBOLS_PER_KEY = 7


class Transform:
    """The suffixes of some strings in order, and what comes before each one.

    ``codes`` maps each byte to a small number from 1 on.  ``before`` is the pair of symbols
    before a suffix, or 0 where fewer than two are left of it, and ``back`` the row of the suffix
    that begins with that pair.  ``short`` has the rows of the suffixes without two bytes of
    their own, and ``short_pairs`` what they begin with.
    """

    def __init__(self, strings: list[bytes], codes: np.ndarray):
        data = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8)
        sizes = np.array([len(s) for s in strings]) + 1
        marks = np.cumsum(sizes) - 1
        symbols = codes[data]
        symbols[marks] = 0
        ends = np.repeat(marks, sizes)
        place = np.arange(len(data))
        self.order = sorted_suffixes(symbols, ends)
        pairs = symbols * np.int64(256) + np.r_[symbols[1:], 0]
        pairs[marks] = 0
        before = np.where(place - np.repeat(marks - sizes + 1, sizes) >= 2, pairs[np.maximum(place - 2, 0)], 0)
        self.before = before[self.order].astype(np.uint16)
        row = np.empty(len(data), dtype=np.int32)
        row[self.order] = place
        self.back = row[np.maximum(self.order - 2, 0)]
        self.short = np.flatnonzero((ends - place)[self.order] < 2)
        self.short_pairs = pairs[self.order[self.short]].astype(np.uint16)


def sorted_suffixes(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, found by doubling the length that is compared.

    ``ends`` says where the string around each position ends; equal suffixes keep their order.
    """
    n = len(symbols)
    place = np.arange(n)
    key = np.zeros(n, dtype=np.int64)
    for ahead in range(SYMBOLS_PER_KEY):
        at = place + ahead
        key = key << 8 | np.where(at <= ends, symbols[np.minimum(at, n - 1)], 0)
    known = SYMBOLS_PER_KEY
    while True:
        order = np.argsort(key, kind="stable")
        new = np.r_[True, key[order[1:]] != key[order[:-1]]]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new)
        if known > (ends - place).max() or new.all():
            return order
        at = place + known
        key = rank * (n + 1) + np.where(at <= ends, rank[np.minimum(at, n - 1)], 0)
        known *= 2


def byte_codes(strings: list[bytes]) -> np.ndarray:
    """Small numbers from 1 on for the bytes that occur, in order.

    UTF-8 text never holds the bytes from 0xF8 on, so 255 numbers are enough.
    """
    seen = np.bincount(np.frombuffer(b"".join(strings), dtype=np.uint8), minlength=256) > 0
    if seen.all():
        raise ValueError("the strings are not UTF-8 text: all 256 bytes occur")
    return np.cumsum(seen)


def repeated_intervals(parts: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes that share their first ``depth`` symbols, an even number, with another one.

    Merges the transforms by refining how their rows interleave.  At first all rows of one
    part precede those of the next.  Each turn deals the rows out by the pair of symbols
    before them, which sorts the interleaving by two symbols more; where neighbours were told
    apart before, or get different pairs, a common prefix ends.  Returns, for each suffix
    found, a number for its interval, its part and its position in that part's strings.
    """
    sizes = np.array([len(p.order) for p in parts])
    first = np.cumsum(sizes) - sizes
    before = np.concatenate([p.before for p in parts])
    back = np.concatenate([p.back + at for p, at in zip(parts, first)]).astype(np.int32)
    # Suffixes of less than two bytes come from no other row; each is different from all others.
    short = np.concatenate([p.short + at for p, at in zip(parts, first)]).astype(np.int32)
    short_pairs = np.concatenate([p.short_pairs for p in parts])
    short_interval = -1 - np.arange(len(short), dtype=np.int32)
    woven, interval = np.arange(len(before), dtype=np.int32), np.zeros(len(before), dtype=np.int32)
    for _ in range(depth // 2):
        pair = before[woven]
        inner = np.flatnonzero(pair)
        key = np.concatenate([short_pairs, pair[inner]])
        source = np.argsort(key, kind="stable")
        key, was = key[source], np.concatenate([short_interval, interval[inner]])[source]
        new = np.r_[True, (key[1:] != key[:-1]) | (was[1:] != was[:-1])]
        woven = np.concatenate([short, back[woven[inner]]])[source]
        interval = np.cumsum(new, dtype=np.int32)
        if new.all():
            break
    shared = np.flatnonzero(np.bincount(interval)[interval] > 1)
    row = woven[shared]
    part = np.searchsorted(first, row, side="right") - 1
    return interval[shared], part, np.concatenate([p.order for p in parts])[row]
