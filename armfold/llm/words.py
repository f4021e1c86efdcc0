"""Hashes of all words of many texts at once.

Words are runs of letters and digits, case ignored.  They are hashed with array
arithmetic over the bytes of a block of texts, which is some ten times faster than a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_CHARS = 1 << 19
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Where ranges of code points begin and end (exclusive), in order.
UNSPACED = np.array([0x0E00, 0x1000, 0x1000, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3008, 0x3040, 0x3100, 0x31F0, 0x3200,
                     0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000])
UNSPACED_MARKS = np.array([0x0E2F, 0x0E30, 0x0E5A, 0x0E5C, 0x0F04, 0x0F15, 0x104A, 0x1050, 0x17D4, 0x17DB, 0x3000, 0x3005,
                           0x3008, 0x3021, 0x3030, 0x3031, 0x30A0, 0x30A1, 0x30FB, 0x30FC, 0xFE10, 0xFE20, 0xFE30, 0xFE70,
                           0xFF00, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """``hashes`` of all words in order, the ``clause`` each lies in, and ``counts`` per text."""

    hashes: np.ndarray
    clause: np.ndarray
    counts: np.ndarray


def _runs(texts: list[str | None]) -> Iterator[tuple[int, str]]:
    """Every text with its row, long ones cut at spaces."""
    for row, text in enumerate(texts):
        start, text = 0, text or ""
        while len(text) - start > BLOCK_CHARS:
            stop = text.rfind(" ", start + 1, start + BLOCK_CHARS)
            stop = stop if stop > 0 else start + BLOCK_CHARS
            yield row, text[start:stop]
            start = stop
        yield row, text[start:]


def unspaced_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of scripts that put no spaces between words, such as Chinese, Japanese and Thai.

    Returns where they begin in UTF-8 data, where they end, and where their punctuation begins.
    """
    at = np.flatnonzero(data >= 0xE0)
    lead, wide = data[at].astype(np.int64), data[at] >= 0xF0
    code = np.where(wide, lead & 7, lead & 15)
    for k in (1, 2):
        code = code << 6 | data[at + k] & 63
    code = np.where(wide, code << 6 | data[np.minimum(at + 3, len(data) - 1)] & 63, code)
    is_mark = np.searchsorted(UNSPACED_MARKS, code, side="right") % 2 == 1
    is_own = (np.searchsorted(UNSPACED, code, side="right") % 2 == 1) & ~is_mark
    return at[is_own], (at + 3 + wide)[is_own], at[is_mark]


def words_of(texts: list[str | None], by_character: bool = False) -> Words:
    """The words of each text; null counts as empty.

    With ``by_character`` each character of a script without spaces is a word, and the
    punctuation of these scripts separates words.
    """
    byte = np.arange(256)
    letter = ((byte >= 48) & (byte < 58)) | ((byte >= 97) & (byte < 123)) | (byte >= 128)
    value = np.where(letter, mixed((byte.astype(np.uint64) + np.uint64(1)) * GOLDEN), np.uint64(0))
    power = np.cumprod(np.full(256, GOLDEN | np.uint64(1)))
    ends_clause = np.isin(byte, np.frombuffer(b"\n.!?;:", dtype=np.uint8))
    counts = np.zeros(len(texts), dtype=np.int64)
    hashes, clauses, clause_base = [], [], 0
    block: list[tuple[int, str]] = []
    size = 0

    def flush() -> None:
        nonlocal clause_base
        parts = [text.lower().encode() for _, text in block]
        data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
        inside = letter[data]
        quotes = np.flatnonzero(data == 0xE2)      # general punctuation such as curly quotes
        quotes = quotes[data[np.minimum(quotes + 1, len(data) - 1)] == 0x80]
        for k in range(3):
            inside[quotes + k] = False
        new = np.zeros(len(data), dtype=bool)
        if by_character:
            begins, ends, marks = unspaced_characters(data)
            new[begins] = new[ends] = True
            for k in range(3):
                inside[marks + k] = False
        starts = np.flatnonzero(inside & (new | ~np.r_[False, inside[:-1]]))
        clause = np.cumsum(ends_clause[data])
        if len(starts):
            place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
            terms = np.where(inside, value[data] * power[place & 255], np.uint64(0))
            hashes.append(mixed(np.add.reduceat(terms, starts)))
            clauses.append(clause[starts] + clause_base)
            borders = np.cumsum([len(p) + 1 for p in parts])
            np.add.at(counts, [row for row, _ in block],
                      np.diff(np.r_[0, np.searchsorted(starts, borders)]))
        clause_base += int(clause[-1])

    for item in _runs(texts):
        if block and size + len(item[1]) > BLOCK_CHARS:
            flush()
            block, size = [], 0
        block.append(item)
        size += len(item[1]) + 1
    if block:
        flush()
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), counts)
    return Words(np.concatenate(hashes), np.concatenate(clauses), counts)
