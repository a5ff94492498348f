"""Simple-8b coding of unsigned integers into 64-bit words, vectorised over blocks.

A word holds a 4-bit selector and 60 bits of equally wide values, so small ids share a
word. A value over 60 bits is escaped: selector 15, then the value in a word of its own.
Values are coded in blocks of ``BLOCK``; the offset of each block's first word is kept, so
blocks can be decoded independently and all at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word and bits of each, by selector.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTH = 60 // PER_WORD
ESCAPE = 15


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each row and position, the selector that takes most of the values from there on."""
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)  # rounding may only add a bit above 53
    found = np.full(values.shape, ESCAPE, np.uint8)
    widest = {1: bits}  # the most bits among so many values from a position on
    reach = 1
    while reach < 60:
        wide = widest[reach].copy()
        np.maximum(wide[:, :-reach], widest[reach][:, reach:], out=wide[:, :-reach])
        reach *= 2
        widest[reach] = wide
    for s in range(len(PER_WORD) - 1, -1, -1):
        n = int(PER_WORD[s])
        half = 1 << (n.bit_length() - 1)
        wide = widest[half]
        if n > half:
            wide = wide.copy()
            np.maximum(wide[:, :half - n], widest[half][:, n - half:], out=wide[:, :half - n])
        found[wide <= WIDTH[s]] = s
    return found


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and the offset of each block's first word."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    rows = -(-n // BLOCK)
    padded = np.zeros((rows, BLOCK), np.uint64)
    padded.reshape(-1)[:n] = values
    selectors = _selectors(padded)
    takes = np.ones(16, np.int64)
    takes[:len(PER_WORD)] = PER_WORD
    ends = np.full(rows, BLOCK)
    ends[-1] = n - (rows - 1) * BLOCK

    live, at, opens = np.arange(rows), np.zeros(rows, np.int64), np.zeros(rows * BLOCK, bool)
    while len(live):  # one word of every unfinished block at a time
        opens[live * BLOCK + at] = True
        at = at + takes[selectors[live, at]]
        keep = at < ends[live]
        live, at = live[keep], at[keep]
    starts = np.flatnonzero(opens)
    chosen = selectors.reshape(-1)[starts]
    place = np.arange(len(starts)) + np.concatenate(([0], np.cumsum(chosen == ESCAPE)[:-1]))
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    # Zeros follow each block, where a word reaches beyond its end.
    flat = np.pad(padded, ((0, 0), (0, int(PER_WORD[0])))).reshape(-1)
    sources = starts + starts // BLOCK * int(PER_WORD[0])
    for s in np.unique(chosen):
        mine = chosen == s
        word = np.full(int(mine.sum()), int(s) << 60, np.uint64)
        if s == ESCAPE:
            words[place[mine] + 1] = flat[sources[mine]]
        else:
            first = sources[mine]
            for k in range(PER_WORD[s]):
                word |= flat[first + k] << np.uint64(k * WIDTH[s])
        words[place[mine]] = word
    first = np.searchsorted(starts, np.arange(rows) * BLOCK)
    return words, place[first].astype(np.uint32)


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of the blocks whose first words stand at ``offsets``."""
    out = np.zeros(n, np.uint64)
    if not n:
        return out
    chosen = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(chosen == ESCAPE):  # a raw word may itself look like an escape
        raw[i + 1:i + 2] |= not raw[i]
    heads = np.flatnonzero(~raw)
    chosen = chosen[heads]
    takes = np.ones(16, np.int64)
    takes[:len(PER_WORD)] = PER_WORD
    total = np.concatenate(([0], np.cumsum(takes[chosen])))[:-1]
    first = np.searchsorted(heads, offsets)
    block = np.searchsorted(first, np.arange(len(heads)), side="right") - 1
    local = total - total[first][block]
    ends = np.minimum(BLOCK, n - np.arange(len(offsets)) * BLOCK)[block]
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            out[block[mine] * BLOCK + local[mine]] = words[heads[mine] + 1]
            continue
        mask, held = np.uint64((1 << int(WIDTH[s])) - 1), words[heads[mine]]
        for k in range(PER_WORD[s]):
            inside = local[mine] + k < ends[mine]
            out[(block[mine] * BLOCK + local[mine] + k)[inside]] = ((held >> np.uint64(k * WIDTH[s])) & mask)[inside]
    return out
