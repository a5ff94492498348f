"""Sort all suffixes of a text by induction, with queues on disk, and find what repeats.

Suffixes smaller than both neighbours are sorted first: as substrings by one round of
induction, then, if some are equal, by sorting the string of their ranks the same way. Two
sweeps over the alphabet induce the order of all others. A suffix popped from the queue of its
first character puts the suffix that starts one before it into that one's queue. Each queue
carries positions and the length of the common prefix with the entry before, which follows
from the least such length among the entries popped in between. A queue keeps its blocks in
memory up to a limit and in an unnamed temporary file beyond.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

FAR = np.iinfo(np.int32).max
QUEUE_BYTES = 1 << 25
#: Reduced strings up to this length are sorted by doubling their prefixes in memory.
DIRECT = 1 << 22


class Queue:
    """Blocks of (position, common prefix) pairs, first in, first out."""

    def __init__(self, limit: int) -> None:
        self.limit, self.held, self.size = limit, [], 0
        self.file, self.lengths = None, []

    def put(self, positions: np.ndarray, common: np.ndarray) -> None:
        block = np.stack((positions, common)).astype(np.int64)
        if self.file is None and self.size + block.nbytes > self.limit:
            self.file = tempfile.TemporaryFile()
        if self.file is None:
            self.held.append(block)
            self.size += block.nbytes
        else:
            self.file.write(block.tobytes())
            self.lengths.append(block.shape[1])

    def take(self) -> Iterator[np.ndarray]:
        """All entries put so far, in few large blocks, emptying the queue; more may be put meanwhile."""
        held, file, lengths = self.held, self.file, self.lengths
        self.held, self.size, self.file, self.lengths = [], 0, None, []
        if held:
            yield np.concatenate(held, axis=1)
        if file is not None:
            with file:
                file.seek(0)
                blocks = []
                for n in lengths:
                    blocks.append(np.frombuffer(file.read(16 * n), np.int64).reshape(2, n))
                    if sum(b.nbytes for b in blocks) >= self.limit:
                        yield np.concatenate(blocks, axis=1)
                        blocks = []
                if blocks:
                    yield np.concatenate(blocks, axis=1)


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of symbols that the suffixes at ``a`` and ``b`` have in common, pair by pair."""
    found, left = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(left):
        x, y = a[left] + found[left], b[left] + found[left]
        same = np.maximum(x, y) < len(text)
        same[same] = text[x[same]] == text[y[same]]
        left = left[same]
        found[left] += 1
    return found


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of values[first..last] for each pair, from minima over spans of powers of two."""
    size = last - first + 1
    level = np.frexp(size.astype(np.float64))[1] - 1
    out, spans = np.empty(len(first), values.dtype), values
    for k in range(int(level.max(initial=0)) + 1):
        if k:
            half = 1 << (k - 1)
            spans = np.minimum(spans[:-half], spans[half:])
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(spans[first[at]], spans[last[at] - (1 << k) + 1])
    return out


class Sweep:
    """One pass over the alphabet: pops entries in order and induces those one position before."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, limit: int) -> None:
        self.text, self.wanted = text, wanted  # wanted: the suffixes that this sweep induces
        self.queues: dict[int, Queue] = {}
        self.limit = limit
        self.least = np.full(int(text.max(initial=0)) + 1, -1, np.int64)  # since the last entry put; -1: none yet

    def pop(self, positions: np.ndarray, common: np.ndarray) -> None:
        """Take the next entries in order; ``common`` is each one's common prefix with the entry before."""
        before = positions - 1
        index = np.flatnonzero((positions > 0) & self.wanted[before])
        symbols = self.text[before[index]].astype(np.int64)
        order = np.argsort(symbols, kind="stable")
        index, symbols = index[order], symbols[order]
        new = np.ones(len(index), bool)
        new[1:] = symbols[1:] != symbols[:-1]
        if len(index):
            first = np.where(new, 0, np.concatenate(([0], index[:-1] + 1)))
            carried = _range_minima(common, first, index)
            earlier = self.least[symbols]
            carried = np.where(new, np.where(earlier < 0, -1, np.minimum(carried, earlier)), carried) + 1
        seen = self.least >= 0
        self.least[seen] = np.minimum(self.least[seen], common.min(initial=FAR))
        if len(index):
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(index))
            tail = np.minimum.accumulate(common[::-1])[::-1]
            for a, b in zip(starts, ends, strict=True):
                symbol, last = int(symbols[a]), index[b - 1]
                self.queues.setdefault(symbol, Queue(self.limit)).put(before[index[a:b]], carried[a:b])
                self.least[symbol] = tail[last + 1] if last + 1 < len(common) else FAR

    def drain(self, symbol: int) -> Iterator[np.ndarray]:
        """Pop the queue of ``symbol`` until nothing more is induced into it."""
        while symbol in self.queues:
            for block in self.queues.pop(symbol).take():
                self.pop(block[0], block[1])
                yield block


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, common: np.ndarray, exact: bool,
            limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes given that of the seeds, and each one's common prefix with the one before.

    Unless ``exact``, seeds with equal first symbols count as equal after that symbol, which
    sorts the substrings between seeds.
    """
    def seam(a: int, b: int) -> int:
        return int(common_prefixes(text, np.array([a]), np.array([b]))[0]) if exact else 1

    symbols = np.flatnonzero(np.bincount(text))
    bounds = np.searchsorted(text[seeds], symbols), np.searchsorted(text[seeds], symbols, side="right")
    up, large = Sweep(text, ~small, limit), {}
    for symbol, a, b in zip(symbols.tolist(), *bounds, strict=True):
        blocks = list(up.drain(symbol))
        if blocks:
            large[symbol] = np.concatenate(blocks, axis=1)
        if b > a:
            shared = common[a:b].astype(np.int64)
            shared[0] = seam(large[symbol][0, -1], seeds[a]) if blocks else 0
            up.pop(seeds[a:b], shared)

    down, out = Sweep(text, small, limit), []
    for symbol in symbols[::-1].tolist():
        blocks = list(down.drain(symbol))
        smaller = np.concatenate(blocks, axis=1) if blocks else np.zeros((2, 0), np.int64)
        larger = large.pop(symbol, np.zeros((2, 0), np.int64))
        between = seam(larger[0, -1], smaller[0, -1]) if larger.shape[1] and smaller.shape[1] else 0
        if larger.shape[1]:
            down.pop(larger[0, ::-1], np.append(larger[1, 1:], between)[::-1])
        # Entries of the downward sweep share their prefix with the larger one; turned round, with the smaller.
        turned = np.append(smaller[1, 1:], between)[::-1] if smaller.shape[1] else smaller[1]
        out.append(np.concatenate((larger, np.stack((smaller[0, ::-1], turned))), axis=1))
    whole = np.concatenate([np.array([[len(text) - 1], [0]]), *out[::-1]], axis=1)  # nothing induces the last suffix
    return whole[0], whole[1]


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of ranks."""
    rank, step = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step or None] = rank[step:] + 1 if step < len(rank) else 0
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if rank[order[-1]] == len(rank) - 1:
            return order
        step *= 2


def sort_suffixes(text: np.ndarray, limit: int = QUEUE_BYTES, direct: int = DIRECT) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in order, and each one's common prefix with the one before.

    The last symbol must be 0 and occur nowhere else.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    step = np.sign(text[1:].astype(np.int64) - text[:-1])  # a run of equal symbols goes by what follows it
    decided = np.where(step != 0, np.arange(n - 1), n)
    follows = np.minimum.accumulate(decided[::-1])[::-1]
    small = np.append(step[follows] > 0, True)
    seeds = np.flatnonzero(small & ~np.concatenate(([True], small[:-1])))

    first = seeds[np.argsort(text[seeds], kind="stable")]
    same = np.concatenate(([False], text[first[1:]] == text[first[:-1]])).astype(np.int64)
    order, common = _induce(text, small, first, same, False, limit)
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    length = np.zeros(n, np.int64)
    length[seeds] = np.append(np.diff(seeds) + 1, 1)
    at = np.flatnonzero(is_seed[order])
    ranked = order[at]
    shared = _range_minima(common, np.append(0, at[:-1] + 1), at)
    fresh = shared < np.maximum(length[ranked], np.append(0, length[ranked[:-1]]))
    fresh[0] = False
    names = np.empty(n, np.int64)
    names[ranked] = np.cumsum(fresh)
    if not fresh[1:].all():
        reduced = names[seeds]
        inner = _by_doubling(reduced) if len(reduced) <= direct else sort_suffixes(reduced, limit, direct)[0]
        ranked = seeds[inner]
    shared = np.append(0, common_prefixes(text, ranked[:-1], ranked[1:]))
    return _induce(text, small, ranked, shared, True, limit)
