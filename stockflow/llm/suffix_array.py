"""Suffix arrays by induced sorting, with whole arrays at a time.

A suffix is of type S if it is smaller than the one after it, else of type L.
The leftmost S-type suffixes of their runs are sorted first; one pass over the
buckets of first symbols induces the order of the L-type suffixes from them,
another that of the S-type ones.
"""

from __future__ import annotations

import numpy as np


def s_types(t: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last is not."""
    change = np.flatnonzero(np.diff(t.astype(np.int64)))
    after = np.searchsorted(change, np.arange(len(t)))  # the next place where the symbol changes
    rises = np.append(t[change] < t[change + 1], False)
    return rises[after]


def substring_ranks(t: np.ndarray, small: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each start to the next one, equal for equal
    substrings. Six symbols with their types are compared at a time."""
    coded = np.concatenate([t.astype(np.uint64) * 2 + small + 1, np.zeros(8, np.uint64)])
    ends = np.append(starts[1:], len(t)) + 1
    rank, active, done = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(active):
        at, chunk = starts[active] + done, np.zeros(len(active), np.uint64)
        for i in range(6):
            inside = at + i < ends[active]
            chunk = chunk * np.uint64(1024) + np.where(inside, coded[np.minimum(at + i, len(coded) - 1)], np.uint64(0))
        order = np.lexsort((chunk, rank[active]))
        old, chunk = rank[active][order], chunk[order]
        first = np.append(True, (old[1:] != old[:-1]) | (chunk[1:] != chunk[:-1]))
        group = np.append(True, old[1:] != old[:-1])
        places = np.arange(len(order))
        begin, base = places[first][np.cumsum(first) - 1], places[group][np.cumsum(group) - 1]
        rank[active[order]] = old + begin - base
        alone = np.bincount(np.cumsum(first) - 1)[np.cumsum(first) - 1] == 1
        done += 6
        left = active[order][~alone]
        active = np.sort(left[starts[left] + done < ends[left]])
    return rank


def suffix_order(rank: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a string of ranks: ranks of twice as many
    symbols come from sorting pairs of ranks, until all differ."""
    rank, step = np.unique(rank, return_inverse=True)[1].astype(np.int64), 1
    while True:
        ahead = np.append(rank[step:], np.full(min(step, len(rank)), -1)) + 1
        pair = rank * (len(rank) + 1) + ahead
        order = np.argsort(pair, kind="stable")
        new = np.cumsum(np.append(0, pair[order][1:] != pair[order][:-1]))
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2


class Buckets:
    """Suffixes by first symbol, each bucket filled in order."""

    def __init__(self, t: np.ndarray):
        self.t, self.parts = t, [[] for _ in range(256)]

    def add(self, suffixes: np.ndarray) -> None:
        symbols = self.t[suffixes]
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=256)
        ends = np.cumsum(counts)
        for c in np.flatnonzero(counts):
            self.parts[c].append(suffixes[order[ends[c] - counts[c] : ends[c]]])


def induce(t: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], symbols, first: np.ndarray) -> list[np.ndarray]:
    """Bucket by bucket, put the ``wanted`` predecessors of sorted suffixes behind
    one another. ``seeds`` are the sorted suffixes of the other type."""
    found = Buckets(t)
    if len(first):
        found.add(first)
    out = [np.empty(0, np.int64)] * 256

    def before(suffixes):
        j = suffixes[suffixes > 0] - 1
        return j[wanted[j]]

    for c in symbols:
        done = 0
        while done < len(found.parts[c]):  # a bucket can feed itself, once for each symbol of a run
            front = found.parts[c][done]
            done += 1
            if len(more := before(front)):
                found.add(more)
        if found.parts[c]:
            out[c] = np.concatenate(found.parts[c])
        if len(seeds[c]) and len(more := before(seeds[c])):
            found.add(more)
    return out


def suffix_array(t: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of a byte array, in sorted order. A
    suffix that is a prefix of another comes first."""
    n = len(t)
    if n < 2:
        return np.arange(n)
    small = s_types(t)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ordered = starts[suffix_order(substring_ranks(t, small, starts))] if len(starts) else starts
    by_symbol = Buckets(t)
    by_symbol.add(ordered)
    seeds = [np.concatenate(p) if p else np.empty(0, np.int64) for p in by_symbol.parts]
    # The end of the text is smaller than any symbol and induces the last suffix.
    large = induce(t, ~small, seeds, range(256), np.array([n - 1]))
    rest = induce(t, small, [x[::-1] for x in large], range(255, -1, -1), np.empty(0, np.int64))
    return np.concatenate([x for c in range(256) for x in (large[c], rest[c][::-1])])


def common_prefixes(t: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position in text order, how many symbols its suffix shares with
    the one before it in ``order``. Only where the symbols before the two differ
    is it counted; elsewhere it is one less than a position earlier."""
    n = len(t)
    if not n:
        return np.empty(0, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    own = np.arange(n)
    fresh = (before <= 0) | (own == 0)
    inner = ~fresh
    fresh[inner] = t[own[inner] - 1] != t[before[inner] - 1]
    at = np.flatnonzero(fresh)
    padded = np.concatenate([t, np.zeros(8, t.dtype)]).astype(np.uint64)
    words = np.zeros(n + 1, np.uint64)
    for i in range(8):
        words[:n] |= padded[i : n + i] << np.uint64(8 * i)
    length = np.zeros(n, np.int64)
    active = at[before[at] >= 0]
    while len(active):
        a, b = active + length[active], before[active] + length[active]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        room = np.minimum(n - np.maximum(a, b), 8)
        same = np.full(len(active), 8)
        for i in range(7, -1, -1):
            same[(differ >> np.uint64(8 * i)) & np.uint64(255) != 0] = i
        same = np.minimum(same, room)
        length[active] += same
        active = active[same == 8]
    last = at[np.cumsum(fresh) - 1]
    return np.maximum(length[last] - (own - last), 0)
