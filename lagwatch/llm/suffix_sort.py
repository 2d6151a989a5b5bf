"""Sorting many suffixes at once by their first bytes, with hashes instead of scans.

A polynomial hash of every prefix lets two suffixes be compared in a number of
steps that grows with the logarithm of their length: a binary search finds how
far they agree, and the next byte decides.  All comparisons of a merge step run
as one array operation over all groups of suffixes.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(of: np.uint64, count: int) -> np.ndarray:
    """``of`` to the powers 0, 1, 2, ... modulo 2**64."""
    steps = np.full(count, of, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class HashedTexts:
    """Byte strings laid end to end, with the hash of any part in constant time."""

    def __init__(self, texts: list[bytes], reach: int):
        self.reach = reach
        self.data = np.frombuffer(b"".join(texts) + bytes(reach), dtype=np.uint8)
        lengths = np.array([*map(len, texts), reach])
        self.begins = np.cumsum(lengths) - lengths
        self.local = np.arange(len(self.data)) - np.repeat(self.begins, lengths)
        longest = int(lengths.max()) + 1
        self.back = powers(INVERSE, longest)
        self.sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data + np.uint64(1)) * powers(BASE, longest)[self.local], out=self.sums[1:])

    def common(self, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """How many bytes, up to ``reach``, agree from positions ``p`` and ``q`` on."""
        from_p, from_q = self.sums[p], self.sums[q]
        scale_p, scale_q = self.back[self.local[p]], self.back[self.local[q]]
        agree = np.zeros(len(p), dtype=np.int64)
        step = 1 << (self.reach.bit_length() - 1)
        while step:
            trial = np.minimum(agree + step, self.reach)
            same = (self.sums[p + trial] - from_p) * scale_p == (self.sums[q + trial] - from_q) * scale_q
            agree = np.where(same, trial, agree)
            step >>= 1
        return agree

    def compare(self, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix at ``p`` comes before, with or after the one at ``q``."""
        agree = self.common(p, q)
        order = np.sign(self.data[np.minimum(p + agree, len(self.data) - 1)].astype(int) - self.data[np.minimum(q + agree, len(self.data) - 1)])
        return np.where(agree >= self.reach, 0, order)

    def equal(self, p: np.ndarray, q: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
        """Whether ``reach`` bytes are really the same, byte by byte: settles hash collisions."""
        views = np.lib.stride_tricks.sliding_window_view(self.data, self.reach)
        parts = range(0, len(p), at_once)
        return np.concatenate([(views[p[i : i + at_once]] == views[q[i : i + at_once]]).all(axis=1) for i in parts] or [np.zeros(0, dtype=bool)])


def sort_suffixes(texts: HashedTexts, positions: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of ``positions`` by suffix within each group; ``group`` must be sorted.

    A merge sort from the bottom up.  The place of a suffix in the merged run is
    its place in its own run plus the number of suffixes before it in the other,
    which a binary search finds.
    """
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    base, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(group)) - base
    order = np.arange(len(group))
    width = 1
    while width < sizes.max():
        run = place // width
        other = (run ^ 1) * width
        low, high = np.minimum(other, size), np.minimum(other + width, size)
        begin, left = low.copy(), run % 2 == 0
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            there = texts.compare(positions[order[base[open_] + middle]], positions[order[open_]])
            before = (there < 0) | ((there == 0) & ~left[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        merged = (run & ~1) * width + (place - run * width) + (low - begin)
        sorted_ = np.empty_like(order)
        sorted_[base + merged] = order
        order = sorted_
        width *= 2
    return order


def repeated(texts: HashedTexts, positions: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which suffixes share their first ``reach`` bytes with another one of their group."""
    found = np.zeros(len(positions), dtype=bool)
    if len(positions) > 1:
        order = sort_suffixes(texts, positions, group)
        first, second = order[:-1], order[1:]
        close = np.flatnonzero(group[first] == group[second])
        close = close[texts.common(positions[first[close]], positions[second[close]]) >= texts.reach]
        close = close[texts.equal(positions[first[close]], positions[second[close]])]
        found[first[close]] = found[second[close]] = True
    return found
