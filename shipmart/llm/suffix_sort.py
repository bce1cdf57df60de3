"""Suffix order by hash comparison.

Two suffixes are compared through their longest common extension, found by
binary search over prefix polynomial hashes, so a comparison costs the logarithm
of its length. All groups are merge-sorted at once: each level finds the place of
every suffix in its neighbour run by binary search. The hashes only guide the
sort; the common extensions of neighbours are checked against the bytes.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)


class PrefixHashes:
    """Prefix hashes of ``data``: substrings compare equal in constant time."""

    def __init__(self, data: np.ndarray):
        self.data = np.append(data, np.uint8(0))
        powers = np.full(len(data) + 1, _BASE)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def same(self, i: np.ndarray, j: np.ndarray, length: np.ndarray) -> np.ndarray:
        last = len(self.powers) - 1
        left, right = self.sums[i + length] - self.sums[i], self.sums[j + length] - self.sums[j]
        return left * self.powers[last - i] == right * self.powers[last - j]

    def common(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The length of the longest common extension of i and j, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        for _ in range(int(most.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            same = self.same(i, j, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _common_bytes(data: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """As ``PrefixHashes.common``, from the bytes themselves."""
    out = np.zeros(len(most), np.int64)
    for part in range(0, len(most), 4096):
        at = slice(part, part + 4096)
        steps = np.arange(int(most[at].max(initial=0)) + 1)
        inside = steps < most[at, None]
        left, right = (np.where(inside, data[np.minimum(x[at, None] + steps, len(data) - 1)], 0) for x in (i, j))
        out[at] = ((left != right) | ~inside).argmax(1)
    return out


def suffix_order(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[start:start + length]`` inside each group.

    ``groups`` must be ascending. Returns the order, and for each place the
    bytes that its suffix shares with the one before, -1 at a group's first.
    """
    hashes, n = PrefixHashes(data), len(starts)
    firsts = np.searchsorted(groups, groups)
    sizes = np.searchsorted(groups, groups, "right") - firsts
    order, places = np.arange(n), np.arange(n)

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b; the earlier row wins a tie."""
        most = np.minimum(lengths[a], lengths[b])
        shared = hashes.common(starts[a], starts[b], most)
        x, y = (np.where(shared < lengths[s], hashes.data[np.minimum(starts[s] + shared, len(data))].astype(np.int64), -1) for s in (a, b))
        return (x < y) | ((x == y) & (a < b))

    width = 1
    while width < sizes.max(initial=0):
        live = np.flatnonzero(sizes > width)
        first, local = firsts[live], live - firsts[live]
        run = local // width
        end = first + sizes[live]
        sibling = np.minimum(first + (run ^ 1) * width, end)
        low, high = sibling.copy(), np.minimum(sibling + width, end)
        own = order[live]
        while (open_ := low < high).any():
            at = np.flatnonzero(open_)
            middle = (low[at] + high[at]) // 2
            less = before(order[middle], own[at])
            low[at], high[at] = np.where(less, middle + 1, low[at]), np.where(less, high[at], middle)
        places = first + run // 2 * 2 * width + local % width + low - sibling
        order[places] = own
        width *= 2

    previous = np.roll(order, 1)
    most = np.minimum(lengths[order], lengths[previous])
    inner = firsts != np.arange(n)
    shared = np.where(inner, hashes.common(starts[order], starts[previous], most), 0)
    true = np.where(inner, _common_bytes(data, starts[order], starts[previous], most), 0)
    if (shared != true).any():  # a hash collision: sort the bytes themselves
        text = data.tobytes()
        order = np.array(sorted(range(n), key=lambda k: (groups[k], text[starts[k]:starts[k] + lengths[k]])), np.int64)
        previous = np.roll(order, 1)
        true = _common_bytes(data, starts[order], starts[previous], np.minimum(lengths[order], lengths[previous]))
    return order, np.where(inner, true, -1)
