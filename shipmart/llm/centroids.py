"""Sums over all subtrees of a forest by centroid decomposition.

A component is split at its centroid, the deepest node that still carries half of
its weight, so a long chain takes as few rounds as a bush. What lies below the
centroid belongs to it and to every node on its way up to the component's top;
the components that are left are then split in the same way.
"""

from __future__ import annotations

import numpy as np


def _tops(parent: np.ndarray) -> np.ndarray:
    """The topmost ancestor of each node, itself included."""
    top = np.where(parent < 0, np.arange(len(parent)), parent)
    while (top[top] != top).any():
        top = top[top]
    return top


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node the sum of the ``values`` rows of its subtree, its own included.

    ``parent`` has each node's parent by position, -1 for a top. ``weight`` is a
    positive number that no node has less of than its children together.
    """
    parent, weight, sums = parent.copy(), weight.copy(), np.zeros_like(values)
    alive, top = np.ones(len(parent), bool), _tops(parent)
    while alive.any():
        heavy = np.flatnonzero(alive & (2 * weight >= weight[top]))
        heavy = heavy[np.lexsort((weight[heavy], top[heavy]))]
        centres = heavy[np.r_[True, top[heavy][1:] != top[heavy][:-1]]]
        is_centre = np.zeros(len(parent), bool)
        is_centre[centres] = True
        alive[centres] = False
        below = np.flatnonzero(alive & (parent >= 0) & is_centre[parent])
        above, parent[centres] = parent[centres], -1
        over, parent[below] = parent[below], -1
        top = _tops(parent)
        totals = np.zeros_like(values)
        np.add.at(totals, top[alive], values[alive])
        reached = values.copy()
        np.add.at(reached, over, totals[below])
        sums[centres] += reached[centres]
        while len(above := above[(on := above >= 0)]):
            centres = centres[on]
            sums[above] += reached[centres]
            weight[above] -= weight[centres]
            above = parent[above]
    return sums
