"""Merging of sorted runs with a tournament tree of losers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any


def merge_runs(runs: Sequence[Sequence[Any]]) -> Iterator[Any]:
    """All items of the sorted ``runs`` in order; equal items come in the order of their runs.

    Inner nodes remember the loser of their match, so the next item costs one
    match on each level above the run that won last.
    """
    size = max(1, len(runs))
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources] or [None]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return heads[a] < heads[b] or (heads[a] == heads[b] and a < b)

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
