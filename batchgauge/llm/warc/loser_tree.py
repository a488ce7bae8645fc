"""A k-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def merge_runs[T](runs: Iterable[Iterable[T]]) -> Iterator[T]:
    """Merge ascending runs, using one comparison per tree level for each item. Ties go to the earlier run.

    Each internal node stores the run that lost its comparison, so advancing the winner only updates its path to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (
            heads[i] is not None and (heads[i], i) < (heads[j], j)
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
