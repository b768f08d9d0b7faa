"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The search branches on whole bins, trying each undominated completion of the bin with the largest remaining item.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = list[int]

# Completions with unused capacity are sorted in batches of this size, since a bin may have millions of them.
_COMPLETION_BATCH_SIZE = 64


def pack_lengths(lengths: Iterable[int], capacity: int, steps: int) -> list[Bin]:
    """Pack positive lengths of at most `capacity` into the fewest bins found within about `steps` search steps.

    All lengths are packed, using no more bins than best-fit decreasing. The result is optimal if the search
    finishes within the step budget.
    """
    return _BranchAndBoundSearch(lengths, capacity, steps).run()


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can still hold it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(best_fit_index)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(sorted_lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins, given lengths in ascending order.

    Free space next to a large item counts as waste unless smaller items could fill it, allowing them to be split.
    """
    waste = carryover = num_consumed = 0
    for length in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        free_space = capacity - length
        num_fitting = bisect_right(sorted_lengths, free_space)
        carryover = carryover + sum(sorted_lengths[num_consumed:num_fitting])
        num_consumed = num_fitting
        waste = waste + max(0, free_space - carryover)
        carryover = max(0, carryover - free_space)
    return -(-(sum(sorted_lengths) + waste) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound. `pool` holds the items not yet assigned to a `closed` bin, in ascending order."""

    def __init__(self, lengths: Iterable[int], capacity: int, steps: int):
        self.pool = sorted(lengths)
        self.capacity = capacity
        self.steps = steps
        self.total, self.waste = sum(self.pool), 0
        self.closed: list[Bin] = []
        self.best = best_fit_decreasing(self.pool, capacity)

    def run(self) -> list[Bin]:
        lower_bound = bin_count_lower_bound(self.pool, self.capacity)
        stack = [self._completions()]
        best_fit_threshold = len(self.pool) // 2
        while stack and len(self.best) > lower_bound and self.steps > 0:
            if completion := next(stack[-1], None):
                self._close(completion)
                # Each time the pool halves, pack the rest with best-fit decreasing to try to improve the incumbent.
                if len(self.pool) <= best_fit_threshold:
                    self.best = min(
                        self.best,
                        self.closed + best_fit_decreasing(self.pool, self.capacity),
                        key=len,
                    )
                    best_fit_threshold = len(self.pool) // 2
                stack.append(self._completions())
            else:
                stack.pop()
                if self.closed:
                    self._reopen()
        return self.best

    def _close(self, completion: Bin) -> None:
        self.closed.append(completion)
        self.waste += self.capacity - sum(completion)
        for length in completion:
            del self.pool[bisect_right(self.pool, length) - 1]

    def _reopen(self) -> None:
        completion = self.closed.pop()
        self.waste -= self.capacity - sum(completion)
        for length in completion:
            insort(self.pool, length)

    def _completions(self) -> Iterator[Bin]:
        """Yield undominated completions for the largest item whose waste is low enough to beat the incumbent."""
        for candidate in self._fullest_first():
            free_space = self.capacity - sum(candidate)
            waste_budget = (
                (len(self.best) - 1) * self.capacity - self.total - self.waste
            )
            if waste_budget < 0:
                return
            if free_space <= waste_budget and not self._is_dominated(
                candidate, free_space
            ):
                yield candidate

    def _fullest_first(self) -> Iterator[Bin]:
        candidates = self._fillings()
        num_in_batch = _COMPLETION_BATCH_SIZE
        while num_in_batch == _COMPLETION_BATCH_SIZE:
            partial_bins, num_in_batch = [], 0
            for num_in_batch, candidate in enumerate(
                islice(candidates, _COMPLETION_BATCH_SIZE), 1
            ):
                if sum(candidate) == self.capacity:
                    yield candidate
                else:
                    partial_bins.append(candidate)
            yield from sorted(partial_bins, key=sum, reverse=True)

    def _fillings(self) -> Iterator[Bin]:
        """Yield each distinct bin that contains the largest item and cannot fit an item smaller than its smallest."""
        pool = self.pool
        current_bin, search_end = pool[-1:], len(pool) - 1
        free_space = self.capacity - sum(current_bin)
        while current_bin and self.steps > 0:
            while search_end := bisect_right(pool, free_space, 0, search_end):
                search_end -= 1
                current_bin.append(pool[search_end])
                free_space -= pool[search_end]
            self.steps -= len(current_bin)
            yield current_bin.copy()
            removed_length = current_bin.pop()
            free_space = free_space + removed_length
            search_end = bisect_left(pool, removed_length)

    def _is_dominated(self, candidate: Bin, free_space: int) -> bool:
        """Check whether one item outside the bin could be added, or replace a subset, and fill at least as much."""
        sorted_candidate = candidate[::-1]

        def has_excluded_item(min_length: int, max_length: int) -> bool:
            pool_count = bisect_right(self.pool, max_length) - bisect_left(
                self.pool, min_length
            )
            return pool_count > bisect_right(
                sorted_candidate, max_length
            ) - bisect_left(sorted_candidate, min_length)

        item_lengths, multi_item_sums = set(), set()
        for length in candidate[1:]:
            multi_item_sums |= {
                length + subset_sum for subset_sum in item_lengths | multi_item_sums
            }
            item_lengths.add(length)
            self.steps -= len(multi_item_sums)
        return any(
            has_excluded_item(length + 1, length + free_space)
            for length in {0} | item_lengths
        ) or any(
            has_excluded_item(subset_sum, subset_sum + free_space)
            for subset_sum in multi_item_sums
        )
