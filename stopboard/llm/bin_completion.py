"""Bin packing by bin completion (Korf, AAAI 2002): branch and bound over whole bins, within a single task.

Best fit decreasing provides the initial incumbent. The search then fills one bin at a time, starting from the largest
remaining item, and tries only undominated completions. It backtracks as soon as the accumulated waste rules out a
packing with fewer bins than the incumbent, and stops when the lower bound on waste rules that out too. Subset sums
are stored as integer bitsets.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bins = list[list[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(open_bins, (size, 0))
        free_space, bin_idx = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return bins


def waste_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the waste in bins that hold an item larger than half the capacity.

    The bound relaxes the problem by allowing items that fit in the remaining space to be split across bins.
    """
    sorted_sizes = sorted(sizes)
    waste = carryover = n_consumed = 0
    for size in reversed(sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]):
        free_space = capacity - size
        n_fitting = bisect_right(sorted_sizes, free_space)
        carryover += sum(sorted_sizes[n_consumed:n_fitting])
        waste = waste + max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
        n_consumed = n_fitting
    return waste


def complete_bins(
    sizes: Sequence[int],
    capacity: int,
    max_completions: int,
    incumbent: Bins | None = None,
) -> Bins:
    """Pack items of size 1 to `capacity`. The result is optimal unless the search hits the `max_completions` limit.

    The result never uses more bins than best fit decreasing or `incumbent`.
    """
    best = best_fit_decreasing(sizes, capacity)
    best = min(best, incumbent or best, key=len)
    total_size = sum(sizes)
    min_bins = -(-(total_size + waste_lower_bound(sizes, capacity)) // capacity)
    unpacked = _Stock(sizes)
    bins: Bins = []
    branches: list[Iterator[list[int]]] = []
    waste = 0
    while len(best) > min_bins and max_completions > 0:
        if len(branches) == len(bins):
            branches.append(unpacked.fillings(capacity))
        completion = next(branches[-1], None)
        if (
            completion is None
            or waste + capacity - sum(completion)
            > (len(best) - 1) * capacity - total_size
        ):
            # Completions are ordered fullest first, so the rest of this branch also exceeds the waste bound.
            branches.pop()
            if not bins:
                break
            waste -= capacity - sum(bins[-1])
            unpacked.put_back(bins.pop())
            continue
        max_completions -= 1
        unpacked.take(completion)
        if unpacked.improves(completion[1:], capacity - sum(completion)):
            unpacked.put_back(completion)
            continue
        bins.append(completion)
        waste += capacity - sum(completion)
        if not unpacked.sizes:
            best = list(bins)
    return best


class _Stock:
    """Multiset of unpacked items. Items of equal size are interchangeable, so no completion is tried twice."""

    def __init__(self, sizes: Iterable[int]) -> None:
        self._counts = Counter(sizes)
        self.sizes = sorted(self._counts)
        self._present = sum(1 << size for size in self.sizes)

    def take(self, items: Iterable[int]) -> None:
        for size in items:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]
                self._present ^= 1 << size

    def put_back(self, items: Iterable[int]) -> None:
        for size in items:
            if not self._counts[size]:
                insort(self.sizes, size)
                self._present ^= 1 << size
            self._counts[size] += 1

    def fillings(self, capacity: int) -> Iterator[list[int]]:
        """Yield every bin completion that contains the largest item, fullest first.

        Restore the multiset to its previous state before resuming the generator.
        """
        if not self.sizes:
            return
        largest = self.sizes[-1]
        sums = self._prefix_sums(capacity - largest)

        def iter_subsets(target: int, stop: int) -> Iterator[list[int]]:
            if not target:
                yield []
            for idx in reversed(range(bisect_right(self.sizes, target, hi=stop))):
                size, smaller_sums = self.sizes[idx], sums[min(idx, len(sums) - 1)]
                for count in range(min(self._spare(size), target // size), 0, -1):
                    if smaller_sums >> (remainder := target - count * size) & 1:
                        yield from (
                            [size] * count + subset
                            for subset in iter_subsets(remainder, idx)
                        )
                if not smaller_sums >> target & 1:
                    return

        targets = sums[-1]
        while targets:
            target = targets.bit_length() - 1
            targets ^= 1 << target
            yield from (
                [largest, *subset] for subset in iter_subsets(target, len(self.sizes))
            )

    def improves(self, items: Sequence[int], free_space: int) -> bool:
        """Return whether a completion is dominated.

        It is dominated if an unpacked item can be added, replace a smaller one of `items`, or replace several of
        them without leaving more free space.
        """
        single_item_sums = multi_item_sums = 0
        for size in items:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        replacements = _expand_sums(multi_item_sums | 1, free_space) | (
            _expand_sums(single_item_sums << 1, free_space - 1) if free_space else 0
        )
        return bool(replacements & self._present)

    def _spare(self, size: int) -> int:
        return self._counts[size] - (size == self.sizes[-1])

    def _prefix_sums(self, max_sum: int) -> list[int]:
        """Return bitsets where entry i holds the subset sums up to `max_sum` over items of the i smallest sizes.

        The list may end early, in which case the omitted entries equal the last one.
        """
        mask = (2 << max_sum) - 1
        sums = [1]
        for size in self.sizes:
            reachable = sums[-1]
            if not (reachable ^ mask) >> size:
                break
            for _ in range(min(self._spare(size), max_sum // size)):
                reachable |= reachable << size
            sums.append(reachable & mask)
        return sums


def _expand_sums(sums: int, slack: int) -> int:
    """Return the bitset of every value in `sums` plus each offset from 0 to `slack`."""
    covered = 1
    while covered <= slack:
        step = min(covered, slack + 1 - covered)
        sums |= sums << step
        covered += step
    return sums
