"""Best-fit decreasing for variable-sized bin packing (after Friesen and Langston, 1986)."""

from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

# Estimates a new bin's final load from (capacity, current length, total length left to pack).
FillEstimator = Callable[[int, int, int], int]


class PackingResult(NamedTuple):
    """The bin index and offset of each item, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def pack_lengths(lengths: Sequence[int], costs: Mapping[int, float]) -> PackingResult:
    """Pack positive `lengths`, sorted in descending order, into bins of the capacities in `costs`.

    Each item goes into the tightest-fitting open bin, regardless of capacity. If none fits, a new
    bin is opened with the capacity that has the lowest cost per unit of estimated load. Finally,
    each bin is resized to the cheapest capacity that holds its contents.

    A bin's final load depends on whether enough short items remain to fill it, so both an
    optimistic and a pessimistic estimator are tried and the cheaper packing is returned.
    """
    candidates = (
        _pack(lengths, costs, estimator)
        for estimator in (_optimistic_fill, _pessimistic_fill)
    )
    return min(candidates, key=lambda packing: sum(map(costs.get, packing.capacities)))


def _optimistic_fill(capacity: int, length: int, left: int) -> int:
    return min(capacity, left)


def _pessimistic_fill(capacity: int, length: int, left: int) -> int:
    return min(capacity - capacity % length, left)


def _pack(
    lengths: Sequence[int], costs: Mapping[int, float], estimate_fill: FillEstimator
) -> PackingResult:
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining = sum(lengths)
    for length in lengths:
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            candidates = [(c, cost) for c, cost in costs.items() if c >= length]
            _, free_space = min(
                (cost / estimate_fill(c, length, remaining), c)
                for c, cost in candidates
            )
            bin_idx = len(loads)
            loads.append(0)
        bins.append(bin_idx)
        offsets.append(loads[bin_idx])
        loads[bin_idx] += length
        remaining -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    cheapest = (
        min((cost, c) for c, cost in costs.items() if c >= load) for load in loads
    )
    return PackingResult(bins, offsets, [capacity for _, capacity in cheapest])
