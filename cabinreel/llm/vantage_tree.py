"""A vectorized vantage-point tree over 64-bit fingerprints (Yianilos, 1993).

Each node partitions its points by Hamming distance from one of them, the vantage point: points
within the median radius go to the inner child and the rest to the outer child. By the triangle
inequality, a query `g` beyond that boundary is at least `g` bits from any point on the other side.

Over all 64 bits this bound prunes little, because most distances are close to 32. Each level
therefore measures distance on its own bit range. The ranges are disjoint, so the lower bounds
along a path add up, and a branch is pruned once their sum exceeds the maximum search distance.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FINGERPRINT_BITS = 64

_MAX_SEARCHES = 2**15
_VISITS_PER_STEP = 2**11
_NO_BOUNDARY = 4 * FINGERPRINT_BITS


def build_level_masks(levels: int) -> list[int]:
    """Return disjoint bitmasks, one per level. Odd widths allow an even split at the median."""
    levels = min(max(levels, 1), FINGERPRINT_BITS)
    bit_pairs, remainder = divmod((FINGERPRINT_BITS - levels) // 2, levels)
    widths = [1 + 2 * (bit_pairs + (level < remainder)) for level in range(levels)]
    offsets = [0, *np.cumsum(widths[:-1]).tolist(), FINGERPRINT_BITS]
    return [2**end - 2**start for start, end in zip(offsets, offsets[1:])]


class Search(NamedTuple):
    """Traversal state per query: its current node and accumulated distance lower bound (`spent`).

    `at_home` is true while a query follows the path it would take if inserted into the tree.
    """

    query: np.ndarray
    node: np.ndarray
    spent: np.ndarray
    at_home: np.ndarray

    def pick(self, indices: np.ndarray | slice) -> "Search":
        """Return the traversal state at the given indices."""
        return Search(*(column[indices] for column in self))


class VantageTree:
    """A vantage-point tree over distinct `points`, with at most `leaf_size` points per leaf.

    The root is at `first_level`, so the tree can extend a leaf of another tree. If there are more
    levels than `masks`, the masks are reused and the accumulated lower bound is reset.
    """

    def __init__(
        self,
        points: np.ndarray,
        masks: Sequence[int],
        leaf_size: int,
        first_level: int = 0,
    ):
        self._slices = np.array(masks, np.uint64)
        self._leaf_size = leaf_size
        self._first_level = first_level
        node_ids = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        levels, first_node, width = [], 0, 1
        while width:
            level = first_level + len(levels)
            node = node_ids[active] - first_node
            is_split = np.bincount(node, minlength=width) > leaf_size
            active = active[is_split[node]]
            node = node[is_split[node]]
            vantage = np.zeros(width, np.uint64)
            vantage[node] = points[active]
            distance = self._distance(points[active], vantage[node], level)
            radius = _median_radii(node, distance, width)
            first_node += width
            inner = np.where(is_split, first_node + 2 * (np.cumsum(is_split) - 1), -1)
            node_ids[active] = inner[node] + (distance > radius[node])
            levels.append((vantage, radius, inner, np.full(width, level)))
            width = 2 * int(is_split.sum())
        self._vantage, self._radius, self._inner, self.level_of = map(
            np.concatenate, zip(*levels)
        )
        order = np.argsort(node_ids, kind="stable")
        self.points = points[order]
        self._first_point = node_ids[order].searchsorted(np.arange(first_node))

    def leaves(
        self, queries: np.ndarray, bounds: np.ndarray, on_path: bool, max_distance: int
    ) -> Iterator[Search]:
        """Yield size-limited batches of leaves that may hold a match within `max_distance`.

        Where two points' paths diverge, only the inner point needs to search for the outer one.
        """
        count = len(queries)
        start = Search(
            np.arange(count), np.zeros(count, np.int64), bounds, np.full(count, on_path)
        )
        stack = [(self._first_level, start)]
        while stack:
            level, search = stack.pop()
            if len(search.query) > _MAX_SEARCHES:
                batches = slice(_MAX_SEARCHES, None), slice(_MAX_SEARCHES)
                stack += [(level, search.pick(batch)) for batch in batches]
                continue
            is_leaf = self._inner[search.node] < 0
            if is_leaf.any():
                yield search.pick(np.flatnonzero(is_leaf))
                search = search.pick(np.flatnonzero(~is_leaf))
            if len(search.query):
                stack.append(
                    (level + 1, self._descend(queries, search, level, max_distance))
                )

    def neighbours(
        self, queries: np.ndarray, bounds: np.ndarray, on_path: bool, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and point indices of pairs within `max_distance`. Pairs may repeat."""
        width = min(self._leaf_size, len(self.points))
        windows = sliding_window_view(self.points, width)
        for candidates in self.leaves(queries, bounds, on_path, max_distance):
            for offset in range(0, len(candidates.query), _VISITS_PER_STEP):
                query, leaf, _, _ = candidates.pick(
                    slice(offset, offset + _VISITS_PER_STEP)
                )
                starts = np.minimum(self._first_point[leaf], len(windows) - 1)
                is_match = (
                    np.bitwise_count(windows[starts] ^ queries[query, None])
                    <= max_distance
                )
                rows, columns = np.divmod(np.flatnonzero(is_match), width)
                if len(rows):
                    yield query[rows], starts[rows] + columns

    def _descend(
        self, queries: np.ndarray, search: Search, level: int, max_distance: int
    ) -> Search:
        query, node, bounds, on_path = search
        bounds = bounds * (level % len(self._slices) > 0)
        margin = (
            self._distance(queries[query], self._vantage[node], level)
            - self._radius[node]
        )
        on_outer_path = on_path & (margin > 0)
        inner = Search(
            query, self._inner[node], bounds + np.maximum(margin, 0), on_path
        )
        outer = Search(
            query, inner.node + 1, bounds + np.maximum(1 - margin, 0), on_outer_path
        )
        inner = inner.pick(
            np.flatnonzero((inner.spent <= max_distance) & ~on_outer_path)
        )
        outer = outer.pick(np.flatnonzero(outer.spent <= max_distance))
        return Search(*map(np.concatenate, zip(inner, outer)))

    def _distance(self, left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
        return np.bitwise_count(
            (left ^ right) & self._slices[level % len(self._slices)]
        )


def _median_radii(node: np.ndarray, distance: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each node's most balanced split radius. If none splits it, all points stay inside."""
    bins = int(distance.max(initial=0)) + 1
    counts = np.bincount(node * bins + distance, minlength=n_nodes * bins).reshape(
        n_nodes, bins
    )
    counts = counts.cumsum(axis=1)
    median = np.abs(2 * counts - counts[:, -1:]).argmin(axis=1)
    return np.where(counts[:, 0] == counts[:, -1], _NO_BOUNDARY, median).astype(
        np.int16
    )
