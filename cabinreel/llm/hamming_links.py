"""Link fingerprints within a given Hamming distance using a distributed vantage-point tree.

The top of the tree is built from a sample, and its leaves are shards of bounded size. Each
fingerprint is routed to its home shard, and as a cross-shard query to every shard whose boundary
is within the search radius. A task builds the subtree for one shard and streams those queries
through it. The sample only affects shard balance; the links are exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from math import ceil, inf, log2
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinreel.llm.batches import slice_buffer
from cabinreel.llm.vantage_tree import Search, VantageTree, build_level_masks

_SAMPLE_PER_SHARD = 64
_QUERY_BATCH_SIZE = 2**15
_POINT_BATCH_SCHEMA = "shard bigint, at_home boolean, fingerprints binary, spent binary"


@dataclass(frozen=True)
class TreeConfig:
    """Shard and leaf sizes, in fingerprints. They affect performance but not the components."""

    smallest_shard: int = 2**11
    largest_shard: int = 2**21
    leaf_size: int = 32


DEFAULT_TREE_CONFIG = TreeConfig()


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    config: TreeConfig = DEFAULT_TREE_CONFIG,
) -> DataFrame:
    """Return `source, target` edges with the same connectivity as all pairs within `max_distance`.

    `fingerprints_df` must be materialized and have distinct `fingerprint` values. Each shard merges
    pairs incrementally with union-find and emits at most one edge per fingerprint it receives, so
    a large cluster of near-duplicates never produces a quadratic number of rows.
    """
    spark = fingerprints_df.sparkSession
    fingerprints_df = fingerprints_df.select("fingerprint")
    count = fingerprints_df.count()
    target_shard_size = ceil(count / (2 * spark.sparkContext.defaultParallelism))
    shard_size = min(
        max(target_shard_size, config.smallest_shard), config.largest_shard
    )
    level_masks = build_level_masks(ceil(log2(count / config.leaf_size + 1)) + 1)
    is_sampled = F.pmod(F.xxhash64("fingerprint"), shard_size) < _SAMPLE_PER_SHARD
    sample = np.sort(_to_uint64(fingerprints_df.filter(is_sampled).toArrow()[0]))
    routing_tree = VantageTree(sample, level_masks, _SAMPLE_PER_SHARD)
    shard_levels = routing_tree.level_of

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_point_batches(routing_tree, _to_uint64(batch[0]), max_distance)
            for batch in batches
            if len(batch)
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        point_batches = (
            point_batch for batch in batches for point_batch in batch.to_pylist()
        )
        for shard, shard_batches in groupby(point_batches, itemgetter("shard")):
            for edges in _search_shard(
                shard_batches,
                level_masks,
                config.leaf_size,
                shard_levels[shard],
                max_distance,
            ):
                yield pa.record_batch(list(edges), ["source", "target"])

    return (
        fingerprints_df.mapInArrow(route, _POINT_BATCH_SCHEMA)
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
        .sortWithinPartitions("shard", F.desc("at_home"))
        .mapInArrow(search, "source bigint, target bigint")
    )


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _pack_point_batches(
    routing_tree: VantageTree, points: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Route points and pack them into one row per (shard, at_home), at nine bytes per point."""
    leaf_searches = routing_tree.leaves(
        points, np.zeros(len(points), np.int8), True, max_distance
    )
    routes = Search(*map(np.concatenate, zip(*leaf_searches)))
    group_keys = 2 * routes.node + routes.at_home
    order = np.argsort(group_keys, kind="stable")
    routes = routes.pick(order)
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    offsets = np.append(group_starts, len(order))
    columns = {
        "shard": routes.node[group_starts],
        "at_home": routes.at_home[group_starts],
        "fingerprints": slice_buffer(points[routes.query], 8 * offsets).cast(
            pa.binary()
        ),
        "spent": slice_buffer(routes.spent.astype(np.int8), offsets).cast(pa.binary()),
    }
    return pa.record_batch(columns)


def _unpack_point_batches(
    point_batches: Iterator[dict], target_count: float = inf
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack points and their distance lower bounds, stopping once `target_count` is reached."""
    points, lower_bounds = bytearray(), bytearray()
    for point_batch in point_batches:
        points += point_batch["fingerprints"]
        lower_bounds += point_batch["spent"]
        if len(lower_bounds) >= target_count:
            break
    return np.frombuffer(points, np.uint64), np.frombuffer(lower_bounds, np.int8)


def _search_shard(
    point_batches: Iterator[dict],
    level_masks: Sequence[int],
    leaf_size: int,
    level: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the edges for one shard. Batches of the shard's own points must come first.

    Each edge points to its component's minimum fingerprint, forming stars that contract quickly.
    """
    batch_groups = groupby(point_batches, itemgetter("at_home"))
    has_local_points, local_batches = next(batch_groups)
    if not has_local_points:
        return
    points, _ = _unpack_point_batches(local_batches)
    tree = VantageTree(np.sort(points), level_masks, leaf_size, level)
    members = np.sort(points.view(np.int64))
    point_to_member = members.searchsorted(tree.points.view(np.int64))
    union_find = _UnionFind(len(members))

    def merge_neighbours(
        queries: np.ndarray, lower_bounds: np.ndarray, is_local: bool
    ) -> np.ndarray:
        """Union all neighbours of each query. Return one neighbour per query, or -1 if none."""
        neighbour_idx = np.full(len(queries), -1)
        for query_idx, point_idx in tree.neighbours(
            queries, lower_bounds, is_local, max_distance
        ):
            neighbour_idx[query_idx] = np.where(
                neighbour_idx[query_idx] < 0,
                point_to_member[point_idx],
                neighbour_idx[query_idx],
            )
            union_find.unite(point_to_member[point_idx], neighbour_idx[query_idx])
        return neighbour_idx

    merge_neighbours(tree.points, np.zeros(len(points), np.int8), True)
    _, remote_batches = next(batch_groups, (False, iter(())))
    for first_batch in remote_batches:
        remote_points, lower_bounds = _unpack_point_batches(
            chain([first_batch], remote_batches), _QUERY_BATCH_SIZE
        )
        neighbour_idx = merge_neighbours(remote_points, lower_bounds, False)
        yield remote_points[neighbour_idx >= 0].view(np.int64), members[
            union_find.heads(neighbour_idx[neighbour_idx >= 0])
        ]
    roots = members[union_find.heads(np.arange(len(members)))]
    yield members[roots != members], roots[roots != members]


class _UnionFind:
    """Vectorised union-find that processes pairs in batches."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def heads(self, members: np.ndarray) -> np.ndarray:
        """Return the root (lowest index) of each member's set, applying path compression."""
        roots = self._parent[members]
        while ((parents := self._parent[roots]) != roots).any():
            self._parent[roots] = self._parent[parents]
            roots = self._parent[roots]
        self._parent[members] = roots
        return roots

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each (left, right) pair."""
        while len(left):
            left, right = self.heads(left), self.heads(right)
            unmerged_idx = np.flatnonzero(left != right)
            left = left[unmerged_idx]
            right = right[unmerged_idx]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
