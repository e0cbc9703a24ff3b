"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import materialize, written_copy

_LEVELS_PER_CHECKPOINT = 3


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `node, component, size` for each non-isolated node.

    A component is labelled with its lowest node id. At each level, every node is contracted into
    the minimum of its neighbourhood under a new random ordering. This shrinks any graph by a
    constant factor, so long chains converge in few levels and no task holds a whole component.
    """
    symmetric_edges = (
        edges.filter(F.col(src_col) != F.col(dst_col))
        .selectExpr(
            f"stack(2, {src_col}, {dst_col}, {dst_col}, {src_col}) AS (node, neighbour)"
        )
        .distinct()
    )
    active_edges = materialize(symmetric_edges)
    levels = []
    while not levels or not active_edges.isEmpty():
        leaders = materialize(
            active_edges.groupBy("node").agg(_select_leader(len(levels)))
        )
        levels.append(leaders)
        persist = (
            written_copy if len(levels) % _LEVELS_PER_CHECKPOINT == 0 else materialize
        )
        active_edges = persist(_contract_edges(active_edges, leaders))
    members = _resolve_roots(levels)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return SkewJoin(members, "leader").look_up(members, components).drop("leader")


def _select_leader(level: int) -> Column:
    """Select the minimum of a node and its neighbours under this level's ordering.

    Level 0 orders by id, which collapses most stars in one step. Later levels order by hash.
    """
    sort_key = "{}" if level == 0 else f"xxhash64({{}}, {level})"
    src = sort_key.format("node")
    dst = sort_key.format("neighbour")
    return F.expr(
        f"min_by(if({src} < {dst}, node, neighbour), least({src}, {dst})) AS leader"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints with their leaders, then drop self-loops and duplicate edges."""
    node_join = SkewJoin(edges, "node")
    for _ in range(2):
        joined = node_join.look_up(edges, leaders)
        edges = joined.selectExpr("neighbour AS node", "leader AS neighbour")
    return edges.filter("node <> neighbour").distinct()


def _resolve_roots(levels: list[DataFrame]) -> DataFrame:
    """Map each node to its root. Iterating in reverse joins the large early levels only once."""
    roots = levels[-1]
    for leaders in reversed(levels[:-1]):
        leader_roots = roots.selectExpr("node AS leader", "leader AS last_leader")
        joined = SkewJoin(leaders, "leader").look_up(leaders, leader_roots, "left")
        roots = materialize(
            joined.selectExpr("node", "coalesce(last_leader, leader) AS leader")
        )
    return roots
