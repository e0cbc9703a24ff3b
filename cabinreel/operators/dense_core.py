"""K-core filtering for bipartite graphs, with a separate minimum degree for each side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import written_copy


def dense_core(
    edges: DataFrame, left: str, left_min: int, right: str, right_min: int
) -> DataFrame:
    """Return the largest subset of `edges` in which every node meets its side's minimum degree.

    `edges` must be distinct. Only the degrees of the remaining nodes are maintained. Peeling
    alternates between sides, removing nodes below the minimum and decrementing their neighbours'
    degrees until none is removed. Each edge is subtracted once, however many iterations run.
    """
    edges = written_copy(edges.filter(all_not_null(left, right)))
    min_degree = {left: left_min, right: right_min}
    opposite = {left: right, right: left}
    degrees = {
        left: written_copy(_degrees(edges, left).filter(F.col("_degree") >= left_min))
    }
    edges = written_copy(_incident_edges(edges, degrees[left], SkewJoin(edges, left)))
    degrees[right] = written_copy(_degrees(edges, right))
    joins = {side: SkewJoin(edges, side) for side in opposite}
    side = right
    while True:
        meets_min_degree = F.col("_degree") >= min_degree[side]
        removed_nodes = degrees[side].filter(~meets_min_degree)
        if removed_nodes.isEmpty():
            break
        removed_edges = _incident_edges(edges, removed_nodes, joins[side])
        degrees[side], side = degrees[side].filter(meets_min_degree), opposite[side]
        degrees[side] = written_copy(
            degrees[side]
            .join(_degrees(removed_edges, side).toDF(side, "_lost"), side, "left")
            .selectExpr(side, "_degree - coalesce(_lost, 0) AS _degree")
        )
    for side in (left, right):
        edges = _incident_edges(edges, degrees[side], joins[side])
    return edges


def _degrees(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(node_col).agg(F.count("*").alias("_degree"))


def _incident_edges(
    edges: DataFrame, nodes: DataFrame, node_join: SkewJoin
) -> DataFrame:
    return node_join.look_up(edges, nodes.drop("_degree"), "left_semi", nodes.count())
