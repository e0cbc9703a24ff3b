"""Random walk with restart on a bipartite graph, also known as personalised PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.block_graph import BlockGraph, Hop
from cabinreel.operators.totals import with_totals
from cabinreel.runtime.lineage import materialize, written_copy

_STEPS_PER_CHECKPOINT = 2


def random_walk_with_restart(
    edges: DataFrame,
    node_col: str,
    via_col: str,
    seeds: DataFrame,
    steps: int,
    restart_prob: float,
) -> DataFrame:
    """Return `<node_col>, score, is_seed` for each node the walk reaches. Scores sum to 1.

    `edges` must contain distinct (`node_col`, `via_col`) pairs. Seeds with at least one edge start
    with equal scores. Each step distributes scores evenly along the edges to the `via_col` side
    and back, returning a `restart_prob` fraction to the seeds. Node-to-node pairs are never built.
    """
    graph = BlockGraph(written_copy(edges.select(node_col, via_col)), node_col, via_col)
    scores = written_copy(_initial_scores(graph.nodes(node_col), node_col, seeds))
    restart_scores = written_copy(
        scores.filter("is_seed").selectExpr(
            node_col, f"score * {restart_prob}D AS returned"
        )
    )
    round_trip_hops = [
        Hop(finish=lambda sums, degrees: sums / degrees * (1 - restart_prob)),
        Hop(finish=lambda sums, degrees: [degrees, *sums]),
    ]
    for step in range(1, steps + 1):
        contributions = scores.selectExpr(node_col, "score / degree AS amount")
        scores = (
            graph.propagate(contributions, round_trip_hops, ["degree", "arrived"])
            .join(restart_scores, node_col, "left")
            .selectExpr(
                node_col,
                "degree",
                "arrived + coalesce(returned, 0) AS score",
                "returned IS NOT NULL AS is_seed",
            )
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = materialize(scores)
    return scores.filter("score > 0").select(node_col, "score", "is_seed")


def _initial_scores(degrees: DataFrame, node_col: str, seeds: DataFrame) -> DataFrame:
    seed_flags = seeds.select(node_col).distinct().withColumn("is_seed", F.lit(True))
    nodes = degrees.join(seed_flags, node_col, "left").fillna({"is_seed": False})
    return with_totals(nodes, seed_count=F.count_if("is_seed")).selectExpr(
        node_col, "degree", "if(is_seed, 1D / seed_count, 0D) AS score", "is_seed"
    )
