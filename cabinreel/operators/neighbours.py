"""Exact k-nearest neighbours by Jaccard similarity of each item's keys (the `place` column).

A self-join is quadratic in the number of items per key, so only cold keys are fully self-joined,
at a cost linear in the row count. That leaves neighbours that share only hot keys with an item.
The upper bound on their similarity falls as their size grows, so they are scanned smallest first
in growing blocks, and an item's search stops once no remaining candidate can enter its top k.
Neither the hot-key threshold nor the block sizes affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.ranking import number_rows, top_per_group
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import materialize, written_copy

_PAIR_COLUMNS = ("item", "size", "partner", "partner_size")
_BLOCK_GROWTH_FACTOR = 4


def nearest_neighbours(
    df: DataFrame,
    item_col: str,
    key_col: str,
    min_shared: int,
    k: int,
    hot_key_threshold: int = 512,
    first_block: int = 64,
) -> DataFrame:
    """Return `item, rank, partner, shared, similarity` for each item's `k` nearest neighbours.

    `df` must contain distinct (item, key) pairs. Neighbours share at least `min_shared` keys, and
    ties are broken by the lowest id.
    """
    df = written_copy(df.selectExpr(f"{item_col} AS item", f"{key_col} AS place"))
    item_join = SkewJoin(df, "item")
    key_join = SkewJoin(df, "place")
    hot_keys = df.groupBy("place").count().filter(F.col("count") > hot_key_threshold)
    hot_keys = materialize(hot_keys.select("place"))
    num_hot_keys = hot_keys.count()
    hot_key_index = number_rows(hot_keys, ["place"], "crowd_no")
    hot_rows = written_copy(key_join.look_up(df, hot_key_index, size=num_hot_keys))
    items = materialize(
        _count_keys_per_item(df, hot_rows).filter(F.col("size") >= min_shared)
    )
    cold_rows = key_join.look_up(df, hot_keys, "left_anti", num_hot_keys)
    cold_with_counts = item_join.look_up(cold_rows, items, size=items.count())
    pairs = _count_shared_cold_keys(
        cold_with_counts, key_join, hot_key_threshold
    ).filter(f"shared + crowds >= {min_shared}")
    if num_hot_keys:
        pairs = _add_shared_hot_keys(written_copy(pairs), hot_rows)

    def get_top_k(candidates: DataFrame) -> DataFrame:
        scored = candidates.filter(F.col("shared") >= min_shared).selectExpr(
            *_PAIR_COLUMNS,
            "shared",
            "shared / (size + partner_size - shared) AS similarity",
        )
        return top_per_group(scored, ["item"], [F.desc("similarity"), "partner"], k)

    pair_cols = ", ".join(_PAIR_COLUMNS)
    both_directions = (
        f"stack(2, {pair_cols}, partner, partner_size, item, size) AS ({pair_cols})"
    )
    top_k = get_top_k(pairs.selectExpr(both_directions, "shared"))

    queries = items.filter(F.col("crowds") >= min_shared)
    if pool_size := queries.count():
        candidate_pool = number_rows(queries, ["size", "item"])
        start = 0
        while start < pool_size:
            top_k = written_copy(top_k)
            end = max(first_block, start * _BLOCK_GROWTH_FACTOR)
            block = candidate_pool.filter(F.col("position").between(start, end - 1))
            queries = _filter_active_queries(
                queries, top_k.filter(F.col("rank") == k), block
            )
            if queries.isEmpty():
                break
            hits = get_top_k(
                _count_shared_hot_keys(hot_rows, queries, block, item_join, pool_size)
            )
            # Pairs that also share a cold key already have their full count, so take the max.
            merged = top_k.union(hits).groupBy(*_PAIR_COLUMNS)
            top_k = get_top_k(merged.agg(F.max("shared").alias("shared")))
            start = end
    return top_k.select("item", "rank", "partner", "shared", "similarity")


def _count_keys_per_item(df: DataFrame, hot_rows: DataFrame) -> DataFrame:
    """Count each item's total keys (`size`) and hot keys (`crowds`)."""
    return (
        df.unionByName(hot_rows, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            F.count_if(F.isnull("crowd_no")).alias("size"),
            F.count("crowd_no").alias("crowds"),
        )
    )


def _alias_as_partner(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "place", "item AS partner", "size AS partner_size", "crowds AS partner_crowds"
    )


def _count_shared_cold_keys(
    df: DataFrame, key_join: SkewJoin, max_rows_per_key: int
) -> DataFrame:
    """Count `shared` cold keys once per pair, with the item that has fewer hot keys first."""
    df = key_join.partition(df)
    return (
        key_join.pair_up(df, _alias_as_partner(df), most_per_key=max_rows_per_key)
        .filter("crowds < partner_crowds OR crowds = partner_crowds AND item < partner")
        .groupBy(*_PAIR_COLUMNS, "crowds")
        .agg(F.count("*").alias("shared"))
    )


def _add_shared_hot_keys(pairs: DataFrame, hot_rows: DataFrame) -> DataFrame:
    """Add shared hot keys to each pair's count by intersecting bitmasks of 64 keys per word."""
    masks = hot_rows.groupBy("item", F.expr("crowd_no div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(crowd_no % 64))) AS mask")
    )
    masks = written_copy(masks)
    pairs_with_masks = written_copy(SkewJoin(pairs, "item").join(pairs, masks))
    partner_masks = masks.toDF("partner", "word", "partner_mask")
    return (
        SkewJoin(pairs_with_masks, "partner", "word")
        .join(pairs_with_masks, partner_masks, "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.expr(
                "max(shared) + coalesce(sum(bit_count(mask & partner_mask)), 0) AS shared"
            )
        )
        .unionByName(pairs.filter("crowds = 0").select(*_PAIR_COLUMNS, "shared"))
    )


def _filter_active_queries(
    queries: DataFrame, kth_best: DataFrame, block: DataFrame
) -> DataFrame:
    """Keep the query items whose top k could still be improved by this block or a later one."""
    min_size, first_id = block.selectExpr("min(struct(size, item))").first()[0]
    bound = f"crowds / (size + greatest({min_size}, crowds) - crowds)"
    may_win_tie = f"{min_size} < crowds OR {first_id} < partner"
    return written_copy(
        queries.join(kth_best.select("item", "partner", "similarity"), "item", "left")
        .filter(
            f"coalesce({bound} > similarity OR {bound} = similarity AND ({may_win_tie}), true)"
        )
        .select(*queries.columns)
    )


def _count_shared_hot_keys(
    hot_rows: DataFrame,
    queries: DataFrame,
    block: DataFrame,
    item_join: SkewJoin,
    max_items: int,
) -> DataFrame:
    """Count the hot keys `shared` by each query item and each candidate in the block."""
    query_rows, candidate_rows = (
        written_copy(item_join.look_up(hot_rows, items, size=max_items))
        for items in (queries, block.drop("position"))
    )
    return (
        SkewJoin(query_rows, "place")
        .pair_up(query_rows, _alias_as_partner(candidate_rows), counted_by="item")
        .filter("item <> partner")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )
