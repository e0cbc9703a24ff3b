"""Exact co-occurrence counts for item pairs that meet a minimum support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.ranking import top_per_group
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import copy_to_small_files, materialize, written_copy


def count_cooccurrences(
    df: DataFrame,
    item_col: str,
    keys: Sequence[str],
    min_support: int,
    within: tuple[str, int] | None = None,
    crowded_above: int = 256,
) -> DataFrame:
    """Return pairs `item_a < item_b` that share at least `min_support` keys, counted in `meetings`.

    Each item must have at most one row per key. If `within` gives an integer column and a maximum
    distance, two rows co-occur only if their values are also within that distance.

    Self-joining a hot key is quadratic and mostly avoidable: a pair with `min_support`
    co-occurrences is still found if `min_support - 1` keys of one item are skipped. Each item
    therefore defers up to that many of its hottest keys. Candidate pairs come from the remaining
    keys, and deferred keys are checked for those pairs only. A key shared by every item generates
    no candidates once deferred.
    """
    position_col, distance = within or ("0", None)
    projected = df.selectExpr(f"{item_col} AS item", *keys, f"{position_col} AS at")
    events, join_keys = _assign_buckets(copy_to_small_files(projected), keys, distance)
    bucket_join = SkewJoin(events, *join_keys)
    sizes = bucket_join.repeated_keys("crowd")
    events = _prune_low_support_items(
        materialize(bucket_join.join(events, sizes)), min_support
    )
    side_a = events.filter("is_home").selectExpr(
        *_alias_join_side("a"), *join_keys, "crowd"
    )
    side_b = events.selectExpr(*_alias_join_side("b"), *join_keys)
    in_range = F.abs(F.col("at_a") - F.col("at_b")) <= (distance or 0)

    hot_df = side_a.filter(F.col("crowd") > crowded_above)
    deferred = None
    if min_support > 1 and not hot_df.isEmpty():
        hottest = top_per_group(
            hot_df, ["item_a"], [F.desc("crowd"), *join_keys], min_support - 1
        )
        deferred = materialize(hottest.select("item_a", "at_a", *join_keys))
        remaining_hot_df = hot_df.join(deferred, ["item_a", *join_keys], "left_anti")
        side_a = side_a.filter(F.col("crowd") <= crowded_above).unionByName(
            remaining_hot_df
        )

    pairs = (
        bucket_join.pair_up(side_b, side_a)
        .filter(in_range & (F.col("item_a") < F.col("item_b")))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("meetings"))
    )
    if deferred is not None:
        pairs = _add_deferred_counts(
            pairs, deferred, side_b, join_keys, in_range, min_support
        )
    return pairs.filter(F.col("meetings") >= min_support)


def _alias_join_side(side: str) -> list[str]:
    return [f"{name} AS {name}_{side}" for name in ("item", "at")]


def _prune_low_support_items(events: DataFrame, min_support: int) -> DataFrame:
    """Drop items that appear in too few shared buckets to reach `min_support`."""
    frequent = (
        events.filter("is_home")
        .groupBy("item")
        .count()
        .filter(F.col("count") >= min_support)
    )
    return materialize(SkewJoin(events, "item").look_up(events, frequent, "left_semi"))


def _assign_buckets(
    df: DataFrame, keys: Sequence[str], distance: int | None
) -> tuple[DataFrame, list[str]]:
    """Return the bucketed rows and the join keys that identify a bucket.

    With a distance, each key is split into range buckets (`span`). A row has one home bucket and
    is replicated to the adjacent bucket within that distance, so two rows in range each appear in
    the other's home bucket. Rows are only compared within a bucket, so `at` is stored as an offset
    from the bucket start, which takes fewer bytes.
    """
    if distance is None:
        return df.selectExpr("*", "true AS is_home"), list(keys)
    width = 2 * distance + 1
    bucket_ids = f"sequence(floor((at - {distance}) / {width}), floor((at + {distance}) / {width}))"
    bucketed = df.selectExpr("*", f"explode({bucket_ids}) AS span")
    bucketed = bucketed.selectExpr("*", f"span = floor(at / {width}) AS is_home")
    return bucketed.withColumn("at", F.expr(f"at - span * {width}")), [*keys, "span"]


def _add_deferred_counts(
    pairs: DataFrame,
    deferred: DataFrame,
    side_b: DataFrame,
    keys: list[str],
    in_range: Column,
    min_support: int,
) -> DataFrame:
    """Add co-occurrences on deferred keys for the pairs that can still reach `min_support`."""
    lookup = deferred.groupBy("item_a").agg(
        F.collect_list(F.struct("at_a", *keys)).alias("ignored")
    )
    # Both item columns can be skewed: a blockbuster or a bot pairs with nearly everything.
    pairs = written_copy(pairs)
    probes = written_copy(
        SkewJoin(pairs, "item_a")
        .join(pairs, lookup, "left")
        .filter(f"meetings + coalesce(array_size(ignored), 0) >= {min_support}")
        .select("item_a", "item_b", "meetings", F.inline_outer("ignored"))
    )
    return (
        SkewJoin(probes, "item_b", *keys)
        .join(probes, side_b, "left")
        .groupBy("item_a", "item_b")
        .agg((F.max("meetings") + F.count_if(in_range)).alias("meetings"))
    )
