"""Exact Jaccard similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Sets are stored as one row per member throughout, so there is no limit on set size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinreel.operators.copies import find_duplicate_sets
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import materialize, written_copy

_PARITY_WORDS = ("parity_0", "parity_1", "parity_2", "parity_3")


def find_similar_sets(
    df: DataFrame, id_col: str, member_col: str, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return `owner_a < owner_b, shared, similarity` for pairs with similarity >= `threshold`.

    Duplicate sets are compared once, through a representative. Highly similar sets must share one
    of their rarest members, so candidates are generated from those only, skipping frequent members.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    ratio = Fraction(str(threshold))
    members = written_copy(
        df.selectExpr(f"{id_col} AS owner", f"{member_col} AS member").distinct()
    )
    sets = find_duplicate_sets(
        members, "owner", ["member"], min_size, **_parity_bitmap()
    )
    distinct_sets = sets.filter("owner = representative")
    candidates = _generate_candidate_pairs(
        materialize(_build_prefixes(members, distinct_sets, ratio)), ratio
    )
    identical = distinct_sets.filter("copies > 1").selectExpr(
        "owner AS small", "owner AS large", "size AS shared", "1D AS similarity"
    )
    pairs = materialize(
        _verify_candidate_pairs(candidates, members, ratio).unionByName(identical)
    )
    return _expand_duplicate_matches(pairs, sets.select("representative", "owner"))


def _parity_bitmap() -> dict[str, Column]:
    """Return one aggregate per 64-bit word of a bitmap in which each set member flips one bit."""
    bit_pos = f"pmod(hash(member), {64 * len(_PARITY_WORDS)})"
    return {
        name: F.expr(
            f"bit_xor(if({bit_pos} div 64 = {word}, shiftleft(1L, {bit_pos} % 64), 0L))"
        )
        for word, name in enumerate(_PARITY_WORDS)
    }


def _build_prefixes(
    members: DataFrame, distinct_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return each set's prefix: enough of its rarest members that the rest cannot reach `ratio`.

    Members are ordered by frequency bucket (`grade`). The number of buckets is fixed, which bounds
    the window over each set. Taking whole buckets only lengthens a prefix, so results stay exact.
    """
    num, denom = ratio.numerator, ratio.denominator
    bucket_expr = "floor(8 * log2(count(*))) * 256 + pmod(hash(member), 256) AS grade"
    member_buckets = members.groupBy("member").agg(F.expr(bucket_expr))
    owner_join = SkewJoin(members, "owner")
    deduplicated = owner_join.look_up(
        members, distinct_sets.select("owner"), "left_semi"
    )
    bucketed = written_copy(
        SkewJoin(members, "member").look_up(deduplicated, member_buckets)
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("owner").orderBy(F.desc("grade"))
    )
    # The smaller set in a pair needs a higher overlap fraction, so a shorter prefix is enough.
    prefix_bounds = (
        bucketed.groupBy("owner", "grade")
        .count()
        .withColumn("rest", suffix_size)
        .join(distinct_sets, "owner")
        .groupBy("owner", "size", *_PARITY_WORDS)
        .agg(
            F.expr(
                f"max(grade) FILTER (WHERE rest * {denom} >= size * {num}) AS as_large"
            ),
            F.expr(
                f"max(grade) FILTER (WHERE rest * {denom + num} >= size * {2 * num}) AS as_small"
            ),
        )
    )
    return (
        owner_join.look_up(bucketed, prefix_bounds)
        .filter("grade <= as_large")
        .select(
            "member",
            F.struct("size", "owner", *_PARITY_WORDS).alias("set"),
            F.expr("grade <= as_small AS in_short_prefix"),
        )
    )


def _generate_candidate_pairs(prefixes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return pairs with overlapping prefixes that pass the size and bitmap filters.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference (Sandes et al., 2020).
    """
    num, denom = ratio.numerator, ratio.denominator
    hamming_dist = " + ".join(
        f"bit_count(small.{word} ^ large.{word})" for word in _PARITY_WORDS
    )
    large_side = prefixes.selectExpr("member", "set AS large")
    small_side = prefixes.filter("in_short_prefix").selectExpr("member", "set AS small")
    return (
        SkewJoin(prefixes, "member")
        .pair_up(large_side, small_side)
        .filter(f"small < large AND small.size * {denom} >= large.size * {num}")
        .filter(
            f"({hamming_dist}) * {denom + num}L <= (small.size + large.size) * {denom - num}"
        )
        .selectExpr(
            "small.size + large.size AS both_sizes",
            "small.owner AS small",
            "large.owner AS large",
        )
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, ratio: Fraction
) -> DataFrame:
    """Count the shared members of each candidate pair and keep pairs that meet the threshold."""
    small_members = members.withColumnRenamed("owner", "small")
    return (
        SkewJoin(small_members, "small")
        .join(small_members, candidates)
        .join(members.withColumnRenamed("owner", "large"), ["large", "member"])
        .groupBy("small", "large", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .filter(
            f"shared * {ratio.denominator} >= (both_sizes - shared) * {ratio.numerator}"
        )
        .selectExpr(
            "small", "large", "shared", "shared / (both_sizes - shared) AS similarity"
        )
    )


def _expand_duplicate_matches(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand matches between representatives to all owners in their duplicate groups."""
    set_join = SkewJoin(owners, "representative")
    expanded = set_join.join(
        owners, pairs.withColumn("representative", F.col("small"))
    ).selectExpr(
        "large AS representative",
        "owner AS other",
        "small = large AS same",
        "shared",
        "similarity",
    )
    return (
        set_join.pair_up(expanded, owners)
        .filter("NOT same OR other < owner")
        .selectExpr(
            "least(other, owner) AS owner_a",
            "greatest(other, owner) AS owner_b",
            "shared",
            "similarity",
        )
    )
