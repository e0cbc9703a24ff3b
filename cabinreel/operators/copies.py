"""Detect duplicate sets so that expensive comparisons run on one representative per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import materialize

_SIGNATURE_COLUMNS = ("size", "hash_0", "hash_1")


def find_duplicate_sets(
    rows: DataFrame,
    set_col: str,
    columns: Sequence[str],
    min_size: int = 1,
    **extra_aggs: Column,
) -> DataFrame:
    """Return `<set_col>, size, representative, copies` for sets with at least `min_size` rows.

    `rows` must be distinct. Sets are duplicates if they have the same size and the same 128-bit
    hash of `columns`. The lowest id in each group is its representative. `extra_aggs` defines
    additional aggregates per set.
    """
    hashes = (
        F.expr(f"bit_xor(xxhash64({seed}, {', '.join(columns)})) AS hash_{seed}")
        for seed in (0, 1)
    )
    agg_exprs = (expr.alias(name) for name, expr in extra_aggs.items())
    signatures = rows.groupBy(set_col).agg(
        F.count("*").alias("size"), *hashes, *agg_exprs
    )
    signatures = materialize(signatures.filter(F.col("size") >= min_size))
    groups = signatures.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.min(set_col).alias("representative"), F.count("*").alias("copies")
    )
    joined = SkewJoin(signatures, *_SIGNATURE_COLUMNS).look_up(signatures, groups)
    return materialize(
        joined.select(set_col, "size", "representative", "copies", *extra_aggs)
    )
