"""Skew-aware joins for fact tables where a single key may account for a large share of the rows."""

import re
from collections.abc import Callable
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from cabinreel.runtime.sizing import estimate_num_partitions, task_rows

# Session config for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_CONFIG_KEY = "spark.cabinreel.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SALT_BUCKETS_PER_PARTITION = 32
# Upper bound on the number of keys that can each fill a quarter of a partition.
_HOT_KEYS_PER_PARTITION = 4
_FEWEST_HOT_KEYS, _MOST_HOT_KEYS = 500, 300_000
# Spark's approx_top_k sketch supports at most one million counters.
_COUNTERS_PER_KEY = 3
# Maps are not hashable, and a recomputed float sum can differ in its last bit, changing the salt.
_UNSALTABLE_TYPE_PATTERN = re.compile(r"\b(float|double|map|variant)\b")
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes, or 0 if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


class SkewJoin:
    """Profiles a fact table's join keys once, for repeated joins on the table or a subset of it.

    Hot keys are salted: their fact rows are split into buckets much smaller than a partition, and
    the matching rows on the other side are replicated to each bucket. The salt is a hash of the
    row and its partition ID, so exact duplicates stay distributed and retries are deterministic.

    Profiling scans `facts`, so it should be stored or materialized.
    """

    def __init__(self, facts: DataFrame, *keys: str):
        self._facts = facts
        self._keys = list(keys)
        self._fingerprint = f"xxhash64({', '.join(keys)})"
        self._partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._broadcast_bytes = get_broadcast_threshold(facts.sparkSession)

    def join(self, facts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted join with any table. `how` must be inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted {how} join would repeat unmatched rows")
        join_keys = [*self._keys, "_salt"]
        salted, replicated = self._salted(facts, other)
        if self._is_large:
            # The fact side is shuffled to match, unless `other` is small enough to be broadcast.
            replicated = replicated.repartition(
                max(self._tasks, self._partitions), *join_keys
            )
        return salted.join(replicated, join_keys, how).drop("_salt")

    def regroup(self, facts: DataFrame, key: str) -> DataFrame:
        """Repartition the facts, joined or not, for aggregation by a high-cardinality `key`.

        Otherwise each task would hold partial aggregates for most of the groups. Facts that fit
        in a single task are returned unchanged.
        """
        return facts.repartition(self._tasks, key) if self._is_large else facts

    def aggregate(self, agg_func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate by the keys with a bounded task size. Intended for mostly unique keys.

        Map-side aggregation holds a whole file split in one task and barely reduces the shuffle.
        It is therefore used only for hot keys, and the remaining rows are repartitioned first.
        """
        if not self._is_large:
            return agg_func(self._facts)
        is_hot = self._slices > 1
        non_hot_rows = self._facts.filter(~is_hot).repartition(self._tasks, *self._keys)
        return agg_func(non_hot_rows).union(agg_func(self._facts.filter(is_hot)))

    def repeated_keys(self, count_col: str) -> DataFrame:
        """Return duplicate keys with row counts in `count_col`. Intended for mostly unique keys."""
        cols = [*self._keys, "_salt"]
        buckets = (
            self._dealt(self._facts)
            .select(*cols)
            .repartition(self._tasks, *cols)
            .groupBy(*cols)
        )
        return (
            buckets.agg(F.count("*").alias(count_col))
            .filter((F.col(count_col) > 1) | (self._slices > 1))
            .groupBy(*self._keys)
            .agg(F.sum(count_col).alias(count_col))
            .filter(F.col(count_col) > 1)
        )

    def partition(self, facts: DataFrame) -> DataFrame:
        """Repartition facts that have no hot keys, so both sides of a self-join share a shuffle."""
        return facts.repartition(self._partitions, *self._keys)

    def pair_up(
        self,
        facts: DataFrame,
        other: DataFrame,
        counted_by: str | None = None,
        most_per_key: int | None = None,
    ) -> DataFrame:
        """Run a salted inner join with high fan-out (far more output rows than input rows).

        Adaptive query execution sizes tasks by their input and would coalesce the salt buckets,
        so the partition count is fixed. `counted_by` optionally names the column the pairs will
        be grouped by. If set, `other` (which should be stored) is counted and, if small enough,
        broadcast to facts partitioned by that column, which avoids shuffling the pairs.

        `most_per_key` is an optional upper bound on the rows per key on either side. If the pairs
        for such a key fit in one task, profiling and salting are skipped.
        """
        if counted_by and self._fits_in_broadcast(other, other.count):
            partitioned = facts.repartition(self._partitions, counted_by)
            return partitioned.sortWithinPartitions(counted_by).join(
                F.broadcast(other), self._keys
            )
        if most_per_key is not None and most_per_key**2 <= task_rows(
            facts.sparkSession
        ):
            return self.partition(facts).join(other, self._keys)
        join_keys = [*self._keys, "_salt"]
        salted, replicated = self._salted(facts, other)
        return (
            salted.repartition(self._partitions, *join_keys)
            .join(replicated, join_keys)
            .drop("_salt")
        )

    def look_up(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        size: int | None = None,
    ) -> DataFrame:
        """Join with a lookup table that has at most one row per profiled key and no other rows.

        The distinct key count bounds the table's size, so it is broadcast if that bound is small.
        If the row count of `lookup` is known, pass it as `size`; it may then contain any keys.
        """
        if self._fits_in_broadcast(
            lookup, lambda: self._key_count if size is None else size
        ):
            return facts.join(F.broadcast(lookup), self._keys, how)
        return self.join(facts, lookup, how)

    def _salted(
        self, facts: DataFrame, other: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        all_salts = F.explode(F.sequence(F.lit(0), self._slices - 1))
        return self._dealt(facts), other.withColumn("_salt", all_salts)

    def _dealt(self, facts: DataFrame) -> DataFrame:
        hash_cols = [
            name
            for name, dtype in facts.dtypes
            if not _UNSALTABLE_TYPE_PATTERN.search(dtype)
        ]
        row_hash = F.xxhash64(*hash_cols, F.spark_partition_id())
        return facts.withColumn("_salt", F.pmod(row_hash, self._slices).cast("int"))

    def _fits_in_broadcast(
        self, df: DataFrame, get_max_rows: Callable[[], int]
    ) -> bool:
        fields = df.schema.fields
        if not all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in fields):
            return False
        row_bytes = 8 * (len(fields) + 1)
        return (
            self._broadcast_bytes > 0
            and get_max_rows() * row_bytes <= self._broadcast_bytes
        )

    @cached_property
    def _key_count(self) -> int:
        """The distinct key count, estimated without a shuffle, plus five standard errors."""
        approx_count = self._facts.selectExpr(
            f"approx_count_distinct({self._fingerprint}, 0.05)"
        )
        return ceil(approx_count.first()[0] * 1.25)

    @cached_property
    def _sketch(self) -> Row:
        """The row count and the approximate most frequent keys, computed without a shuffle."""
        target_k = _HOT_KEYS_PER_PARTITION * self._partitions
        top_k = min(max(target_k, _FEWEST_HOT_KEYS), _MOST_HOT_KEYS)
        return (
            self._facts.selectExpr(f"{self._fingerprint} AS key")
            .selectExpr(
                "count(*)", f"approx_top_k(key, {top_k}, {_COUNTERS_PER_KEY * top_k})"
            )
            .first()
        )

    @property
    def _size(self) -> int:
        return self._sketch[0]

    @property
    def _is_large(self) -> bool:
        return self._size > task_rows(self._facts.sparkSession)

    @property
    def _tasks(self) -> int:
        return estimate_num_partitions(self._facts.sparkSession, self._size)

    @cached_property
    def _slices(self) -> Column:
        """The number of salt buckets for each row's key."""
        key_hash, (row_count, top_keys) = self._fingerprint, self._sketch
        bucket_size = max(
            row_count // (_SALT_BUCKETS_PER_PARTITION * self._partitions), 1
        )
        hot_keys = {
            f"{key}L": ceil(size / bucket_size)
            for key, size in top_keys
            if size > bucket_size
        }
        if not hot_keys:
            return F.lit(1)
        entries = ", ".join(
            f"{key}, {num_buckets}" for key, num_buckets in hot_keys.items()
        )
        return F.expr(
            f"if({key_hash} IN ({', '.join(hot_keys)}), map({entries})[{key_hash}], 1)"
        )
