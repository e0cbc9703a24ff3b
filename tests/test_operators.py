"""Tests for the generic, non-iterative DataFrame operators."""

import random
import threading
from collections import Counter
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabinreel.operators.as_of import join_as_of
from cabinreel.operators.daily_series import fill_missing_days
from cabinreel.operators.histogram import histogram
from cabinreel.operators.latest import keep_latest
from cabinreel.operators.ranking import number_rows, top_per_group, with_running_total
from cabinreel.operators.scoring import sample_stddev, with_min_max_blend, with_z_score
from cabinreel.operators.skew import BROADCAST_CONFIG_KEY, SkewJoin
from tests.support import (
    assert_rows,
    assert_tables_equal,
    executed_plan,
    create_df,
    collect_rows,
    settings,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def nulls_lowest(values):
    return [(value is not None, value) for value in values]


def numbers(spark, values):
    return create_df(spark, "x double", [(value,) for value in values])


@example_settings(max_examples=10, deadline=None, database=None)
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), *[st.none() | st.integers(-2, 2)] * 2))
)
def test_keep_latest_selects_max_version_with_nulls_lowest(spark, rows):
    expected = {row[0]: row for row in sorted(rows, key=nulls_lowest)}
    versions = create_df(spark, "key int, time int, value int", rows * 2).repartition(3)
    assert_rows(keep_latest(versions, ["key"], ["time", "value"]), expected.values())


def test_z_scores_use_sample_stddev(spark):
    values = np.array([1.0] * 10 + [100.0])
    expected = zip(values, (values - values.mean()) / values.std(ddof=1))
    assert_rows(with_z_score(numbers(spark, values), "x"), expected)


@pytest.mark.parametrize("values", [[], [3.0], [0.1] * 23, [0.3, 0.1 + 0.2, 0.3]])
def test_z_scores_are_null_for_constant_input(spark, values):
    scored = with_z_score(numbers(spark, values).repartition(4), "x")
    assert_rows(scored, [(value, None) for value in values])


def test_sample_stddev_is_exactly_zero_for_constant_input(spark):
    assert (
        numbers(spark, [3.3] * 101).repartition(7).agg(sample_stddev("x")).first()[0]
        == 0.0
    )


def test_blend_applies_min_max_scaling_to_each_column(spark):
    df = create_df(
        spark, "mean double, n bigint", [(1.0, 1), (3.0, 11), (5.0, 6), (None, 1)]
    )
    blended = with_min_max_blend(df, {"mean": 0.6, "n": 0.4}, "score")
    assert_rows(blended.select("score"), [(0.0,), (0.7,), (0.8,), (None,)])
    constant = with_min_max_blend(df.filter("n = 1"), {"n": 1.0}, "score")
    assert_rows(constant.select("score"), [(None,), (None,)])


@pytest.mark.parametrize("values", [[0, 2, 5, 10], [7, 7, 7], [-3.5, 0.1, 0.2, 44]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=5)
    expected = zip(range(5), edges, edges[1:], counts)
    assert_rows(histogram(numbers(spark, [*values, None]), "x", 5), expected)


def test_histogram_is_empty_for_all_null_input(spark):
    assert histogram(numbers(spark, [None]), "x", 5).isEmpty()


def test_missing_days_are_filled_with_zero(spark):
    days = create_df(
        spark, "date date, n bigint", [(date(2024, 3, 1), 5), (date(2024, 2, 28), 2)]
    )
    expected = [(date(2024, 2, 28), 2), (date(2024, 2, 29), 0), (date(2024, 3, 1), 5)]
    assert_rows(fill_missing_days(days), expected)


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("group", F.expr("id % 2"))
    top = top_per_group(df, ["group"], [F.desc("id")], 2)
    assert_rows(top, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])
    assert "row_number(), 2, Partial" in executed_plan(top)


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered = number_rows(spark.range(500).repartition(5), [F.desc("id")])
        assert_rows(numbered, [(499 - position, position) for position in range(500)])


def test_running_total_matches_window_function_for_skewed_key(strained_spark):
    df = strained_spark.range(3000).selectExpr(
        "if(id % 2 = 0, 4, id % 50) AS key",
        "id % 700 / 7 AS value",
        "id % 5 + 1 AS uses",
    )
    expected = df.selectExpr(
        "*",
        "sum(uses) OVER (PARTITION BY key ORDER BY value) AS up_to_here",
        "sum(uses) OVER (PARTITION BY key) AS total",
    )
    with settings(strained_spark, NO_COALESCE_SETTINGS):
        assert_tables_equal(with_running_total(df, "key", "value", "uses"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    facts = strained_spark.range(900).selectExpr(
        "if(id % 3 = 0, 4, nullif(id, 1)) AS key", "id"
    )
    right = strained_spark.range(400).selectExpr("id div 2 * 2 AS key", "id AS value")
    salted = SkewJoin(facts, "key").join(facts, right, how)
    assert_tables_equal(salted, facts.join(right, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(strained_spark):
    facts = strained_spark.range(8000).selectExpr("if(id % 2 = 0, 7, id) AS key", "id")
    keys = strained_spark.range(8000).toDF("key")
    with settings(strained_spark, NO_COALESCE_SETTINGS):
        joined = SkewJoin(facts, "key").join(facts, keys)
        partition_sizes = Counter(collect_rows(joined.select(F.spark_partition_id())))
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1300


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    facts = spark.range(1000).selectExpr("id % 100 AS key", "id")
    lookup = facts.groupBy("key").count()
    for threshold, is_broadcast in (("100000", True), ("100", False)):
        conf = {
            BROADCAST_CONFIG_KEY: threshold,
            "spark.sql.autoBroadcastJoinThreshold": "1",
        }
        with settings(spark, conf):
            plan = executed_plan(SkewJoin(facts, "key").look_up(facts, lookup))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="repeat unmatched rows"):
        SkewJoin(spark.range(1), "id").join(spark.range(1), spark.range(1), "full")


def test_salted_join_distributes_duplicate_rows_across_partitions(strained_spark):
    duplicates = strained_spark.range(0, 6400, 1, 64).selectExpr(
        "if(id < 0, id, 7) AS key"
    )
    with settings(strained_spark, NO_COALESCE_SETTINGS):
        joined = SkewJoin(duplicates, "key").join(
            duplicates, strained_spark.range(9).toDF("key")
        )
        assert (
            max(Counter(collect_rows(joined.select(F.spark_partition_id()))).values())
            < 2000
        )


def test_self_join_on_small_hot_key_is_balanced_across_partitions(spark):
    df = spark.range(2000).selectExpr("id div 5000 AS key", "id")
    pairs = SkewJoin(df, "key").pair_up(df, df.toDF("key", "other"))
    partition_sizes = [
        size for _, size in collect_rows(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000**2 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_salt_does_not_depend_on_floating_point_error(strained_spark):
    facts = strained_spark.range(0, 500, 1, 2).selectExpr("id % 2 AS key", "id")
    skew_join = SkewJoin(facts, "key")
    keys = strained_spark.range(2).toDF("key")
    with settings(strained_spark, NO_COALESCE_SETTINGS):
        first, retried = (
            skew_join.join(facts.withColumn("total", F.lit(total)), keys).select(
                "id", F.spark_partition_id()
            )
            for total in (0.3, 0.1 + 0.2)
        )
        assert_tables_equal(first, retried)


@pytest.mark.parametrize("period", [1, 7, 1000])
def test_as_of_join_matches_brute_force_search(strained_spark, period):
    rng = random.Random(period)
    times = [None, *range(-40, 40)]
    left = [(rng.randrange(4), rng.choice(times)) for _ in range(150)]
    right = [
        (rng.randrange(3), rng.choice(times), rng.choice([None, 1, 2]))
        for _ in range(40)
    ]

    def find_latest_match(key, time):
        candidates = [
            r[1:]
            for r in right
            if r[0] == key and None not in (time, r[1]) and r[1] <= time
        ]
        return max(candidates, key=nulls_lowest, default=(None, None))

    joined = join_as_of(
        create_df(strained_spark, "key int, time bigint", left),
        create_df(strained_spark, "key int, time bigint, value int", right),
        ["key"],
        "time",
        ["value"],
        period,
    )
    actual = joined.selectExpr("key", "time", "match.time AS since", "match.value")
    assert_rows(actual, [(*row, *find_latest_match(*row)) for row in left])
