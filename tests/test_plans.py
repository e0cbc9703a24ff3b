"""Tests for physical plan properties that keep the main jobs efficient at scale, and sort order."""

import re

import pytest

from cabinreel.jobs import find_jobs
from tests.support import final_plan, collect_rows

JOBS = find_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "top_genre_trend",
        "hidden_gems",
        "gem_genre_lift",
        "gold_metric_summary",
        "user_volume_anomalies",
        "user_activity_histogram",
        "spike_day_drilldown",
        "movie_rating_history",
    ],
)
def test_ratings_are_scanned_once_and_stay_in_the_jvm(strained_spark, medium_dir, name):
    plan = final_plan(JOBS[name](strained_spark, medium_dir))
    assert len(re.findall(r"FileScan parquet .*rating#", plan)) == 1
    assert "partial_max(struct(epoch_s" in plan
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    assert "ReadSchema: struct<genres:string>" in final_plan(
        JOBS["genre_fanout"](spark, small_dir)
    )
    plan = final_plan(JOBS["approx_rolling_raters"](spark, small_dir))
    assert (
        "[IsNotNull(epoch_s)], ReadSchema: struct<user_id:bigint,epoch_s:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("top_genre_trend", ["rank"], False),
        ("genre_vocabulary", ["genre"], False),
        ("uniform_rating_anomalies", ["variance_z_score"], False),
        ("user_volume_anomalies", ["z_score"], True),
        ("daily_volume_anomalies", ["z_score"], True),
        ("recent_releases", ["rating_count", "avg_rating"], True),
        ("hidden_gems", ["avg_rating"], True),
        ("gem_genre_lift", ["over_representation"], True),
        ("catalog_genre_coverage", ["movie_count"], True),
    ],
)
def test_reports_are_sorted(spark, small_dir, name, columns, descending):
    values = collect_rows(JOBS[name](spark, small_dir), *columns)
    assert values and values == sorted(values, reverse=descending)
