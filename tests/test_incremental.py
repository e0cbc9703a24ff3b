"""Tests for incremental batch loads: failure recovery, idempotency and minimal rewrites."""

import pytest

from cabinreel.definitions import load_sql_definition
from cabinreel.plans.incremental.deliveries import LateRowsError
from cabinreel.plans.incremental.gold import GoldStore, gold_incremental_refresh
from cabinreel.plans.incremental.movies import movies_upsert
from cabinreel.plans.incremental.ratings import (
    RatingStore,
    RatingCountStore,
    rating_change_feed,
    ratings_upsert,
)
from tests.support import (
    assert_rows,
    assert_tables_equal,
    failing_write,
    create_df,
    query_duckdb,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ratings_upsert, "ratings"),
        (rating_change_feed, "ratings"),
        (movies_upsert, "movie_genres"),
        (gold_incremental_refresh, "rating_tally"),
        (gold_incremental_refresh, "movie_genre_metrics"),
    ],
)
def test_failed_job_resumes_without_duplicate_writes(
    spark, awkward_dir, tmp_path, job, table
):
    with failing_write(table, batch_no=2), pytest.raises(OSError):
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result = job(spark, awkward_dir, str(tmp_path))
        assert_tables_equal(
            result, query_duckdb(awkward_dir, load_sql_definition(job.__name__))
        )
    writes = [
        (path.parent, path.name.partition("-")[2]) for path in tmp_path.glob("*/v*")
    ]
    assert len(writes) == len(set(writes))


def test_change_feed_excludes_no_op_updates(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    existing = [(1, 1, 3.0, 10), (1, 2, 3.0, 10), (1, 3, None, None), (1, 4, 3.0, 10)]
    stale = (1, 1, 5.0, 9)
    retracted = (1, 2, None, 11)
    new = (2, 1, None, None)
    store.merge(create_df(spark, "ratings", existing), 0)
    for batch_no in (1, 1, 2):
        store.merge(
            create_df(spark, "ratings", [*existing, stale, retracted, new, new]),
            batch_no,
        )
    expected = [
        (1, 1, 2, "update", 3.0, 10, None, 11),
        (1, 2, 1, "insert", None, None, None, None),
    ]
    assert_rows(store.changes_in(1), expected)
    assert all("batch-1/" in file for file in store.changes_in(1).inputFiles())
    assert store.changes_in(2).isEmpty()


def test_mean_stays_exact_after_value_is_retracted(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    count_store = RatingCountStore(spark, str(tmp_path))
    batches = [[(1, 1, 1e300, 0), (2, 1, 3.3, 0)], [(1, 1, 4.0, 1), (2, 1, 4.0, 1)]]
    for batch_no, rows in enumerate(batches):
        store.merge(create_df(spark, "ratings", rows), batch_no)
        count_store.apply(store.changes_in(batch_no), batch_no)
    assert count_store.metrics_of(
        create_df(spark, "movie_id bigint", [(1,)])
    ).first() == (1, 2, 4.0)


def test_gold_refresh_raises_when_part_of_a_batch_arrives_late(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    new_ratings = [(1, 1, 4.0, 0, 1)]
    ratings_only_dir = write_tables(tmp_path / "a", rating_updates=new_ratings)
    full_batch_dir = write_tables(
        tmp_path / "b", rating_updates=new_ratings, movie_updates=[(1, "", "", 1)]
    )
    gold_incremental_refresh(spark, ratings_only_dir, output_dir)
    with pytest.raises(ValueError, match="delivery 1"):
        gold_incremental_refresh(spark, full_batch_dir, output_dir)


@pytest.mark.parametrize(
    ("job", "table", "late_row"),
    [
        (ratings_upsert, "rating_updates", (2, 1, 4.0, 0, 1)),
        (ratings_upsert, "ratings", (2, 1, 4.0, 0)),
        (rating_change_feed, "rating_updates", (1, 1, 1.0, 2, 2)),
        (movies_upsert, "movie_updates", (2, "B", "A", 1)),
        (gold_incremental_refresh, "rating_updates", (2, 1, 4.0, 0, 3)),
        (gold_incremental_refresh, "movie_updates", (2, "B", "A", 1)),
    ],
)
def test_ignores_duplicate_rows_but_raises_on_late_rows(
    spark, tmp_path, job, table, late_row
):
    tables = {
        "ratings": [(1, 1, 3.0, 0)],
        "rating_updates": [(1, 1, 4.0, 1, 1), (1, 1, 5.0, 3, 3)],
        "movie_updates": [(1, "A", "A", 1)],
    }

    def run_job(step, *extra_rows):
        data_dir = write_tables(
            tmp_path / step, **tables | {table: [*tables[table], *extra_rows]}
        )
        return job(spark, data_dir, str(tmp_path / "output")).toArrow()

    assert_tables_equal(run_job("first"), run_job("resent", tables[table][0]))
    with pytest.raises(LateRowsError):
        run_job("late", late_row, late_row)


def test_gold_refresh_writes_affected_movies_only(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        movies=[
            (1, "Untouched", "A"),
            (2, "Relabelled", "A|B"),
            (3, "Unlabelled", "A"),
        ],
        ratings=[(1, movie, 4.0, 0) for movie in (1, 2, 3, 4)],
        movie_updates=[
            (2, "Relabelled", "B|C", 1),
            (3, None, None, 1),
            (4, "Listed late", "A", 2),
        ],
    )
    output_dir = str(tmp_path / "output")
    gold = gold_incremental_refresh(spark, data_dir, output_dir).select(
        "movie_id", "genre"
    )
    assert_rows(gold, [(1, "A"), (2, "B"), (2, "C"), (4, "A")])
    rewritten = (
        GoldStore(spark, output_dir).table.read_batches(1).select("movie_id").distinct()
    )
    assert_rows(rewritten, [(2,), (3,), (4,)])
