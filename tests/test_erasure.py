"""Tests for account erasure: batching, idempotency, failure recovery and physical deletion."""

from unittest import mock

import pytest

from cabinreel.operators.skew import BROADCAST_CONFIG_KEY
from cabinreel.plans.incremental.erasure import ErasableStore, account_erasure
from cabinreel.sources.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows,
    create_df,
    create_ratings_df,
    settings,
    write_tables,
)
from tests.usage import measured

EXPECTED_REMAINING = [(2, "A", None, 0, 0), (3, "A", 3.0, 2, 2), (4, "A", 4.0, 1, 0)]
# Of 400 users, user 0 is flagged for rating volume. User 1 would be next once user 0 is erased.
BULK_RATINGS = [
    (user, movie, 4.0, 0)
    for user in range(400)
    for movie in range({0: 200, 1: 55}.get(user, 50))
]
BULK_MOVIES = [(0, None, "A"), (50, None, "A"), (199, None, "A")]
BULK_EXPECTED_REMAINING = [(0, "A", 4.0, 399, 0), (50, "A", 4.0, 1, 0)]


@pytest.fixture
def erase(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        movies=[(1, None, "A|B"), (2, None, "A"), (3, None, "A|A"), (4, None, "A")],
        ratings=[
            (1, 1, 5.0, 0),
            (2, 2, 5.0, 0),
            (3, 2, None, 0),
            (3, 3, 3.0, 0),
            (3, 4, 4.0, 0),
        ],
        tags=[
            (3, 1, "stays", 0),
            (1, 3, "goes", 0),
            (3, 3, "stays", 0),
            (2, 3, None, 0),
        ],
    )

    def run_erasure(*user_ids):
        accounts = create_df(spark, "user_id bigint", zip(user_ids))
        return account_erasure(spark, data_dir, str(tmp_path / "output"), accounts)

    return run_erasure


@pytest.fixture
def store(spark, tmp_path):
    return ErasableStore(
        spark, create_df(spark, "movies", [(0, None, "A")]), str(tmp_path)
    )


def test_erasure_purges_rows_from_files_and_rewrites_only_affected_movies(
    spark, tmp_path, erase
):
    assert_rows(erase(1, 2, 2, 99), EXPECTED_REMAINING)
    silver_df = spark.read.parquet(
        str(tmp_path / "output/silver"), recursiveFileLookup=True
    )
    assert_rows(silver_df.select("user_id").distinct(), [(3,)])
    assert_rows(erase(2, 1), EXPECTED_REMAINING)
    gold = ErasableStore(
        spark, create_df(spark, "movies", []), str(tmp_path / "output")
    ).gold
    assert_rows(gold.read_batches(1).select("movie_id"), [(1,), (2,), (3,)])


def test_batched_erasure_recovers_from_failure_and_warns_about_stale_files(erase):
    erase(2)
    with mock.patch.object(Warehouse, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        erase(1)
    with pytest.warns(UserWarning, match="delete these outdated versions of silver/"):
        assert_rows(erase(1), EXPECTED_REMAINING)


def test_latest_ratings_are_computed_once_for_storing_and_flagging(spark, tmp_path):
    data_dir = write_tables(tmp_path, movies=BULK_MOVIES, ratings=BULK_RATINGS)
    with measured(spark) as usage:
        assert_rows(account_erasure(spark, data_dir), BULK_EXPECTED_REMAINING)
    assert usage.shuffled_rows < 1.5 * len(BULK_RATINGS)


def test_rerun_does_not_flag_additional_accounts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input", movies=BULK_MOVIES, ratings=BULK_RATINGS
    )
    for _ in range(2):
        assert_rows(
            account_erasure(spark, data_dir, str(tmp_path / "output")),
            BULK_EXPECTED_REMAINING,
        )


def test_skew_detection_runs_only_when_account_list_exceeds_broadcast_limit(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, movies=BULK_MOVIES, ratings=BULK_RATINGS)
    with measured(spark) as broadcast_usage:
        assert_rows(account_erasure(spark, data_dir), BULK_EXPECTED_REMAINING)
    with settings(spark, {BROADCAST_CONFIG_KEY: "1"}), measured(
        spark
    ) as no_broadcast_usage:
        assert_rows(account_erasure(spark, data_dir), BULK_EXPECTED_REMAINING)
    assert no_broadcast_usage.read_rows - broadcast_usage.read_rows >= len(BULK_RATINGS)


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_SETTINGS])
def test_erasure_handles_null_ids_and_duplicate_rows(spark, tmp_path, limits):
    data_dir = write_tables(
        tmp_path / "input",
        movies=[(1, None, "A"), (1, None, "A"), (2, None, None), (None, None, "A")],
        ratings=[(1, 1, 5.0, 0), (2, 1, 3.0, None), (2, 2, 1.0, 0), (None, 1, 1.0, 0)]
        * 2,
        tags=[(1, None, "goes", 0), (2, None, "stays", 0), (None, 1, "stays", None)]
        * 2,
    )
    accounts = create_df(spark, "user_id bigint", [(1,), (1,), (None,)])
    with settings(spark, limits):
        gold = account_erasure(spark, data_dir, str(tmp_path / "output"), accounts)
        assert_rows(gold, [(1, "A", 3.0, 1, 2)] * 2)
    tags = Warehouse(spark, str(tmp_path / "output")).read("silver/tags")
    assert_rows(tags.select("user_id", "movie_id"), [(2, None), (None, 1)] * 2)


def test_erasure_affecting_many_movies_scans_ratings_three_times_without_shuffle(
    spark, store
):
    num_users, num_movies = 400, 50
    ratings = create_ratings_df(
        spark, {movie: [4.0] * num_users for movie in range(num_movies)}
    )
    store.load(ratings, create_df(spark, "tags", []))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), measured(
        spark
    ) as usage:
        store.erase(create_df(spark, "user_id bigint", [(0,)]))
    assert_rows(store.current(), [(0, "A", 4.0, num_users - 1, 0)])
    assert usage.read_rows < 3.5 * num_users * num_movies
    assert usage.shuffled_rows < num_users * num_movies / 10


def test_erasure_affecting_few_movies_aggregates_only_their_ratings(spark, store):
    unaffected = {movie: [4.0] for movie in range(1, 2000)}
    store.load(
        create_ratings_df(spark, {0: [3.0, 5.0], **unaffected}),
        create_df(spark, "tags", []),
    )
    with measured(spark) as usage:
        store.erase(create_df(spark, "user_id bigint", [(1,)]))
    assert_rows(store.current(), [(0, "A", 3.0, 1, 0)])
    assert usage.shuffled_rows < len(unaffected) / 10


@pytest.mark.parametrize(
    ("users", "rewritten", "gold"),
    [
        ([], [], (4.0, 2, 1)),
        ([1], ["silver/ratings"], (3.0, 1, 1)),
        ([2], ["silver/tags"], (4.0, 2, 0)),
        ([3], ["silver/tags"], (4.0, 2, 1)),
    ],
)
def test_only_tables_with_deleted_rows_are_rewritten(
    spark, store, users, rewritten, gold
):
    tags = create_df(
        spark, "tags", [(2, 0, "counted", 0), (3, None, "without a movie", 0)]
    )
    store.load(create_ratings_df(spark, {0: [3.0, 5.0]}), tags)
    old_paths = {
        name: store.silver.location(name) for name in ("silver/ratings", "silver/tags")
    }
    store.erase(create_df(spark, "user_id bigint", zip(users)))
    assert [
        name for name in old_paths if store.silver.location(name) != old_paths[name]
    ] == rewritten
    assert_rows(store.current(), [(0, "A", *gold)])
