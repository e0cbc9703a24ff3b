"""Tests that file-source streams match their batch definitions across restarts and failures."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabinreel.definitions import load_sql_definition
from cabinreel.streaming import behaviour, ingest, ratings, traffic
from cabinreel.streaming.base import stream_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    arrow_table,
    assert_rows,
    assert_tables_equal,
    failing_write,
    query_duckdb,
    collect_rows,
)
from tests.usage import measured

TABLES = generate_edge_case_tables()
WEEK = 7 * 86_400


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with two state partitions, enough to distribute keys and fast to restart."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def write_input_batch(data_dir: Path, table: str, rows: list[tuple]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to force a replay, simulating a crash after the sink write."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        ratings.stream_latest_ratings,
        ratings.stream_movie_metrics,
        traffic.stream_daily_anomalies,
        traffic.stream_genre_volume,
        behaviour.stream_rating_sessions,
        behaviour.stream_burst_alerts,
        behaviour.stream_tag_rating_match,
    ],
)
def test_stream_matches_batch_result_after_restarts_and_replays(
    spark, awkward_dir, tmp_path, job
):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    write_input_batch(input_dir, "movies", TABLES["movies"])
    for batch_no in range(3):
        for table in ("ratings", "tags", "rating_updates"):
            write_input_batch(input_dir, table, TABLES[table][batch_no::3])
        if batch_no == 2:
            delete_last_commit(output_dir)
        result = job(spark, str(input_dir), str(output_dir))
    assert_tables_equal(
        result, query_duckdb(awkward_dir, load_sql_definition(job.__name__))
    )


def test_late_event_merges_two_sessions_in_running_query(spark, tmp_path):
    write_input_batch(
        tmp_path, "ratings", [(1, 1, 2.0, 0), (1, 2, 4.0, 3600), (1, 3, None, 5401)]
    )
    job = behaviour.RatingSessions(spark)
    query = job.follow(stream_table(spark, str(tmp_path), "ratings"), every="0 seconds")
    try:
        query.processAllAvailable()
        assert job.result().count() == 3
        write_input_batch(tmp_path / "staged", "ratings", [(1, 4, None, 1800)])
        (tmp_path / "staged/ratings.parquet/0.parquet").rename(
            tmp_path / "ratings.parquet/late"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("event_count", "avg_rating"), [(3, 3.0), (1, None)])


def test_new_events_rewrite_only_affected_sessions(spark, tmp_path):
    job = behaviour.RatingSessions(spark)
    for event_times in (range(0, 72_000_000, 3600), [5400, 71_000_000]):
        write_input_batch(
            tmp_path, "ratings", [(1, 1, 3.0, time) for time in event_times]
        )
        sessions = job.catch_up(stream_table(spark, str(tmp_path), "ratings"))
    written = job.sessions.read_batches(1).select("start_s", "event_count")
    assert_rows(written, [(3600, 3), (7200, 0), (70_999_200, 2)])
    assert sessions.count() == 19_999


def test_burst_detection_shuffles_few_bytes_per_event(spark, tmp_path):
    rng = random.Random(1)
    events = [
        (n // 80, n % 80, 3.0, rng.randrange(10**9, 2 * 10**9)) for n in range(24_000)
    ]
    write_input_batch(tmp_path, "ratings", events)
    with measured(spark) as metrics:
        assert_rows(behaviour.stream_burst_alerts(spark, str(tmp_path)), [])
    assert metrics.shuffled_bytes < 20 * len(events)


def test_large_burst_is_aggregated_across_multiple_tasks(spark, tmp_path):
    write_input_batch(
        tmp_path, "ratings", [(1, movie, 3.0, movie % 60) for movie in range(6000)]
    )
    with measured(spark) as metrics:
        alerts = behaviour.stream_burst_alerts(spark, str(tmp_path))
    assert_rows(alerts, [(1, datetime(1970, 1, 1), 6000)])
    assert metrics.task_rows < 4000


def test_burst_counts_handle_null_ids_duplicates_and_edge_timestamps_across_batches(
    spark, tmp_path
):
    pre_epoch = [(1, n, None, -1 - 59 * (n % 2)) for n in range(10)]
    across_windows = [(2, n, 3.0, n - 5) for n in range(10)]
    out_of_range = [(3, n // 2, 3.0, (-1) ** n * 2**62) for n in range(10)]
    null_timestamps = [(4, n, 3.0, None) for n in range(10)]
    null_ids = [(None, n or None, 3.0, 119) for n in range(10)]
    events = pre_epoch + across_windows + out_of_range + null_timestamps + null_ids
    for batch in (events[::2], [], events * 2):
        write_input_batch(tmp_path, "ratings", batch)
        alerts = behaviour.stream_burst_alerts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    window_starts = {
        1: datetime(1969, 12, 31, 23, 59),
        3: None,
        None: datetime(1970, 1, 1, 0, 1),
    }
    assert_rows(alerts, [(user, start, 10) for user, start in window_starts.items()])


def test_starting_query_preserves_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    ratings.stream_latest_ratings(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def run_ingest():
        job = ingest.CsvIngest(spark, str(output_dir))
        return job.catch_up(ingest.stream_rating_files(spark, str(input_dir))).drop(
            "source_file"
        )

    assert_rows(run_ingest(), [])
    # The malformed lines are synthetic test data.
    (input_dir / "ratings-0007.csv").write_text(
        "header\n1,1,4.0,5\n1,1,4.0,5\n\nx,1,4.0,9\n"
    )
    assert_rows(run_ingest(), [(7, 3, 1, 9)])
    delete_last_commit(output_dir)
    (input_dir / "ratings-2.csv").write_text("\n1,1,4.0\n\t\n")
    (input_dir / "ratings-3.csv").write_text("header\n")
    assert_rows(run_ingest(), [(7, 3, 1, 9), (2, 2, 2, None)])


def test_watermark_persists_across_restarts_and_split_deliveries(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "output")

    def route_updates(*times_and_batches):
        write_input_batch(
            input_dir,
            "rating_updates",
            [(1, 1, 3.0, *row) for row in times_and_batches],
        )
        return ingest.stream_late_ratings(spark, str(input_dir), output_dir)

    route_updates((None, 1), (5 * WEEK, 2))
    with failing_write("deliveries", batch_no=1), pytest.raises(
        StreamingQueryException
    ):
        route_updates((0, 2), (4 * WEEK, 4), (9 * WEEK, 4))
    report = route_updates((4 * WEEK - 1, 4), (7 * WEEK, 5))
    without_watermark = [(1, None, 0, 0, 1), (2, None, 2, 0, 0)]
    assert_rows(
        report, [*without_watermark, (4, 4 * WEEK, 2, 1, 0), (5, 8 * WEEK, 0, 1, 0)]
    )
    router = ingest.LateRatingRouter(spark, output_dir)
    on_time_weeks = [
        time // WEEK for (time,) in collect_rows(router.on_time(), "epoch_s")
    ]
    assert sorted(on_time_weeks) == [0, 4, 5, 9]
    quarantined = router.set_aside().select("batch_no", "route")
    assert_rows(quarantined, [(1, "untimed"), (4, "late"), (5, "late")])

    assert_rows(route_updates((0, 3)).filter("batch_no = 3"), [(3, 4 * WEEK, 0, 1, 0)])
    with pytest.raises(
        StreamingQueryException, match="delivery 3 came after a later one"
    ):
        route_updates((6 * WEEK, 3))


def test_out_of_order_backlog_is_routed_in_bounded_batches(
    spark, awkward_dir, tmp_path
):
    updates_desc = sorted(TABLES["rating_updates"], key=lambda row: -row[-1])
    for start in range(0, len(updates_desc), 110):
        write_input_batch(tmp_path, "rating_updates", updates_desc[start : start + 110])
    router = ingest.LateRatingRouter(spark, str(tmp_path / "output"))
    report = router.catch_up(
        stream_table(spark, str(tmp_path), "rating_updates", max_bytes=1)
    )
    assert_tables_equal(
        report, query_duckdb(awkward_dir, load_sql_definition("stream_late_ratings"))
    )
    assert len(list(tmp_path.glob("output/routed/*/part=set_aside"))) == 3
