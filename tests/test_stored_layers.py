"""Tests for the tables that jobs persist and for resuming a full pipeline run."""

import csv
from pathlib import Path

from cabinreel.definitions import load_sql_definition
from cabinreel.plans.anomalies.detectors import anomaly_report
from cabinreel.plans.full_run import run_all
from cabinreel.plans.layers.silver import silver_build
from cabinreel.sources.schemas import COLUMNS, EXPORT_TABLES
from cabinreel.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import assert_tables_equal, query_duckdb, write_tables

DEFINITION_OF_TABLE = {
    "silver/ratings": "silver_ratings",
    "silver/tags": "silver_tags",
    "silver/movie_genres": "silver_movie_genres",
    "silver/movie_years": "silver_movie_years",
    "anomalies/user_volume": "user_volume_anomalies",
    "anomalies/uniform_ratings": "uniform_rating_anomalies",
    "anomalies/daily_volume": "daily_volume_anomalies",
    "gold/movie_genre_metrics": "gold_movie_genre_metrics",
    "gold/inflight_catalog": "inflight_catalog",
    "reports/cleansing": "silver_build",
    "reports/anomalies": "anomaly_report",
    "reports/top_genre_trend": "top_genre_trend",
    "reports/recent_releases": "recent_releases",
    "reports/hidden_gems": "hidden_gems",
    "reports/gem_genre_lift": "gem_genre_lift",
}


def assert_stored(spark, output_dir, data_dir, layer=""):
    warehouse = Warehouse(spark, str(output_dir))
    for table, definition in DEFINITION_OF_TABLE.items():
        if table.startswith(layer):
            assert_tables_equal(
                warehouse.read(table),
                query_duckdb(data_dir, load_sql_definition(definition)),
            )


def write_export(export_dir: Path, tables: dict[str, list]) -> str:
    """Write the tables as CSV files, adding a row with a null leading ID column to each."""
    export_dir.mkdir()
    for name in EXPORT_TABLES:
        null_id_row = (None, *tables[name][0][1:])
        with open(
            export_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([COLUMNS[name], *tables[name], null_id_row])
    return str(export_dir)


def list_committed_writes(output_dir: Path) -> set[Path]:
    return {
        marker.parent.relative_to(output_dir) for marker in output_dir.rglob("_SUCCESS")
    }


def test_silver_build_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        silver_build(spark, awkward_dir, str(tmp_path))
    assert_stored(spark, tmp_path, awkward_dir, "silver")


def test_anomaly_report_stores_all_scores(spark, awkward_dir, tmp_path):
    anomaly_report(spark, awkward_dir, str(tmp_path))
    assert_stored(spark, tmp_path, awkward_dir, "anomalies")


def test_full_run_resumes_and_rebuilds_when_export_changes(spark, tmp_path):
    # Empty strings in CSV files are read as null.
    tables = {
        name: [
            [None if value == "" else value for value in row]
            for row in generate_edge_case_tables()[name]
        ]
        for name in EXPORT_TABLES
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    export_dir = write_export(tmp_path / "export", tables)
    output_dir = tmp_path / "output"
    run_all(spark, export_dir, str(output_dir))
    initial_writes = list_committed_writes(output_dir)

    # Simulate a job failure that leaves two tables partially written.
    for table in ("silver/ratings", "gold/inflight_catalog"):
        (version,) = (output_dir / table).iterdir()
        (version / "_SUCCESS").unlink()
        next(version.glob("part-*")).write_bytes(b"half a file")
    catalog = run_all(spark, export_dir, str(output_dir))
    rebuilt = {
        str(version.parent)
        for version in list_committed_writes(output_dir) - initial_writes
    }
    assert rebuilt == {"silver/ratings", "gold/inflight_catalog"}
    assert_tables_equal(
        catalog, query_duckdb(data_dir, load_sql_definition("inflight_catalog"))
    )
    assert_stored(spark, output_dir, data_dir)

    Path(export_dir, "ratings.csv").write_text("userId,movieId,rating,timestamp\n")
    assert run_all(spark, export_dir, str(output_dir)).isEmpty()
    assert len(list_committed_writes(output_dir)) == 2 * len(initial_writes)
