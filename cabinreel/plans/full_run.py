"""Resumable end-to-end pipeline from a CSV export to the catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabinreel.plans.anomalies.detectors import summarize_flags, write_scores
from cabinreel.plans.catalog.selection import build_catalog
from cabinreel.plans.insights.gems import list_gems, measure_genre_lift
from cabinreel.plans.insights.genres import compute_top_genre_trends
from cabinreel.plans.insights.releases import list_recent_releases
from cabinreel.plans.layers.bronze import write_bronze
from cabinreel.plans.layers.gold import build_gold, summarise_movies
from cabinreel.plans.layers.silver import report_cleansing, write_silver
from cabinreel.runtime.concurrency import run_together
from cabinreel.runtime.files import fingerprint_files
from cabinreel.sources.csv_files import export_path
from cabinreel.sources.schemas import EXPORT_TABLES
from cabinreel.sources.tables import enforce_keys
from cabinreel.sources.warehouse import Warehouse


def run_all(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every layer and report for a CSV export, and return the stored catalog.

    Each table is built from stored tables only. A rerun on the same export skips completed tables
    and builds the rest. If the export has changed, all tables are rebuilt.
    """
    input_paths = (export_path(spark, export_dir, table) for table in EXPORT_TABLES)
    warehouse = Warehouse(
        spark, output_dir, edition=fingerprint_files(spark, *input_paths)
    )
    bronze = write_bronze(warehouse, export_dir)
    events, tags, raw_movies = (
        enforce_keys(bronze[t], t) for t in ("ratings", "tags", "movies")
    )
    silver = write_silver(warehouse, events, tags, raw_movies)
    ratings = silver["ratings"]
    movies = silver["movie_years"]
    summary = warehouse.publish("gold/movie_summary", summarise_movies(ratings))

    def write_anomaly_report() -> DataFrame:
        scores = write_scores(warehouse, ratings, summary)
        return warehouse.publish("reports/anomalies", summarize_flags(scores))

    outputs = {
        "gold/inflight_catalog": build_catalog(summary, movies),
        "gold/movie_genre_metrics": build_gold(summary, silver["tags"], movies),
        "reports/cleansing": report_cleansing(events, silver),
        "reports/top_genre_trend": compute_top_genre_trends(ratings, movies),
        "reports/recent_releases": list_recent_releases(summary, movies),
        "reports/hidden_gems": list_gems(summary, movies),
        "reports/gem_genre_lift": measure_genre_lift(summary, movies),
    }
    write_tasks = [partial(warehouse.publish, name, df) for name, df in outputs.items()]
    catalog, *_ = run_together(spark, [*write_tasks, write_anomaly_report])
    return catalog
