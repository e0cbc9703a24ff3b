"""Bronze layer: ingest the CSV export into typed tables without dropping any rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.sources.csv_files import export_path, is_incomplete, read_csv
from cabinreel.sources.schemas import EXPORT_TABLES
from cabinreel.sources.warehouse import Warehouse


def write_bronze(warehouse: Warehouse, export_dir: str) -> dict[str, DataFrame]:
    """Parse the four CSV datasets and publish a bronze table for each."""
    spark = warehouse.spark
    parsed_tables = {
        table: read_csv(spark, export_path(spark, export_dir, table), table)
        for table in EXPORT_TABLES
    }
    return warehouse.publish_all("bronze", parsed_tables)


def report_ingestion(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the number of rows missing a required value."""
    reports = (
        df.select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_incomplete(table)).alias("incomplete_rows"),
        )
        for table, df in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)


def load_bronze(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze tables from an export and return an ingestion report."""
    return report_ingestion(write_bronze(Warehouse(spark, output_dir), export_dir))
