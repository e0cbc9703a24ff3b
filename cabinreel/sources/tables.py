"""Readers for the input tables, from Parquet or directly from a CSV export."""

from pyspark.sql import DataFrame, SparkSession

from cabinreel.functions.nulls import all_not_null
from cabinreel.operators.latest import keep_latest
from cabinreel.runtime.files import exists
from cabinreel.sources.csv_files import export_path, read_csv
from cabinreel.sources.schemas import COLUMNS, EXPORT_TABLES, RATING_KEY, get_schema_ddl


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (file or directory), falling back to the CSV export.

    Jobs rely on key constraints: ids are never null, and are unique in `movies` and `links`. These
    are assumed for Parquet input and enforced for CSV input.
    """
    parquet_path = f"{data_dir}/{table}.parquet"
    if table in EXPORT_TABLES and not exists(spark, parquet_path):
        csv_path = export_path(spark, data_dir, table)
        if exists(spark, csv_path):
            return enforce_keys(read_csv(spark, csv_path, table), table)
    return spark.read.schema(get_schema_ddl(table)).parquet(parquet_path)


def enforce_keys(df: DataFrame, table: str) -> DataFrame:
    """Drop rows with null keys. Deduplicate movies and links by id, keeping the greatest row."""
    if "user_id" in COLUMNS[table]:
        return df.filter(all_not_null(*RATING_KEY))
    key, *value_cols = COLUMNS[table]
    return keep_latest(df.filter(all_not_null(key)), [key], value_cols)
