"""Schemas and reader for the corpus input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_input(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `<input_dir>/<table>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{input_dir}/{table}.parquet")
