"""Reader for the CSV export: UTF-8, one header line per file, fields mapped by position.

Fields are read as strings and cast individually, so a malformed field becomes null without
affecting the rest of its line. Nothing is trimmed, validated or dropped here, except each file's
first line and lines that are empty or all spaces.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.text import strict_decimal, strict_integer
from cabinreel.runtime.files import exists
from cabinreel.sources.schemas import COLUMNS, required_columns

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
DIALECT = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
FILE_OPTIONS = {"recursiveFileLookup": "true"}

_CONVERTERS = {
    "bigint": strict_integer,
    "double": strict_decimal,
    "string": lambda text: text,
}


def string_schema(table: str) -> str:
    """Return the table's DDL schema with every column typed as a string."""
    return ", ".join(f"{name} string" for name in COLUMNS[table])


def typed_fields(table: str) -> dict[str, Column]:
    """Return expressions that cast each `string_schema` column to its declared type."""
    return {
        name: _CONVERTERS[dtype](F.col(name)) for name, dtype in COLUMNS[table].items()
    }


def is_incomplete(table: str) -> Column:
    """Return a condition that is true when any required column is null."""
    return ~all_not_null(*required_columns(table))


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV file or directory as the "movies", "ratings", "tags" or "links" table."""
    return parse_lines(spark.read.options(**FILE_OPTIONS).text(path), table)


def parse_lines(lines: DataFrame, table: str, **extras: Column) -> DataFrame:
    """Parse lines from a batch or streaming text source into typed rows, plus `extras` columns.

    Spark's CSV source would drop lines of tabs and control characters, and would treat the first
    non-blank line as the header. The text source keeps every line and also splits large files, but
    provides no line numbers. Each task therefore drops the first line of every split that starts
    at the beginning of a file.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_file_id = 0
        for batch in filter(len, batches):
            file_ids = batch["opened"].to_numpy()
            is_record = (file_ids == 0) | (
                file_ids == np.append(last_file_id, file_ids[:-1])
            )
            last_file_id = file_ids[-1]
            yield batch.drop_columns("opened").filter(is_record)

    file_id = "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opened"
    marked = lines.select(
        "value", *(extras[name].alias(name) for name in extras), F.expr(file_id)
    )
    fields = F.from_csv("value", string_schema(table), DIALECT)
    return (
        marked.mapInArrow(drop_headers, marked.drop("opened").schema)
        .filter(F.trim("value") != "")
        .select(F.inline(F.array(fields)), *extras)
        .withColumns(typed_fields(table))
    )


def export_path(spark: SparkSession, export_dir: str, table: str) -> str:
    """Return the path of the file `<table>.csv` if it exists, else of the directory `<table>`."""
    single_file = f"{export_dir}/{table}.csv"
    return single_file if exists(spark, single_file) else f"{export_dir}/{table}"
