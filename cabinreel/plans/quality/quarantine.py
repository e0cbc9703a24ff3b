"""Strict CSV ingestion: store valid lines and quarantine invalid ones with a rejection reason.

The inputs are tables of raw lines (`file_id, line_no, raw_line`), so that a rejected line can be
traced to its source and fixed.
"""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.stars import is_valid_rating
from cabinreel.runtime.concurrency import run_together
from cabinreel.runtime.lineage import materialize
from cabinreel.sources.csv_files import (
    DIALECT,
    is_incomplete,
    string_schema,
    typed_fields,
)
from cabinreel.sources.schemas import COLUMNS, EXPORT_TABLES
from cabinreel.sources.tables import read_table
from cabinreel.sources.warehouse import Warehouse

_IS_SKIPPED = "line_no = 1 OR trim(raw_line) = ''"


class LineCountMismatchError(RuntimeError):
    """Raised when the stored and skipped line counts do not add up to the input line count."""


def validate_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse each data line into typed fields, with the first failed check, if any, as `reason`."""
    # All fields are parsed as strings, so only a wrong field count marks a record as corrupt.
    fields = F.from_csv(
        "raw_line",
        f"{string_schema(table)}, miscounted string",
        {**DIALECT, "columnNameOfCorruptRecord": "miscounted"},
    )
    typed_cols = typed_fields(table)
    cast_failures = (
        F.isnotnull(name) & value.isNull() for name, value in typed_cols.items()
    )
    reason = (
        F.when(F.isnotnull("miscounted"), "field_count")
        .when(is_incomplete(table), "missing_value")
        .when(reduce(or_, cast_failures), "bad_number")
    )
    if "rating" in typed_cols:
        reason = reason.when(~is_valid_rating(typed_cols["rating"]), "bad_rating")
    if "epoch_s" in typed_cols:
        reason = reason.when(typed_cols["epoch_s"] < 0, "bad_time")
    return (
        lines.filter(f"NOT ({_IS_SKIPPED})")
        .withColumn("fields", fields)
        .select(
            F.lit(table).alias("table_name"),
            "file_id",
            "line_no",
            "raw_line",
            "fields.*",
        )
        .withColumns({"reason": reason, **typed_cols})
    )


def load_with_quarantine(
    warehouse: Warehouse, lines: Mapping[str, DataFrame]
) -> DataFrame:
    """Publish `checked/<table>` for each table of lines, and return `checked/quarantine`."""
    actions = [
        partial(materialize, validate_lines(df, table)) for table, df in lines.items()
    ]
    validated = dict(zip(lines, run_together(warehouse.spark, actions)))
    accepted = {
        table: df.filter("reason IS NULL").select(*COLUMNS[table])
        for table, df in validated.items()
    }
    line_results = (
        df.select("table_name", "file_id", "line_no", "reason", "raw_line")
        for df in validated.values()
    )
    rejected = reduce(DataFrame.unionByName, line_results).filter(
        all_not_null("reason")
    )
    stored = warehouse.publish_all("checked", {**accepted, "quarantine": rejected})
    reconcile_line_counts(lines, stored)
    return stored["quarantine"]


def reconcile_line_counts(
    lines: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]
) -> None:
    """Raise unless each table's accepted, quarantined and skipped lines add up to its input."""
    counts = [stored["quarantine"].selectExpr("table_name", "-1 AS lines")]
    for table, input_lines in lines.items():
        name_expr = f"'{table}' AS table_name"
        counts.append(
            input_lines.selectExpr(name_expr, f"if({_IS_SKIPPED}, 0, 1) AS lines")
        )
        counts.append(stored[table].selectExpr(name_expr, "-1 AS lines"))
    diffs = (
        reduce(DataFrame.unionByName, counts)
        .groupBy("table_name")
        .sum("lines")
        .collect()
    )
    mismatches = {table: diff for table, diff in diffs if diff}
    if mismatches:
        raise LineCountMismatchError(f"lines unaccounted for, by table: {mismatches}")


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid CSV lines as typed tables, and return the rejected lines with their reasons."""
    lines = {
        table: read_table(spark, data_dir, f"{table}_csv") for table in EXPORT_TABLES
    }
    return load_with_quarantine(Warehouse(spark, output_dir), lines)
