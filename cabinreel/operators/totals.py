"""Add global aggregates as columns using scalar subqueries, avoiding a join or a collect."""

from pyspark.sql import Column, DataFrame


def cross_join_scalars(rows: DataFrame, *single_row_dfs: DataFrame) -> DataFrame:
    """Append the columns of single-row DataFrames to every row."""
    dfs_by_alias = {f"_packed_{i}": df for i, df in enumerate(single_row_dfs)}
    subqueries = {
        name: df.selectExpr("struct(*)").scalar() for name, df in dfs_by_alias.items()
    }
    return (
        rows.withColumns(subqueries)
        .select("*", *(f"{name}.*" for name in dfs_by_alias))
        .drop(*dfs_by_alias)
    )


def with_totals(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute global aggregates over `rows` and append them to every row.

    `rows` is scanned twice. Spark reuses its shuffles when both scans need the same columns;
    otherwise, materialize it first if it is expensive to compute.
    """
    totals = rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return cross_join_scalars(rows, totals)
