"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabinreel.plans.layers.silver import clean_ratings
from cabinreel.runtime.session import build_session
from cabinreel.sources.schemas import COLUMNS, get_schema_ddl
from cabinreel.sources.versions import VersionedFolder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def local_session() -> SparkSession:
    """Create a local SparkSession that logs only errors and hides progress bars."""
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or an input table name."""
    ddl = get_schema_ddl(schema) if schema in COLUMNS else schema
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    ]
    names = [name for name, _ in fields]
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from rows. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(arrow_table(schema, rows))


def create_ratings_df(
    spark: SparkSession,
    values: Mapping[int, Sequence[float | None]],
    epoch_s: int = 1_700_000_000,
) -> DataFrame:
    """Create cleaned ratings, assigning each movie's values to users 0, 1, 2 and so on."""
    rows = [
        (user_id, movie_id, rating, epoch_s)
        for movie_id, ratings in values.items()
        for user_id, rating in enumerate(ratings)
    ]
    return clean_ratings(create_df(spark, "ratings", rows))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            source = f"read_parquet('{data_dir}/{name}.parquet')"
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = _as_arrow(result)
    table = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = sorted(collect_rows(result), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def assert_tables_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    actual_table = _as_arrow(result)
    expected_table = _as_arrow(expected)
    assert actual_table.schema.names == expected_table.schema.names
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"{actual_table.schema} != {expected_table.schema}"
    assert_rows(actual_table, collect_rows(expected_table))


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its executed physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Run the query and return its executed plan without AQE's "Initial Plan" sections."""
    final_lines, initial_plan_depth = [], None
    for line in executed_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth < initial_plan_depth:
            initial_plan_depth = None
        if initial_plan_depth is None and "== Initial Plan ==" in line:
            initial_plan_depth = depth
        if initial_plan_depth is None:
            final_lines.append(line)
    return "\n".join(final_lines)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_write(table: str, batch_no: int) -> Iterator[None]:
    """Temporarily make writes of batch `batch_no` to `table` raise `OSError`."""
    original_add = VersionedFolder.add

    def add_or_fail(folder, df, label, *layout):
        if folder.path.endswith(f"/{table}") and label == f"batch-{batch_no}":
            raise OSError("the storage went away")
        return original_add(folder, df, label, *layout)

    with mock.patch.object(VersionedFolder, "add", add_or_fail):
        yield


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(normalized_fields))


def _row_sort_key(row: Sequence) -> list[tuple]:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
