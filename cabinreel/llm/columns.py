"""Column and join helpers that avoid name collisions with the caller's columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Append a struct's fields as columns. `explode` stops later filters from re-evaluating it."""
    field_names = df.select(struct_expr).schema[0].dataType.names
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct_expr))).drop(
        *field_names
    )
    return struct_df.select("*", f"{temp_col}.*").drop(temp_col)


def row_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a non-null join key, with a content hash to distinguish rows that share an id."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("digest")
    )


def join_on_expression(
    df: DataFrame, join_key: Column, other_df: DataFrame, how: str
) -> DataFrame:
    """Join `df` to `other_df`, matching the `join_key` expression to the latter's `key` column.

    A key that includes the id is skewed only by duplicate rows, and AQE splits those partitions.
    """
    key_col = temp_column_name()
    other_df = other_df.withColumnRenamed("key", key_col)
    keyed_df = df.withColumn(key_col, join_key).drop(*set(other_df.columns) - {key_col})
    return keyed_df.join(other_df, key_col, how).drop(key_col)


def deduplicate_by_key(
    df: DataFrame, key: Column, keys_df: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Keep the first row per distinct `key` in `keys_df`, ordered by all columns but `text_col`.

    Duplicates are dropped map-side, and the join reuses the window's shuffle. This requires the
    key types to match exactly, including field nullability, and the join must not be a semi-join.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    sort_key = F.struct("*").dropFields(text_col).cast("string")
    return (
        df.withColumns(
            {key_col: key.cast(keys_df.schema["key"].dataType), rank_col: sort_key}
        )
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(keys_df.withColumnRenamed("key", key_col), key_col)
        .drop(key_col, rank_col)
    )


def replace_spans(
    text: Column, starts: Column, ends: Column, replacement: str
) -> Column:
    """Replace each run of overlapping or adjacent spans in the text with `replacement`.

    Requires at least one span. Offsets are zero-based code points and ends are exclusive. Segments
    are sliced from fixed-width UTF-32 without scanning, so many spans in a long text stay cheap.
    """

    def join_segments(segments: Column) -> Column:
        def extract_segment(start: Column, index: Column) -> Column:
            length = segments.stops[index] - start
            utf32_bytes = F.substring(segments.wide, 4 * start + 1, 4 * length)
            is_first_or_last = (index == 0) | (index == F.size(segments.stops) - 1)
            decoded = F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), utf32_bytes), "UTF-32")
            return F.when(is_first_or_last | (length > 0), decoded)

        return F.array_join(F.transform(segments.begins, extract_segment), replacement)

    # With starts and ends sorted independently, a gap from an end to the next start is in no span.
    segments = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.array_prepend(F.sort_array(ends), 0).alias("begins"),
        F.array_append(F.sort_array(starts), F.length(text)).alias("stops"),
    )
    return bind_once(segments, join_segments)
