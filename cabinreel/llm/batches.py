"""Helpers for passing texts to vectorised Python code in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cabinreel.llm.columns import text_or_empty

Texts = list[bytes]

# Intermediate arrays are many times larger than the text, and are fastest if they fit in CPU cache.
_CHUNK_BYTES = 2**19


def to_utf8(text_col: str = "text") -> Column:
    """Convert a text column to the non-null UTF-8 bytes that `iter_text_chunks` expects."""
    return text_or_empty(text_col).cast("binary")


def iter_text_chunks(arrays: Iterable[pa.Array]) -> Iterator[Texts]:
    """Yield texts in order, in chunks of at most `_CHUNK_BYTES` plus one text."""
    for texts in filter(len, arrays):
        for start, end in iter_batch_ranges(
            pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
        ):
            yield texts[start:end].to_pylist()


def iter_batch_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) ranges whose total size, excluding the first item, is below `max_size`."""
    batch_ids = np.cumsum(sizes) // max_size
    return pairwise([0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(sizes)])


def apply_text_udf(
    func: Callable[[Iterator[Texts]], Iterator[Sequence]], text_col: str, schema: str
) -> Column:
    """Compute a struct per text with an Arrow UDF. `func` yields the struct's columns per chunk.

    Only the text column is sent to Python; the other columns stay in the JVM. Empty partitions
    skip `func`, since its setup may be expensive.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def measure_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = iter_text_chunks(arrays)
        first_chunk = next(chunks, None)
        for columns in func(chain([first_chunk], chunks)) if first_chunk else ():
            field_arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(field_arrays, fields=fields)

    return measure_texts(to_utf8(text_col))


def slice_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices between consecutive byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def join_bytes(values: pa.Array, separator: bytes = b"") -> bytes:
    """Concatenate a binary array into one byte string, with `separator` between values."""
    list_array = pa.LargeListArray.from_arrays([0, len(values)], values)
    return pc.binary_join(list_array, pa.scalar(separator, values.type))[0].as_py()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open [start, end) ranges into parallel arrays of range indexes and values."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - lengths_to_offsets(ends - starts)[:-1])[range_idx],
    )
