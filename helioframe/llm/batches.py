"""Helpers for applying vectorised kernels to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from helioframe.session import ship_package

CHUNK_BYTES = 2 << 20

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def sanitize_text(name: str = "text") -> Column:
    """Prepare a text column for kernels, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the array's buffer, followed by the final end offset."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts within it."""
    offsets = get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow binary array with one value per slice between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of up to `limit` bytes or list elements. A row over the limit gets its own slice."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def apply_kernel(
    df: DataFrame,
    source: Column,
    kernel: Kernel,
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to chunks of the string or array column `source`, adding the columns defined by `schema`.

    Only `source` is sent to the Python workers, and no shuffle is required.
    """
    ship_package(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in iter_chunk_slices(values, chunk_size):
                columns = zip(kernel(values[chunk_slice]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The kernel is deterministic, but marking it nondeterministic stops the optimiser from re-evaluating it
    # for each filter on its result.
    computed = F.arrow_udf(process_batches, struct).asNondeterministic()(source)
    result_col = unique_column_name(df, "result")
    output_columns = {name: F.col(result_col)[name] for name in struct.names}
    return (
        df.withColumn(result_col, computed).withColumns(output_columns).drop(result_col)
    )
