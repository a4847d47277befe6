"""Helpers for running NumPy and Arrow code over a DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
OUTPUT_ROWS = 4096


def split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices, each with at most `max_bytes` of string and binary data plus one row."""
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.unique(
        (row_bytes.cumsum() - row_bytes) // max_bytes, return_index=True
    )[1]
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's record batches. It must yield the columns of `schema` for each output batch."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_arrow_array(column: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in split_batch(batch, max_bytes)
        ):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(
                    list(map(to_arrow_array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each record batch. It must return the columns of `schema`."""
    return map_partitions(df, lambda batches: map(func, batches), schema, max_bytes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the rows of each group to produce output rows. The caller must keep the groups small.

    Unlike `applyInArrow`, this sends many groups to Python at a time, which matters when most have only a few rows.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        records = (record for batch in batches for record in batch.to_pylist())
        return to_column_batches(
            row
            for _, group in groupby(records, itemgetter(*keys))
            for row in func(list(group))
        )

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def to_column_batches(rows: Iterable[tuple]) -> Iterator[Sequence]:
    """Transpose rows into columnar batches of at most `OUTPUT_ROWS` rows."""
    rows = iter(rows)
    while batch := list(islice(rows, OUTPUT_ROWS)):
        yield list(zip(*batch))


def flatten(
    values: pa.Array, dtype: np.dtype = np.dtype(np.uint8)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated data of a string or binary array and its offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // dtype.itemsize


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the slices of `data` between consecutive `offsets`, without copying the data."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
