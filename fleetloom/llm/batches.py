"""Row-wise Python processing on size-bounded Arrow slices inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
# Spark's default 64 MB batch is buffered several times, off-heap and in every Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def add_arrow_columns(
    rows: DataFrame, inputs: Sequence[str], added: str, start: Callable[[], Callable]
) -> DataFrame:
    """Add the columns in the DDL schema ``added``, computed from the ``inputs`` columns.

    ``start`` is a factory called once per task. The function it returns takes one Arrow array per
    input and returns one array or list per added column. Each call receives about ``SLICE_BYTES``
    of the first input, so memory usage depends on the longest value rather than Spark's batch size.
    The session's Arrow batch size is also lowered, unless it is already configured.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    added_schema = StructType.fromDDL(added)
    column_names = [name.lower() for name in rows.columns]
    input_indices = [column_names.index(name.lower()) for name in inputs]
    passthrough_indices = [
        i
        for i, name in enumerate(column_names)
        if name not in map(str.lower, added_schema.names)
    ]
    positional_df = rows.toDF(*(f"_{i}" for i in range(len(column_names))))
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *added_schema]
    )
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    output_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for batch_slice in _split_batch(batch, input_indices[0]):
                values = compute(*(batch_slice.column(i) for i in input_indices))
                columns = [batch_slice.column(i) for i in passthrough_indices]
                yield pa.record_batch(
                    [*columns, *map(pa.array, values, arrow_types)], output_names
                )

    return positional_df.mapInArrow(process_batches, schema).toDF(
        *(rows.columns[i] for i in passthrough_indices), *added_schema.names
    )


def _split_batch(batch: pa.RecordBatch, column_index: int) -> Iterator[pa.RecordBatch]:
    values = batch.column(column_index)
    if pa.types.is_list(values.type):
        sizes = (
            values.value_lengths().fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values.cast(pa.large_binary())).fill_null(0).to_numpy()
    starts = np.cumsum(sizes) - sizes
    _, row_offsets, row_counts = np.unique(
        starts // SLICE_BYTES, return_index=True, return_counts=True
    )
    return map(batch.slice, row_offsets, row_counts)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text to a Python string, treating null as empty and invalid bytes as U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts).to_pylist()]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one byte array, with their start offsets and the final end offset."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
