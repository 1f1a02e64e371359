"""Helpers for running Python functions over Arrow batches of documents with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
BATCH_ROWS = 10_000
# A vectorised kernel's working set is many times its input size and should fit in the CPU cache.
SLICE_BYTES = 512 << 10


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply a vectorised ``kernel`` to non-null texts in slices of about ``SLICE_BYTES``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        slice_ids = get_string_offsets(texts)[:-1] // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [kernel(texts[start:end]) for start, end in zip(bounds, bounds[1:])]
        )

    return apply_batch_kernel(process_batch, return_type, text)


def apply_row_function(
    function: Callable, return_type: str, *arguments: Column
) -> Column:
    """Apply ``function`` row by row, transferring the values to Python in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *[column.to_pylist() for column in columns]), arrow_type
        )

    return apply_batch_kernel(process_batch, return_type, *arguments)


def apply_batch_kernel(
    kernel: Callable[..., pa.Array], return_type: str, *arguments: Column
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that receives one array per argument."""
    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(lambda *columns: kernel(*columns), return_type)(*arguments)


def map_records(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition through ``function`` as tuples, buffering one batch each way."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))
    blob_indices = [
        i
        for i, field in enumerate(arrow_schema)
        if field.type in (pa.binary(), pa.utf8())
    ]

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[column.to_pylist() for column in batch.columns])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in function(iter_records(batches)):
            buffer.append(record)
            for i in blob_indices:
                n_bytes += len(record[i])
            if len(buffer) == BATCH_ROWS or n_bytes > BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def get_string_offsets(texts: pa.Array) -> np.ndarray:
    """Return each string's start offset in the array's data buffer, plus the final end offset."""
    offset_dtype = (
        np.int64 if texts.type in (pa.large_utf8(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        texts.buffers()[1], offset_dtype, texts.offset + len(texts) + 1
    )
    return offsets[texts.offset :].astype(np.int64)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat ``values``, with one list per pair of adjacent ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_array(**fields) -> pa.Array:
    """Build a struct array from NumPy or Arrow arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and the inverse indices, without sorting."""
    (n_rows, n_cols), data = matrix.shape, pa.py_buffer(np.ascontiguousarray(matrix))
    rows = pa.Array.from_buffers(
        pa.binary(n_cols * matrix.itemsize), n_rows, [None, data]
    )
    rows = rows.dictionary_encode()
    values = np.frombuffer(
        rows.dictionary.buffers()[1], matrix.dtype, n_cols * len(rows.dictionary)
    )
    return values.reshape(-1, n_cols), rows.indices.to_numpy()


class WordCache(dict):
    """Memoises a per-word function. Only short words are cached, and a full cache is cleared."""

    MAX_ENTRIES = 400_000
    MAX_LENGTH = 48

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, word: Sized):
        result = self.function(word)
        if len(word) <= self.MAX_LENGTH:
            if len(self) == self.MAX_ENTRIES:
                self.clear()
            self[word] = result
        return result
