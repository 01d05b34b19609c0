"""Executor-side text utilities: size-bounded Arrow batches and ragged NumPy views of them."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_RESULT_ROWS = 1024


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `kernel` to slices of texts, treating nulls as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_with_memory_release(batches):
            yield from map(kernel, iter_slices(texts, slice_bytes))

    _limit_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return a DataFrame of the yielded rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(_iter_with_memory_release(batches))
        while chunk := list(islice(rows, _RESULT_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=schema
            )
        _release_memory()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(apply, from_arrow_schema(schema))


def _iter_with_memory_release(batches: Iterable) -> Iterator:
    for batch in batches:
        yield batch
        _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures a limit.

    Several copies of a batch are held off-heap, and idle workers retain that memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts within `slice_bytes`; a longer text gets its own."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        rows_in_limit = (
            np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1 - start
        )
        num_rows = min(max(rows_in_limit, 1), SLICE_ROWS)
        yield pc.fill_null(texts.slice(start, num_rows), "").cast(pa.string())
        start += num_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_ragged(array: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat `dtype` view of a string or binary array, and the row offsets into it."""
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(array) + 1, 4 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to one binary value per row. This is the inverse of `as_ragged`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def concat_lowercase(texts: pa.Array) -> tuple[str, np.ndarray]:
    """Lowercase and space-pad each text on both sides; return their concatenation and offsets."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    data, _ = as_ragged(padded, np.uint8)
    return str(data, "utf-8"), lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def classify_code_points(
    predicate: Callable[[np.ndarray], np.ndarray], points: np.ndarray
) -> np.ndarray:
    """Apply a predicate such as `np.strings.isalpha` to code points using a lookup table."""
    return predicate(
        np.arange(points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).take(points)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def mix_bits64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    # The shifts and multipliers of the SplitMix64 generator.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
