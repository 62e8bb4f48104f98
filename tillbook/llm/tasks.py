"""Helpers for running Arrow UDFs on size-bounded slices and for writing files from tasks."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from tillbook.workers import resolve_file_system, open_file, ship_library

DEFAULT_SLICE_SIZE = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured.

    Spark's default batch size suits narrow rows. With documents, the off-heap copies of a batch
    can exceed an executor's memory overhead. The cap does not affect results.
    """
    ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_slices(
    values: pa.Array, target_size: int = DEFAULT_SLICE_SIZE
) -> Iterator[slice]:
    """Yield slices of about ``target_size`` text bytes or list items, without splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return iter_slices_by_size(
        pc.fill_null(length_fn(values), 0).to_numpy(), target_size
    )


def iter_slices_by_size(
    sizes: np.ndarray, target_size: int = DEFAULT_SLICE_SIZE
) -> Iterator[slice]:
    """Yield slices of consecutive items whose ``sizes`` sum to about ``target_size``."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] + target_size, side="right"))
        yield slice(start, stop)
        start = stop


def apply_in_slices(
    func: Callable[..., pa.Array], result_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to ``inputs`` as an Arrow UDF, in slices sized by the first input."""
    prepare_session(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for chunk in iter_slices(arrays[0]):
                yield func(*[array[chunk] for array in arrays])
                # Arrow's allocator would otherwise retain its peak memory until the worker exits.
                pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, result_type)(struct(*inputs))


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()


def read_file(path: str) -> bytes:
    """Read a small file into memory, such as a vocabulary to include in a task closure."""
    with open_file(path) as file:
        return file.read()


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write, so it appears at ``path`` only once it is complete.

    Each task attempt writes its own hidden temporary file. A failed attempt leaves nothing
    visible to readers, and duplicate successful attempts commit the same rows to the same path.
    """
    fs, fs_path = resolve_file_system(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
