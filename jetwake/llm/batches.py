"""Utilities for limiting Arrow batch sizes within a task, regardless of text length."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at roughly ``SLICE_BYTES``, unless the session already has a limit.

    By default all of a task's texts fit in one batch, which is held twice in JVM off-heap memory and once more in the
    Python worker. Spark reads the limit at execution time, so it must remain set. It does not affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        # Leave headroom: the last row may exceed the limit and should still fit in the same slice.
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES * 3 // 4)


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each covering at most ``SLICE_BYTES`` plus one text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    start_indices = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*start_indices, len(texts)]):
        yield slice(start, end)
        # Arrow's pool would otherwise retain the memory freed by this slice for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``. Never yields an empty batch."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column]):
            yield batch[row_slice]
