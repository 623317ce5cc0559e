"""Size-checked broadcasts and tasks that free their memory, beside the library's stored tables and connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import components
from orderlake.session import stored

__all__ = ["components", "freeing", "small", "stored"]


def small(df: DataFrame, most_rows: int) -> DataFrame:
    """df marked for broadcast if it has at most `most_rows` rows, else df as it is.

    Rows must have a bounded width.  Counting reads df, so pass a stored table.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def freeing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`run` for mapInArrow, with unused memory given back at the end of each task.

    Spark keeps Python workers for later tasks.  Without this an idle worker
    holds the buffers of its largest batch while other stages need the memory.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return task
