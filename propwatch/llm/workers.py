"""Memory of the Python processes that work on a task's batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frugal(work: Work) -> Work:
    """``work``, after which its process gives the memory that it has freed back to the system.

    Spark keeps these processes for later tasks, several for each core where a task has several steps in
    Python. What they hold while they wait is missing from the executor's memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):     # other C libraries than glibc lack it
            trim(0)

    return run
