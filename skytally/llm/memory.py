"""Limit the memory that Python workers retain between tasks.

Spark reuses workers across stages, and both the Arrow and libc allocators retain freed memory.
A worker would otherwise hold the peak allocations of all earlier stages, using memory the JVM needs.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator], Iterator]


def frugal(task: Task) -> Task:
    """Wrap a batch function to release unused memory to the OS before and after it runs."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        _trim_heap()
        yield from task(batches)
        _trim_heap()

    return wrapper


def _trim_heap() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
