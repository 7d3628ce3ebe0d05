"""Memory of the Python workers that Spark keeps from task to task."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Hands memory that is no longer used back to the system.

    An idle worker would otherwise hold what its largest batch took, beside the
    workers and the heap of the next stage.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over the batches of a task that releases memory at the end of the task."""
    @functools.wraps(work)
    def run(batches):
        try:
            yield from work(batches)
        finally:
            release_memory()

    return run
