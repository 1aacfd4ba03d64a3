"""Memory of the Python workers, which Spark keeps alive between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only


def give_back() -> None:
    """Returns memory that is free, but kept for later use, to the machine."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def tidy(step: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A step of ``mapInArrow`` that keeps no free memory after its last batch.

    A worker that waits for its next task otherwise holds as much as its largest
    batch took, and every stage of a job leaves such workers to the next one.
    """

    @wraps(step)
    def run(batches: Iterable[pa.RecordBatch], **settings) -> Iterator[pa.RecordBatch]:
        yield from step(batches, **settings)
        give_back()

    return run
