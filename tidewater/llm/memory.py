"""Memory of the worker processes in which Spark runs Python functions."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa


def hand_back_memory() -> None:
    """Give memory that this process has freed back to the system, as far as its allocators can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def lean(batches: Iterable) -> Iterator:
    """``batches`` unchanged, with freed memory handed back before the first and after each of them.

    Spark reuses worker processes, and an allocator keeps what a task has
    freed. Without this, each worker grows to what any task before it needed,
    and an executor holds all of that beside its own heap.
    """
    hand_back_memory()
    for batch in batches:
        yield batch
        hand_back_memory()
