"""Arrow batches in small parts, so that a Python worker holds few texts at a time."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa


def return_memory() -> None:
    """Give memory that earlier tasks of this worker have freed back to the system;
    workers are reused, and an executor's limit counts what they hold."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        return_memory()
        for start in range(0, max(len(batch), 1), rows):
            yield batch.slice(start, rows)
    batch = None
    return_memory()
