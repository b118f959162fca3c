"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in Spark's local directories and are deleted when the
task ends. Nothing else reads them, so losing an executor only loses its running tasks' work.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np


def _spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def spillable_zeros(size: int, dtype: type, budget: int) -> np.ndarray:
    """Return a zero-filled array, memory-mapped from a file if it exceeds `budget` bytes."""
    if size * np.dtype(dtype).itemsize <= budget:
        return np.zeros(size, dtype)
    with _spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=(size,)))


class SpillingQueue:
    """A priority queue of record blocks, FIFO within each priority.

    Up to `budget` bytes of blocks are held in memory; the rest spill to disk.
    """

    def __init__(self, dtype: type | np.dtype, budget: int) -> None:
        self._dtype, self._room = np.dtype(dtype), budget
        self._lines: dict[int, deque] = defaultdict(deque)
        self._file: BinaryIO | None = None

    def __enter__(self) -> SpillingQueue:
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, records: np.ndarray, front: bool = False) -> None:
        """Append a block to the queue for `priority`, or prepend it if `front` is set."""
        entry = records.tobytes()
        if len(entry) <= self._room:
            self._room -= len(entry)
        else:
            self._file = self._file or _spill_file()
            entry = self._file.seek(0, os.SEEK_END), self._file.write(entry)
        queue = self._lines[priority]
        (queue.appendleft if front else queue.append)(entry)

    def drain(self, priority: int, size: int) -> Iterator[np.ndarray]:
        """Pop all records of `priority` in batches of about `size`, including any pushed meanwhile."""
        queue = self._lines[priority]
        while queue:
            chunks = []
            remaining_bytes = size * self._dtype.itemsize
            while queue and remaining_bytes > 0:
                chunks.append(self._load(queue.popleft()))
                remaining_bytes -= len(chunks[-1])
            yield np.frombuffer(b"".join(chunks), self._dtype)

    def _load(self, entry: bytes | tuple[int, int]) -> bytes:
        if isinstance(entry, bytes):
            self._room += len(entry)
            return entry
        self._file.seek(entry[0])
        return self._file.read(entry[1])
