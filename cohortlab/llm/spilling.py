"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

They spill to the same local directories as Spark's own sorts. Spill files are anonymous, so they are cleaned up
whether the task succeeds or fails, and no other task ever depends on them.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO, Any

import numpy as np

from cohortlab.llm.batches import find_run_bounds

# Chunks of this size keep temporary arrays in the CPU cache.
CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class MemoryBudget:
    """A memory budget: no array or queue keeps more than ``max_items`` entries in memory."""

    max_items: int

    @property
    def step(self) -> int:
        """The number of entries processed per chunk."""
        return min(CHUNK_SIZE, self.max_items)

    def slices(self, length: int) -> Iterator[slice]:
        """Return chunk-sized slices covering an array of the given length."""
        return (
            slice(start, min(start + self.step, length))
            for start in range(0, length, self.step)
        )

    def zeros(self, length: int, dtype: Any) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped from a spill file if it exceeds the budget."""
        if length <= self.max_items:
            return np.zeros(length, dtype)
        with create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


def create_spill_file() -> IO[bytes]:
    """Create an anonymous temporary file in one of the executor's local directories."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


class SpillableBuffer:
    """An append-only array that spills to disk when it exceeds the memory budget."""

    def __init__(self, budget: MemoryBudget, dtype: Any) -> None:
        self._space, self._dtype = budget, np.dtype(dtype)
        self._held = bytearray()
        self._file: IO[bytes] | None = None
        self.length = 0

    def append(self, values: Any) -> None:
        """Append values to the buffer."""
        self._held += np.asarray(values, self._dtype).tobytes()
        self.length += len(values)
        if self.length > self._space.max_items:
            self._file = self._file or create_spill_file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all appended values as an array, memory-mapped if the buffer has spilled."""
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r+"))


class SuffixQueue:
    """A disk-backed priority queue of (position, LCP length) tuples: lowest priority first, ties in FIFO order.

    Induced sorting knows the number of tuples per priority in advance, and never pushes a priority lower than the last
    one popped. A tuple's rank in the pop order is therefore known at push time. Only the page being popped is held in
    memory; tuples for a later page are appended to that page's region of a spill file, which is read once when the
    page is loaded.
    """

    def __init__(
        self, budget: MemoryBudget, counts: np.ndarray, lcp_dtype: np.dtype
    ) -> None:
        self._space = budget
        self._next_turn = budget.zeros(len(counts), counts.dtype)
        self.total = 0
        for chunk in budget.slices(len(counts)):
            ends = self.total + np.cumsum(counts[chunk])
            self._next_turn[chunk], self.total = ends - counts[chunk], int(ends[-1])
        self._page_size = max(1, min(self.total, budget.max_items))
        self._positions = np.full(self._page_size, -1, counts.dtype)
        self._common = np.zeros(self._page_size, lcp_dtype)
        self._record = np.dtype(
            [("place", counts.dtype), ("position", counts.dtype), ("common", lcp_dtype)]
        )
        self._spilled = [0] * (self.total // self._page_size + 1)
        self._file = create_spill_file() if self.total > self._page_size else None
        self._page = 0

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Push a batch of tuples, which must be sorted by ascending priority."""
        starts, ends = find_run_bounds(priorities)
        distinct_priorities = priorities[starts]
        run_lengths = ends - starts
        first_ranks = self._next_turn[distinct_priorities]
        self._next_turn[distinct_priorities] = first_ranks + run_lengths
        ranks = (first_ranks - starts).repeat(run_lengths) + np.arange(len(priorities))
        if self._file is None:
            self._positions[ranks], self._common[ranks] = positions, lcp
            return
        pages, page_offsets = np.divmod(ranks, self._page_size)
        records = np.empty(len(ranks), self._record)
        records["place"], records["position"], records["common"] = (
            page_offsets,
            positions,
            lcp,
        )
        for start, end in zip(*find_run_bounds(pages)):
            self._deliver(int(pages[start]), records[start:end])

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop all tuples, in batches that no later push can precede. Pushing between batches is allowed."""
        for self._page, page_start in enumerate(range(0, self.total, self._page_size)):
            if self._page:
                self._load_page()
            cursor = 0
            lookahead = 64
            page_end = min(self._page_size, self.total - page_start)
            while cursor < page_end:
                slots = self._positions[cursor : min(cursor + lookahead, page_end)]
                first_empty = int(slots.argmin())
                n_ready = first_empty if slots[first_empty] < 0 else len(slots)
                if not n_ready:
                    raise RuntimeError(
                        "a tuple that was announced to the queue was never pushed"
                    )
                yield slots[:n_ready].astype(np.intp), self._common[
                    cursor : cursor + n_ready
                ].copy()
                cursor = cursor + n_ready
                lookahead = min(4 * n_ready + 1024, self._space.step)
        if self._file is not None:
            self._file.close()

    def _deliver(self, page: int, records: np.ndarray) -> None:
        if page == self._page:
            self._positions[records["place"]], self._common[records["place"]] = (
                records["position"],
                records["common"],
            )
        else:
            self._file.seek(
                (page * self._page_size + self._spilled[page]) * self._record.itemsize
            )
            self._file.write(records.tobytes())
            self._spilled[page] += len(records)

    def _load_page(self) -> None:
        self._positions.fill(-1)
        self._file.seek(self._page * self._page_size * self._record.itemsize)
        for chunk in self._space.slices(self._spilled[self._page]):
            data = self._file.read((chunk.stop - chunk.start) * self._record.itemsize)
            self._deliver(self._page, np.frombuffer(data, self._record))
