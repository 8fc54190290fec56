"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

A suffix is *S-type* (``rising``) if it is smaller than the next suffix and *L-type* otherwise. An S-type suffix that
follows an L-type one is a *leftmost S-type (LMS)* suffix; their positions are stored in ``valleys``. Once the LMS
suffixes are sorted, one pass over a priority queue induces the order of all L-type suffixes and a second pass that of
all S-type suffixes. LMS suffixes are sorted by naming the LMS substrings and recursively sorting the suffixes of the
reduced text (Nong et al., 2009). Each queue entry carries its LCP with the preceding entry (Bingmann et al., 2013).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from cohortlab.llm.batches import find_run_bounds
from cohortlab.llm.spilling import (
    CHUNK_SIZE,
    SuffixQueue,
    SpillableBuffer,
    MemoryBudget,
)

ArrayPair = tuple[np.ndarray, np.ndarray]


def build_suffix_array(
    text: np.ndarray, n_symbols: int, cap: int, budget: MemoryBudget
) -> ArrayPair:
    """Return the suffix array and each suffix's LCP with the next in sorted order, capped at ``cap``.

    Symbols must be less than ``n_symbols``, and the text must end with a unique 0 sentinel.
    """
    suffix_array, lcp = _RecursionLevel(text, n_symbols, cap, budget).sorted_suffixes()
    for chunk in budget.slices(len(suffix_array) - 1):
        lcp[chunk] = _extend_lcp(
            text, suffix_array[chunk], suffix_array[1:][chunk], lcp[chunk], cap
        )
    return suffix_array, lcp


def _extend_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray, limit
) -> np.ndarray:
    """Compute the LCP of each suffix pair, up to ``limit``, given that the first ``known_lcp`` symbols match."""
    lcp = np.minimum(known_lcp, limit).astype(np.intp)
    limits = np.broadcast_to(limit, lcp.shape)
    active = ((lcp < limits) & (text[left + lcp] == text[right + lcp])).nonzero()[0]
    while len(active):
        lcp[active] = extended = lcp[active] + 1
        active = active[
            (extended < limits[active])
            & (text[left[active] + extended] == text[right[active] + extended])
        ]
    return lcp


def _sort_by_priority(priorities: np.ndarray, rows: np.ndarray) -> ArrayPair:
    """Return one chunk's priorities in ascending order with their row indices, breaking ties by row index."""
    packed = priorities.astype(np.int64) * CHUNK_SIZE + rows
    packed.sort()
    return packed >> (CHUNK_SIZE.bit_length() - 1), packed & (CHUNK_SIZE - 1)


class _RecursionLevel:
    """Suffix sorter for one recursion level. A *key* is ``2 * symbol``, plus 1 if the suffix is S-type."""

    def __init__(
        self, text: np.ndarray, n_symbols: int, cap: int, budget: MemoryBudget
    ) -> None:
        self.cap = cap
        self.space = budget
        self.n_keys = 2 * n_symbols
        self.index_type = np.dtype(
            np.int32 if max(len(text), n_symbols) < 2**30 else np.int64
        )
        self.common_type = np.min_scalar_type(cap + 1)
        self.keys = budget.zeros(
            len(text), np.int16 if self.n_keys < 2**15 else self.index_type
        )
        self.keys[-1] = 1
        for reverse_chunk in budget.slices(len(text) - 1):
            start = len(text) - 1 - reverse_chunk.stop
            end = len(text) - 1 - reverse_chunk.start
            symbols = text[start : end + 1].astype(self.keys.dtype)
            starts, ends = find_run_bounds(symbols)
            run_symbols = symbols[starts]
            is_s_type = np.append(
                run_symbols[:-1] < run_symbols[1:], self.keys[end] & 1
            )
            self.keys[start : end + 1] = (2 * run_symbols + is_s_type).repeat(
                ends - starts
            )

        lms_positions = SpillableBuffer(budget, self.index_type)
        self.counts = budget.zeros(self.n_keys, self.index_type)
        for chunk in budget.slices(len(text)):
            np.add.at(self.counts, self.keys[chunk], self.index_type.type(1))
            is_s_type = self.keys[chunk.start : chunk.stop + 1] & 1
            lms_positions.append(
                (is_s_type[1:] > is_s_type[:-1]).nonzero()[0] + chunk.start + 1
            )
        self.valleys = lms_positions.finish()

    def sorted_suffixes(self) -> ArrayPair:
        """Return the suffix array and each suffix's LCP with the next, measured in keys."""
        if not len(self.valleys):
            return np.zeros(1, self.index_type), np.zeros(1, self.common_type)
        return self._induce(self._sorted_valleys(), carry_common=True)

    def _sorted_valleys(self) -> Iterator[ArrayPair]:
        """Return batches of LMS positions in suffix order, each with its LCP with the previous one, measured in keys."""
        names, order, n_names = self._named_substrings()
        if n_names < len(names):
            order, name_lcp = _RecursionLevel(
                names, n_names, self.cap, self.space
            ).sorted_suffixes()
        else:
            name_lcp = self.space.zeros(len(order), self.common_type)

        def iter_batches() -> Iterator[ArrayPair]:
            yield self.valleys[order[:1]], np.zeros(1, self.common_type)
            for chunk in self.space.slices(len(order) - 1):
                previous = self.valleys[order[chunk]]
                current = self.valleys[order[1:][chunk]]
                known_lcp = self.valleys[order[chunk] + name_lcp[chunk]] - previous
                yield current, _extend_lcp(
                    self.keys, previous, current, known_lcp, self.cap
                )

        return iter_batches()

    def _named_substrings(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each LMS substring's name (dense rank), the LMS indices in that order, and the number of names."""
        budget, lms_positions = self.space, self.valleys
        lms_batches = (
            lms_positions[chunk] for chunk in budget.slices(len(lms_positions))
        )
        suffixes, _ = self._induce(
            ((batch, np.zeros(len(batch), self.common_type)) for batch in lms_batches),
            carry_common=False,
        )
        lms_ids = budget.zeros(len(suffixes), self.index_type)
        for chunk in budget.slices(len(lms_positions)):
            lms_ids[lms_positions[chunk]] = np.arange(chunk.start + 1, chunk.stop + 1)
        order_buffer = SpillableBuffer(budget, self.index_type)
        for chunk in budget.slices(len(suffixes)):
            chunk_ids = lms_ids.take(suffixes[chunk])
            order_buffer.append(chunk_ids.compress(chunk_ids > 0) - 1)
        order = order_buffer.finish()

        # The sentinel is unique and sorts first among the LMS substrings, so names 0 and 1 need no comparison.
        names = budget.zeros(len(lms_positions), self.index_type)
        last_name = min(1, len(lms_positions) - 1)
        names[order[1:2]] = last_name
        for chunk in budget.slices(len(order) - 2):
            previous = order[1:][chunk].astype(np.intp)
            current = order[2:][chunk].astype(np.intp)
            length = lms_positions[current + 1] - lms_positions[current] + 1
            lcp = _extend_lcp(
                self.keys,
                lms_positions[previous],
                lms_positions[current],
                np.zeros_like(length),
                length,
            )
            names[current] = ranks = last_name + np.cumsum(lcp < length)
            last_name = int(ranks[-1])
        return names, order, last_name + 1

    def _induce(
        self, lms_batches: Iterable[ArrayPair], carry_common: bool
    ) -> ArrayPair:
        """Induce L-type suffixes from the LMS suffixes in an ascending pass, then S-type in a descending pass."""
        counts = self.space.zeros(self.n_keys, self.index_type)
        counts[::2] = self.counts[::2]
        for chunk in self.space.slices(len(self.valleys)):
            np.add.at(
                counts, self.keys.take(self.valleys[chunk]), self.index_type.type(1)
            )
        order, lcp = self._sweep(
            lms_batches, counts, rising=False, carry_common=carry_common
        )
        order, lcp = order[::-1], lcp[::-1]

        def iter_l_type_batches() -> Iterator[ArrayPair]:
            boundary_lcp = self.common_type.type(0)
            for chunk in self.space.slices(len(order)):
                keys = self.keys.take(order[chunk])
                # Also seed the sentinel suffix (key 1), because no other suffix induces it.
                rows = ((keys & 1 == 0) | (keys == 1)).nonzero()[0]
                yield order[chunk][rows], np.append(boundary_lcp, lcp[chunk])[rows]
                boundary_lcp = lcp[chunk.stop - 1]

        desc_order, desc_lcp = self._sweep(
            iter_l_type_batches(),
            self.counts[::-1],
            rising=True,
            carry_common=carry_common,
        )
        return desc_order[::-1], desc_lcp[::-1]

    def _sweep(
        self,
        seeds: Iterable[ArrayPair],
        counts: np.ndarray,
        rising: bool,
        carry_common: bool,
    ) -> ArrayPair:
        """Pop suffixes in order, pushing the suffix one position earlier if it is S-type (``rising``) or else L-type."""

        def sort_for_queue(keys: np.ndarray, rows: np.ndarray) -> ArrayPair:
            return _sort_by_priority(self.n_keys - 1 - keys if rising else keys, rows)

        queue = SuffixQueue(self.space, counts, self.common_type)
        for positions, batch_lcp in seeds:
            priorities, rows = sort_for_queue(
                self.keys.take(positions), np.arange(len(positions))
            )
            queue.push(priorities, positions[rows], batch_lcp[rows])

        order = self.space.zeros(queue.total, self.index_type)
        lcp = self.space.zeros(queue.total, self.common_type)
        lcp_tracker = (
            _InducedLcpTracker(self.space.zeros(self.n_keys, self.index_type), self.cap)
            if carry_common
            else None
        )
        offset = 0
        for positions, batch_lcp in queue.drain():
            (
                order[offset : offset + len(positions)],
                lcp[offset : offset + len(positions)],
            ) = (positions, batch_lcp)
            predecessors = positions - 1
            keys = self.keys[predecessors]
            rows = ((keys & 1 == rising) & (predecessors >= 0)).nonzero()[0]
            priorities, rows = sort_for_queue(keys[rows], rows)
            induced_lcp = (
                lcp_tracker.induce(offset, batch_lcp, rows, priorities)
                if carry_common
                else batch_lcp[: len(rows)]
            )
            queue.push(priorities, predecessors[rows], induced_lcp)
            offset += len(positions)
        return order, lcp


class _InducedLcpTracker:
    """Computes the LCP of adjacent queue entries as one plus the minimum LCP popped between their two pushes.

    LCPs are capped, so the only history needed is, for each value, the last step (1-based) that popped an LCP no
    greater than it.
    """

    def __init__(self, last_push: np.ndarray, cap: int) -> None:
        self._last_push, self._cap = last_push, cap
        self._last_at_most = np.zeros(cap + 1, last_push.dtype)

    def induce(
        self,
        offset: int,
        popped_lcp: np.ndarray,
        rows: np.ndarray,
        priorities: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs of the entries pushed by the given ``rows`` of a popped batch, grouped by priority."""
        lcp = np.empty(len(rows), popped_lcp.dtype)
        if len(rows):
            lcp[1:] = (
                np.minimum.reduceat(
                    np.concatenate((popped_lcp[1:], popped_lcp[:1])), rows
                )[:-1]
                + 1
            )
            starts, ends = find_run_bounds(priorities)
            distinct_priorities = priorities[starts]
            last_push = self._last_push[distinct_priorities]
            min_before_batch = self._last_at_most.searchsorted(last_push, "right")
            lcp[starts] = (
                np.minimum(
                    min_before_batch, np.minimum.accumulate(popped_lcp)[rows[starts]]
                )
                + 1
            ) * (last_push > 0)
            self._last_push[distinct_priorities] = rows[ends - 1] + (offset + 1)
        steps = np.arange(
            offset + 1, offset + 1 + len(popped_lcp), dtype=self._last_at_most.dtype
        )
        np.maximum.at(self._last_at_most, popped_lcp, steps)
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        return np.minimum(lcp, self._cap)
