"""Cuckoo filter (Fan et al., 2014) for a single shard, with all operations vectorized over arrays of hashes."""

from __future__ import annotations

import numpy as np

from cohortlab.llm.batches import mix_hash64

SLOTS_PER_BUCKET = 4
MAX_ROUNDS = 500
EMPTY_SLOT = 0


class CuckooFilter:
    """Approximate set of 64-bit hashes, stored as two-byte fingerprints.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Each fingerprint is stored in one
    of two candidate buckets, and either bucket index can be computed from the other and the fingerprint alone.
    """

    def __init__(self, content: bytes) -> None:
        self._slots = np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        self._mask = np.uint64(len(self._slots) - 1)

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing the hashes, with a load factor of at most 50%."""
        n_buckets = 1 << (len(hashes) // 2).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, buckets = self._locate(hashes)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Returns False if the filter is too full, in which case it lost entries and must be rebuilt."""
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_ROUNDS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket per round. A full bucket evicts a random entry, which is retried in
            # its alternate bucket.
            targets, insert_idx = np.unique(buckets, return_index=True)
            is_free = self._slots[targets] == EMPTY_SLOT
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self._slots[targets, slots], fingerprints[insert_idx] = (
                fingerprints[insert_idx],
                self._slots[targets, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != EMPTY_SLOT],
                buckets[fingerprints != EMPTY_SLOT],
            )
            buckets = self._other(buckets, fingerprints)
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Each frees one slot, so other entries with the same fingerprint remain."""
        fingerprints, buckets = self._locate(hashes)
        for _ in range(2 * SLOTS_PER_BUCKET):
            matches = self._slots[buckets] == fingerprints[:, None]
            found = matches.any(axis=1).nonzero()[0]
            slot_idx, first_idx = np.unique(
                buckets[found] * SLOTS_PER_BUCKET + matches[found].argmax(axis=1), True
            )
            self._slots.flat[slot_idx] = EMPTY_SLOT
            fingerprints = np.delete(fingerprints, found[first_idx])
            buckets = np.delete(buckets, found[first_idx])
            buckets = self._other(buckets, fingerprints)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.view(np.uint64)
        fingerprints = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        return fingerprints, (hashes & self._mask).astype(np.intp)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix_hash64(fingerprints.astype(np.uint64)) & self._mask
        ).astype(np.intp)
