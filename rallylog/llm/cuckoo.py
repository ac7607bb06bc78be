"""A cuckoo filter, based on Fan et al., "Cuckoo filter: practically better than Bloom"."""

from __future__ import annotations

import numpy as np

from rallylog.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_MIN_BUCKETS = 1024


class CuckooFilter:
    """An approximate set of 64-bit hashes, each stored as a 16-bit fingerprint in one of two buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000. A full filter
    grows by adding slots to each bucket. This does not move fingerprints, so removal remains safe.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def with_room_for(cls, capacity: int) -> CuckooFilter:
        num_buckets = max(
            1 << (2 * capacity // _SLOTS_PER_BUCKET).bit_length(), _MIN_BUCKETS
        )
        return cls(np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2"))

    @classmethod
    def from_bytes(cls, content: bytes, num_buckets: int) -> CuckooFilter:
        return cls(np.frombuffer(content, "<u2").reshape(num_buckets, -1).copy())

    def __len__(self) -> int:
        return np.count_nonzero(self.table)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        slots = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert keys, which must not already be present. A full bucket evicts an existing entry."""
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        while len(fingerprints):
            for _ in range(_MAX_EVICTIONS):
                pending = ~self._replace(
                    buckets, np.zeros_like(fingerprints), fingerprints
                )
                fingerprints = fingerprints[pending]
                buckets = buckets[pending]
                if not len(fingerprints):
                    return
                full_buckets, first_idx = np.unique(buckets, return_index=True)
                slots = rng.integers(self.table.shape[1], size=len(full_buckets))
                fingerprints[first_idx], self.table[full_buckets, slots] = (
                    self.table[full_buckets, slots],
                    fingerprints[first_idx],
                )
                buckets = self._other(buckets, fingerprints)
            self.table = np.pad(self.table, ((0, 0), (0, self.table.shape[1])))

    def remove(self, hashes: np.ndarray) -> None:
        """Delete keys, which must be present. An absent key could remove another's fingerprint."""
        fingerprints, buckets = self._locate(hashes)
        for _ in range(2):
            pending = ~self._replace(buckets, fingerprints, np.zeros_like(fingerprints))
            fingerprints, buckets = (
                fingerprints[pending],
                self._other(buckets, fingerprints)[pending],
            )

    def _replace(
        self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one ``old`` entry with ``new`` in each bucket and return a success mask."""
        replaced = np.zeros(len(buckets), bool)
        pending = np.arange(len(buckets))
        while len(pending):
            matches = self.table[buckets[pending]] == old[pending, None]
            has_match = matches.any(axis=1)
            pending = pending[has_match]
            slots = matches.argmax(axis=1)[has_match]
            unique_buckets, first_idx = np.unique(buckets[pending], return_index=True)
            self.table[unique_buckets, slots[first_idx]] = new[pending[first_idx]]
            replaced[pending[first_idx]] = True
            pending = np.delete(pending, first_idx)
        return replaced

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.uint64)
        return ((hashes >> 40) % 0xFFFF + 1).astype("<u2"), hashes % len(self.table)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(fingerprints)) % len(self.table)
