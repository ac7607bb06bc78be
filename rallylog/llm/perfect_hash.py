"""A minimal perfect hash function using about three bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets". Keys are
hashed into a bit array. Keys without a collision set their bit, and the rest are rehashed into the
next, smaller level. A key's slot is the rank of its bit (the number of set bits before it). A
lookup takes 1.6 probes on average.
"""

from __future__ import annotations

import numpy as np

from rallylog.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Compute a seeded 64-bit hash of each key, where a key is a row of integers."""
    hashes = mix64(np.full(len(keys), seed))
    for column in keys.T:
        hashes = mix64(hashes ^ column.astype(np.uint64))
    return hashes


class PerfectHash:
    """Map ``n`` distinct keys to unique slots from 0 to ``n - 1`` without storing the keys."""

    def __init__(self, level_bits: np.ndarray, words: np.ndarray):
        self._level_bits, self._words = level_bits, words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys must be distinct")
        levels = []
        while len(keys) or not levels:
            n_bits = (_BITS_PER_KEY * len(keys) // 64 + 1) * 64
            bit_positions = (hash_keys(keys, len(levels)) % n_bits).astype(np.int64)
            levels.append(np.bincount(bit_positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][bit_positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels], "<u8"), words)

    @classmethod
    def from_bytes(cls, content: bytes) -> PerfectHash:
        values = np.frombuffer(content, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        header = len(self._level_bits).to_bytes(8, "little")
        return header + self._level_bits.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key gets either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self._level_bits.tolist()):
            word, bit = np.divmod(
                level_offset + hash_keys(keys[pending], level) % n_bits, 64
            )
            prefix_bits = self._words[word] << (63 - bit)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            level_offset = level_offset + n_bits
            if not len(pending):
                break
        return slots
