"""Document fingerprints from Rabin-Karp polynomial prefix hashes.

A text's fingerprint is the array of its prefix hashes, computed over code points. Two entries give
the hash of any span, so spans are compared in constant time, and binary search finds the longest
common extension from any pair of positions. The short form is the length and the last entry.

Hashes are taken modulo two primes, giving 62 bits. The bases are fixed so that fingerprints can be
persisted; they protect against accidental collisions, not adversarial ones.

The column functions work row by row, so IDs, duplicate rows and other columns have no effect.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rallylog.llm.arrays import Ragged, lengths_to_offsets
from rallylog.llm.tasks import Columns, map_columns

# (prime modulus, base) pairs.
HASH_PARAMS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_346_972_273))
_SLICE_BYTES = 1 << 20
# Small enough that a page's sum of (code point * power) terms fits in 63 bits.
_PAGE_SIZE = 2048
_PAGES_PER_BATCH = 32


class _PrefixArray:
    """Prefix sums of ``(code_point + 1) * base ** position``, modulo ``prime``.

    The sums are stored in pages, at a cost of one division and four bytes per code point.
    """

    def __init__(self, code_points: np.ndarray, prime: int, base: int):
        num_pages = len(code_points) // _PAGE_SIZE + 1
        inverse = pow(base, -1, prime)
        pages = np.pad(
            code_points, (0, num_pages * _PAGE_SIZE - len(code_points))
        ).reshape(num_pages, _PAGE_SIZE)
        self._prime = prime
        self._within = np.zeros((num_pages, _PAGE_SIZE + 1), np.int32)
        for start in range(0, num_pages, _PAGES_PER_BATCH):
            batch = slice(start, start + _PAGES_PER_BATCH)
            sums = np.cumsum(
                (pages[batch] + 1) * _modular_powers(base, prime, _PAGE_SIZE), axis=1
            )
            self._within[batch, 1:] = sums - sums // prime * prime
        self._page_powers = _modular_powers(
            pow(base, _PAGE_SIZE, prime), prime, num_pages
        )
        self._before = lengths_to_offsets(
            self._within[:, -1] * self._page_powers % prime
        )
        self._back = _modular_powers(inverse, prime, _PAGE_SIZE)
        self._pages_back = _modular_powers(
            pow(inverse, _PAGE_SIZE, prime), prime, num_pages
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span, normalized to position 0."""
        shift = (
            self._pages_back[starts // _PAGE_SIZE]
            * self._back[starts % _PAGE_SIZE]
            % self._prime
        )
        return (
            (self._up_to(ends) - self._up_to(starts))
            % self._prime
            * shift
            % self._prime
        )

    def _up_to(self, positions: np.ndarray) -> np.ndarray:
        page, offset = np.divmod(positions, _PAGE_SIZE)
        return self._before[page] + self._page_powers[page] * self._within[page, offset]


class PrefixHashes:
    """Prefix hashes for a batch of texts. Methods take one position or length per text."""

    def __init__(self, texts: pa.Array):
        encoded = Ragged.of_bytes(texts).to_binary().to_numpy(False)
        strings = [text.decode(errors="replace") for text in encoded]
        self.lengths = np.array([len(text) for text in strings], np.int64)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        self._arrays = [
            _PrefixArray(code_points, prime, base) for prime, base in HASH_PARAMS
        ]

    def span(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return the hash of each span. Equal substrings hash the same regardless of position."""
        offsets = self._starts + starts
        upper, lower = (
            array.between(offsets, offsets + lengths) for array in self._arrays
        )
        return upper << 31 | lower

    def short_forms(self) -> list[str]:
        pairs = zip(
            self.lengths.tolist(), self.span(0, self.lengths).tolist(), strict=True
        )
        return [f"{length:08x}{value:016x}" for length, value in pairs]

    def extension(
        self,
        positions: np.ndarray,
        other: PrefixHashes,
        other_positions: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the match length in code points after the positions, or before if ``backward``."""
        if backward:
            high = np.minimum(positions, other_positions)
        else:
            high = np.minimum(self.lengths - positions, other.lengths - other_positions)
        low = np.zeros_like(high)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid * backward
            equal = self.span(positions - shift, mid) == other.span(
                other_positions - shift, mid
            )
            low = np.where(equal, mid, low)
            high = np.where(equal, high, mid - 1)
        return low

    def likeness(self, other: PrefixHashes) -> np.ndarray:
        """Return the fraction of the longer text in the common prefix and suffix (1 if equal)."""
        starts = np.zeros_like(self.lengths)
        prefix_len = self.extension(starts, other, starts)
        suffix_len = self.extension(self.lengths, other, other.lengths, backward=True)
        min_len, max_len = np.sort([self.lengths, other.lengths], axis=0)
        return np.where(
            max_len > 0,
            np.minimum(prefix_len + suffix_len, min_len) / max_len.clip(1),
            1.0,
        )


def fingerprint(text: Column | str) -> Column:
    """Return the deterministic short-form fingerprint (24 hex digits). Null is treated as empty."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(PrefixHashes(texts).short_forms())

    return map_columns(hash_texts, "string", text, slice_bytes=_SLICE_BYTES)


def compare_fingerprints(text: Column | str, **versions: Column | str) -> Column:
    """Return a struct with the ``fingerprint`` of ``text`` and two fields per named version.

    These are ``NAME_fingerprint`` and ``near_NAME``, the version's similarity to ``text`` (see
    :meth:`PrefixHashes.likeness`). Nulls are treated as empty, and two empty texts score 1.
    """

    def compare(texts: pa.Array, *other_texts: pa.Array) -> Columns:
        hashes = PrefixHashes(texts)
        fields = {"fingerprint": hashes.short_forms()}
        for name, other_hashes in zip(
            names, map(PrefixHashes, other_texts), strict=True
        ):
            fields[f"{name}_fingerprint"] = other_hashes.short_forms()
            fields[f"near_{name}"] = hashes.likeness(other_hashes)
        return fields

    names = list(versions)
    version_fields = "".join(
        f", {name}_fingerprint: string, near_{name}: double" for name in names
    )
    return_type = f"struct<fingerprint: string{version_fields}>"
    return map_columns(
        compare, return_type, text, *versions.values(), slice_bytes=_SLICE_BYTES
    )


def longest_common_extension(
    text: Column | str,
    position: Column | str,
    other_text: Column | str,
    other_position: Column | str,
) -> Column:
    """Return the number of consecutive matching code points from the given zero-based positions.

    Two spans are equal if the result is at least their length. A null or out-of-range position
    returns 0.
    """

    def compute_extensions(
        texts: pa.Array, other_texts: pa.Array, *positions: pa.Array
    ) -> pa.Array:
        hashes = PrefixHashes(texts)
        other_hashes = PrefixHashes(other_texts)
        return pa.array(
            hashes.extension(
                _within(hashes, positions[0]),
                other_hashes,
                _within(other_hashes, positions[1]),
            )
        )

    return map_columns(
        compute_extensions,
        "long",
        text,
        other_text,
        position,
        other_position,
        slice_bytes=_SLICE_BYTES,
    )


def _within(hashes: PrefixHashes, positions: pa.Array) -> np.ndarray:
    indices = positions.fill_null(-1).to_numpy()
    return np.where((indices < 0) | (indices > hashes.lengths), hashes.lengths, indices)


@lru_cache(maxsize=16)
def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers[:count]
