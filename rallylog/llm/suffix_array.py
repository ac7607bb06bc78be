"""Suffix array construction by induced sorting (SA-IS), and permuted LCP arrays.

Based on Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction",
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array". A suffix is *S-type*
if it sorts before the next one, else *L-type*. An *LMS* suffix is an S-type that follows an L-type.
"""

from __future__ import annotations

import numpy as np

from rallylog.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_uint64_view,
)

_EMPTY = -1
_MIN_VECTORIZED_RUN = 24
_WORDS_PER_STEP = 1 << 20


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the previous one in ``order``."""
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[order] = np.append(size, order)[:-1]
    # If both suffixes follow the same byte, the match ends where the previous position's match did.
    previous_byte = np.concatenate([[-1], data[:-1], [-2]])
    irreducible = np.flatnonzero(previous_byte[:size] != previous_byte[predecessors])
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        order = np.empty(len(symbols), np.int32)
        order[lengths_to_offsets(counts)[symbols]] = np.arange(len(symbols))
        return order
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    lms_by_symbol = lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    approx_order = _induced_sort(symbols, is_s_type, counts, lms_by_symbol)
    ranks = _rank_lms_substrings(
        symbols, lms_positions, approx_order[is_lms[approx_order]]
    )
    return _induced_sort(
        symbols, is_s_type, counts, lms_positions[_sort_suffixes(ranks)]
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Suffixes within a run of one symbol have the same type."""
    runs = run_offsets(symbols)
    run_symbols = symbols[runs[:-1]]
    return np.repeat(np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(runs))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each substring between consecutive LMS positions, in text order."""
    lms_index = np.empty(len(symbols), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lengths = np.append(np.diff(lms_positions) + 1, 1)[lms_index[sorted_lms]]
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~is_new_rank)[1:]
    current = Ragged.cut(symbols, sorted_lms[same_length], lengths[same_length])
    previous = Ragged.cut(symbols, sorted_lms[same_length - 1], lengths[same_length])
    is_new_rank[same_length] = current.sums(current.values != previous.values) > 0
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_index[sorted_lms]] = np.cumsum(is_new_rank)
    return ranks.astype(np.min_scalar_type(ranks.max()))


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    counts: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Place ``sorted_lms`` in buckets, then induce the L-type and finally the S-type suffixes."""
    size = len(symbols)
    bucket_offsets = lengths_to_offsets(counts)
    is_l_slot = np.zeros(size, bool)
    is_l_slot[
        concat_ranges(
            bucket_offsets[:-1], np.bincount(symbols[~is_s_type], minlength=len(counts))
        )
    ] = True
    # Suffix 0 has no predecessor, so it is a safe placeholder for slots the first pass never fills.
    order = np.where(is_l_slot, np.int32(_EMPTY), np.int32(0))
    lms_counts = np.bincount(symbols[sorted_lms], minlength=len(counts))
    order[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = sorted_lms
    _induce_pass(
        order, symbols, np.append(False, ~is_s_type[:-1]), bucket_offsets[:-1].copy()
    )
    order[1:][~is_l_slot[1:]] = _EMPTY
    _induce_pass(
        order[::-1],
        symbols,
        np.append(False, is_s_type[:-1]),
        size - bucket_offsets[1:],
    )
    return order


def _induce_pass(
    order: np.ndarray,
    symbols: np.ndarray,
    induce_mask: np.ndarray,
    next_slot: np.ndarray,
) -> None:
    """Scan ``order`` and insert the predecessor of each suffix in ``induce_mask`` into its bucket.

    All slots up to the next empty one are final, so they are processed as one vectorized batch.
    Batches too short to benefit, as in a long run of one symbol, fall back to a scalar loop.
    """
    position, window_size = 0, 256
    while position < len(order):
        window = order[position : position + window_size]
        gap = int(window.argmin())
        batch = window[:gap] if window[gap] == _EMPTY else window
        if len(batch) < _MIN_VECTORIZED_RUN:
            batch = order[position : position + _MIN_VECTORIZED_RUN]
            for suffix in batch:
                if induce_mask[suffix]:
                    bucket = symbols[suffix - 1]
                    order[next_slot[bucket]] = suffix - 1
                    next_slot[bucket] += 1
        else:
            induced = batch[induce_mask[batch]] - 1
            buckets = symbols[induced]
            by_bucket = buckets.argsort(kind="stable")
            buckets = buckets[by_bucket]
            slots = (
                next_slot[buckets]
                + np.arange(len(buckets))
                - buckets.searchsorted(buckets)
            )
            order[slots] = induced[by_bucket]
            np.add.at(next_slot, buckets, 1)
        position += len(batch)
        window_size = 4 * len(batch) + 256


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length at each pair of positions, comparing in doubling steps."""
    words, size = sliding_uint64_view(data), len(data)
    limits = size - np.maximum(left, right)
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(width)
        left_words, right_words = (
            words[np.minimum(pos[active, None] + offsets, size)]
            for pos in (left, right)
        )
        mismatches = (left_words ^ right_words).view(np.uint8) != 0
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), 8 * width)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
        width = min(2 * width, _WORDS_PER_STEP // (len(active) + 1) + 1)
    return np.minimum(lengths, limits)
