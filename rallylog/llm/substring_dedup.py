"""Exact substring deduplication across documents using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Identical windows must be co-located in one shard:

1. Each window has an *anchor*, a long substring selected by content alone (a mod-minimizer; see
   Groot Koerkamp and Pibiri). Adjacent windows usually share an anchor.
2. A distributed count finds anchors that occur in multiple documents, and each gets a partition
   key (the ``home`` column). Windows with any other anchor cannot be duplicates.
3. Consecutive windows with the same key are extracted as *passages* and shuffled to its shard.
4. Each shard builds a suffix array of its passages by induced sorting. Runs with a common prefix of
   ``min_bytes`` are identical windows; only those in the run's earliest document are kept.

Hashes are used only for routing. Duplicates are identified by exact byte comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylog.llm.arrays import (
    Ragged,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    sliding_uint64_view,
)
from rallylog.llm.blocks import BLOCK_BYTES, MAX_DOC_ID, Block, BlockedCorpus
from rallylog.llm.census import DistributedCounter, Occurrences
from rallylog.llm.suffix_array import permuted_lcp_array, suffix_array
from rallylog.llm.tasks import (
    Columns,
    group_count,
    group_of,
    map_groups,
    pack_by_destination,
    stage_and_clean_shuffles,
    unpack_arrays,
)

_SEED_BYTES = 8
_REGION_BYTES = 4096
_SHARD_BYTES = 1 << 20
_SENDERS_PER_DESTINATION = 8192
_WINDOWS_PER_BATCH = 1 << 15
_SPANS_SCHEMA = "block int, starts array<int>, ends array<int>"
_PASSAGES_SCHEMA = (
    f"{_SPANS_SCHEMA}, passage binary, doc_id long, home long, rounds_left int"
)


@dataclass(frozen=True)
class SubstringDedup:
    """Finds every byte covered by a window that also occurs in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries. Repeats within
    a document are kept, and rows with the same id are not deduplicated against each other. Null ids
    sort last. Null, empty and short texts have no windows and are unchanged; long texts are
    searched in full. Result columns replace input columns with the same names, other columns are
    preserved, and empty input produces empty output.

    Partition keys are chosen to limit skew. An anchor with up to ``max_by_region`` occurrences is
    keyed by the region of one occurrence, which keeps copied text in long passages. An anchor with
    up to ``max_by_anchor`` occurrences is keyed by its hash. Passages with a hotter anchor are
    partitioned by content; their remaining windows are compared in two more rounds, first within
    groups of shards and then globally. These thresholds and ``block_bytes`` control how work is
    distributed and do not affect the result.
    """

    min_bytes: int = 50
    max_by_region: int = 64
    max_by_anchor: int = 16_384
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.min_bytes <= _SEED_BYTES:
            raise ValueError(f"min_bytes must be above {_SEED_BYTES}")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``removed_spans`` (maximal duplicate byte ranges) and ``kept_bytes``."""
        blocks = BlockedCorpus(docs, self.block_bytes)
        result_schema = (
            "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
        )
        return blocks.annotate(
            _extract_spans_and_kept_bytes, result_schema, self._repeated_spans(blocks)
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from ``text`` and add ``n_removed``, the number of bytes removed.

        Spans are expanded to character boundaries to keep the text valid UTF-8. Null stays null.
        """
        blocks = BlockedCorpus(docs, self.block_bytes)
        spans = self._repeated_spans(blocks)
        return blocks.annotate(
            _build_deduplicated_text, "text string, n_removed long", spans
        )

    def _repeated_spans(self, blocks: BlockedCorpus) -> DataFrame:
        counter = DistributedCounter(blocks.count)
        anchor_counts = counter.take(blocks, self._anchor_occurrences)
        passages_df = blocks.map(
            lambda block, rows: self._cut(block, counter, rows),
            _PASSAGES_SCHEMA,
            anchor_counts,
        )
        spans = []
        while True:
            passages_df = stage_and_clean_shuffles(passages_df)
            spans.append(
                passages_df.where(F.col("passage").isNull()).select(
                    "block", "starts", "ends"
                )
            )
            (pending_bytes,) = passages_df.select(
                F.sum(F.octet_length("passage"))
            ).first()
            if not pending_bytes:
                return reduce(DataFrame.union, spans)
            n_shards = group_count(
                passages_df.sparkSession, pending_bytes, _SHARD_BYTES
            )
            hot_key_salt = F.when(F.col("rounds_left").isNotNull(), F.col("passage"))
            shard = group_of(n_shards, "home", hot_key_salt)
            sharded_df = passages_df.dropna(subset="passage").withColumn("shard", shard)
            passages_df = map_groups(
                self._search_shard,
                _PASSAGES_SCHEMA,
                sharded_df,
                key="shard",
                groups=n_shards,
            )

    def _anchor_occurrences(self, block: Block) -> Occurrences:
        starts, _, hashes = _find_anchor_runs(block.data, self.min_bytes)
        regions = mix64((block.number << 32) + starts // _REGION_BYTES)
        return Occurrences(hashes, block.data.rows_at(starts), regions.astype(np.int32))

    def _cut(
        self, block: Block, counter: DistributedCounter, anchor_counts: pa.Table
    ) -> Columns:
        """Extract passages, merging adjacent runs with the same partition key unless they are hot."""
        starts, window_counts, hashes = _find_anchor_runs(block.data, self.min_bytes)
        found, counts, regions = counter.look_up(hashes, anchor_counts)
        starts = starts[found]
        window_offsets = lengths_to_offsets(window_counts[found])
        is_hot = counts > self.max_by_anchor
        partition_keys = np.where(
            counts <= self.max_by_region, regions, hashes[found].view(np.int64)
        )
        partition_keys[is_hot] = block.number // _SENDERS_PER_DESTINATION
        passage_bounds = run_offsets(
            partition_keys, starts - window_offsets[:-1], is_hot * np.cumsum(is_hot)
        )
        first_runs = passage_bounds[:-1]
        lengths = np.diff(window_offsets[passage_bounds]) + self.min_bytes - 1
        return _deduplicate_passages(
            block,
            starts[first_runs],
            lengths,
            partition_keys[first_runs],
            is_hot[first_runs],
        )

    def _search_shard(self, shard: int, rows: pa.Table) -> Columns:
        """Return spans also found in an earlier document, plus the windows for the next round."""
        unique_passages, codes = distinct(rows["passage"])
        text = Ragged.of_bytes(unique_passages)
        window_size = self.min_bytes
        doc_ids = rows["doc_id"].to_numpy()
        blocks = rows["block"].to_numpy()
        min_doc_ids = np.full(len(text), MAX_DOC_ID)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        window_counts = text.lengths[codes] - window_size + 1
        row_indices = np.repeat(np.arange(len(codes)), window_counts)
        window_offsets = concat_ranges(0, window_counts)
        positions = text.starts[codes][row_indices] + window_offsets
        is_duplicate = (
            _min_owner_per_window(text, min_doc_ids, window_size)[positions]
            < doc_ids[row_indices]
        )

        def get_block_positions(windows: np.ndarray) -> Ragged:
            passage_starts = Ragged.of_lists(rows["starts"]).take(row_indices[windows])
            return Ragged(
                passage_starts.values
                + window_offsets[windows][passage_starts.owners()],
                passage_starts.offsets,
            )

        runs = run_offsets(is_duplicate, row_indices)
        run_starts = runs[:-1][is_duplicate[runs[:-1]]]
        run_lengths = np.diff(runs)[is_duplicate[runs[:-1]]]
        starts = get_block_positions(run_starts)
        ends = starts.values + run_lengths[starts.owners()] + window_size - 1
        rounds = rows["rounds_left"].fill_null(0).to_numpy()
        pending = np.flatnonzero(~is_duplicate & (rounds[row_indices] > 0))
        rounds_left = rounds[row_indices[pending]] - 1
        return _union_spans_and_passages(
            pack_by_destination(
                "block",
                blocks[row_indices[run_starts]][starts.owners()],
                starts=starts.values,
                ends=ends,
            ),
            block=blocks[row_indices[pending]],
            starts=get_block_positions(pending).to_lists(),
            passage=Ragged.cut(
                text.values, positions[pending], np.full(len(pending), window_size)
            ).to_binary(),
            doc_id=doc_ids[row_indices[pending]],
            home=rounds_left * (shard // _SENDERS_PER_DESTINATION),
            rounds_left=rounds_left,
        )


def _deduplicate_passages(
    block: Block,
    starts: np.ndarray,
    lengths: np.ndarray,
    partition_keys: np.ndarray,
    is_hot: np.ndarray,
) -> Columns:
    """Return each distinct passage with its positions in its first document.

    Copies in later documents are returned as duplicate spans.
    """
    unique_passages, codes = distinct(
        Ragged.cut(block.data.values, starts, lengths).to_binary()
    )
    order = np.argsort(codes, kind="stable")
    positions = Ragged(starts[order], run_offsets(codes[order]))
    first_indices = order[positions.starts]
    doc_ids = block.doc_ids[block.data.rows_at(starts)]
    is_duplicate = doc_ids > doc_ids[first_indices][codes]
    duplicate_starts, duplicate_ends = _merged(
        block.data, starts[is_duplicate], (starts + lengths)[is_duplicate]
    )
    return {"block": block.number} | _union_spans_and_passages(
        {"starts": [duplicate_starts], "ends": [duplicate_ends]},
        starts=positions.keep(~is_duplicate[order]).to_lists(),
        passage=unique_passages,
        doc_id=doc_ids[first_indices],
        home=partition_keys[first_indices],
        rounds_left=pa.array(
            np.full(len(first_indices), 2), mask=~is_hot[first_indices]
        ),
    )


def _union_spans_and_passages(
    spans: Columns, **passages: object
) -> dict[str, pa.ChunkedArray]:
    """Union confirmed duplicate spans with the passages that still need to be searched."""
    table = pa.concat_tables(
        [pa.table(spans), pa.table(passages)], promote_options="permissive"
    )
    return dict(zip(table.column_names, table.columns, strict=True))


def _find_anchor_runs(
    data: Ragged, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor hash of each run of windows sharing an anchor."""
    words = sliding_uint64_view(data.values)
    n_candidates = (window_size - _SEED_BYTES + 1) // 2
    anchors = np.full(len(data.values), -1, np.int32)
    n_windows = len(data.values) - window_size + 1
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, n_windows)
        anchors[start:end] = start + _anchor_positions(
            words[start : end + 2 * n_candidates - 1], n_candidates
        )
    tail_lengths = np.minimum(data.lengths, window_size - 1)
    anchors[concat_ranges(data.offsets[1:] - tail_lengths, tail_lengths)] = -1
    runs = run_offsets(anchors)
    positions = anchors[runs[:-1]]
    is_valid = positions >= 0
    hashes = _span_hashes(words, positions[is_valid], n_candidates + _SEED_BYTES)
    return runs[:-1][is_valid], np.diff(runs)[is_valid], hashes


def _anchor_positions(seeds: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return the mod-minimizer position for each window of ``2 * n_candidates`` seeds.

    This is the window start plus the offset of its minimum-hash seed modulo ``n_candidates``.
    """
    min_keys = mix64(seeds) << 32 | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width < 2 * n_candidates:
        step = min(width, 2 * n_candidates - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    positions = min_keys.astype(np.int32)
    return positions - np.int32(n_candidates) * (
        positions >= np.arange(n_candidates, n_candidates + len(positions))
    )


def _span_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes


def _min_owner_per_window(
    text: Ragged, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the smallest id of any document containing the window at each position."""
    order = suffix_array(text.values)
    group_starts = np.flatnonzero(
        permuted_lcp_array(text.values, order)[order] < window_size
    )
    window_counts = text.lengths - window_size + 1
    min_doc_ids = np.full(len(order), MAX_DOC_ID)
    min_doc_ids[concat_ranges(text.starts, window_counts)] = np.repeat(
        doc_ids, window_counts
    )
    group_min_ids = np.minimum.reduceat(min_doc_ids[order], group_starts)
    min_doc_ids[order] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(order))
    )
    return min_doc_ids


def _merged(
    data: Ragged, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge adjacent or overlapping ones within each document."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (np.diff(data.rows_at(starts)) > 0)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(data: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data.values)]]
    )
    return data.keep(
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    )


def _extract_spans_and_kept_bytes(block: Block, spans: pa.Table) -> Columns:
    starts, ends = _merged(block.data, *unpack_arrays(spans, "starts", "ends"))
    doc_starts = block.data.starts[block.data.rows_at(starts)]
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    offsets = pa.array(np.searchsorted(starts, block.data.offsets), pa.int32())
    return {
        "removed_spans": pa.ListArray.from_arrays(offsets, relative_spans),
        "kept_bytes": _remove_spans(block.data, starts, ends).to_binary(),
    }


def _build_deduplicated_text(block: Block, spans: pa.Table) -> Columns:
    starts, ends = unpack_arrays(spans, "starts", "ends")
    is_continuation = np.append(block.data.values >> 6 == 0b10, False)
    is_continuation[block.data.starts] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    kept_bytes = _remove_spans(block.data, *_merged(block.data, starts, ends))
    texts = kept_bytes.to_binary().view(pa.large_string())
    return {
        "text": pc.if_else(block.texts.is_valid(), texts, None),
        "n_removed": block.data.lengths - kept_bytes.lengths,
    }
