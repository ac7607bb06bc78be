"""Find the hashes in each block that also occur in another document, with their global counts.

All occurrences in the corpus are counted by about as many reducers as there are blocks (``station``
is a reducer ID). Each hash is truncated to its reducer ID plus 32 bits, so the collision rate is
independent of corpus size. A collision only sums the counts, and does so consistently for all blocks.

Fan-out is limited to a few thousand reducers per sender. Beyond that, partial counts (``reports``)
are shuffled in several hops, each resolving one digit of the reducer ID, and responses follow the
reverse route. This keeps shuffle records large and pre-aggregates hot keys at each hop.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rallylog.llm.arrays import Ragged, run_offsets
from rallylog.llm.blocks import Block, BlockedCorpus
from rallylog.llm.tasks import Columns, map_groups, pack_by_destination, unpack_arrays

FAN_OUT = 8192
_MAX_COUNT = np.iinfo(np.int32).max


class Occurrences(NamedTuple):
    """A block's hashes, each with its row and an arbitrary 32-bit label to aggregate by minimum."""

    hashes: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


class KeyCounts(NamedTuple):
    """Each key's occurrence count, minimum label, and whether it occurs in multiple documents."""

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    shared: np.ndarray

    def merged(self, senders: np.ndarray) -> tuple[KeyCounts, np.ndarray]:
        """Aggregate by key, returning the result and each input entry's index in it."""
        order = np.argsort(self.keys)
        keys, counts, labels, shared, senders = (
            column[order] for column in (*self, senders)
        )
        offsets = run_offsets(keys)
        starts = offsets[:-1]
        inverse = np.empty_like(order)
        inverse[order] = Ragged(keys, offsets).owners()
        multi_sender = np.minimum.reduceat(senders, starts) < np.maximum.reduceat(
            senders, starts
        )
        totals = np.add.reduceat(counts, starts, dtype=np.int64).clip(max=_MAX_COUNT)
        min_labels = np.minimum.reduceat(labels, starts)
        return (
            KeyCounts(keys[starts], totals, min_labels, multi_sender | shared[starts]),
            inverse,
        )


class DistributedCounter:
    """Counts hashes across a corpus of ``num_blocks`` blocks using a multi-hop shuffle."""

    def __init__(self, num_blocks: int):
        self._hops = max(ceil(log(num_blocks, FAN_OUT)), 1)
        self._radix = ceil(num_blocks ** (1 / self._hops))
        self._stations = self._radix**self._hops

    def take(
        self, blocks: BlockedCorpus, get_occurrences: Callable[[Block], Occurrences]
    ) -> DataFrame:
        """Count hashes and return the responses for all blocks, to be read with :meth:`look_up`."""

        def count_block(block: Block) -> Columns:
            hashes, rows, labels = get_occurrences(block)
            ones = np.ones(len(rows), np.int32)
            key_counts, _ = KeyCounts(
                self._keys(hashes), ones, labels, ones == 0
            ).merged(rows)
            return self._send(0, block.number, key_counts)

        return self._settle(
            0, blocks.map(count_block, self._layout(0))
        ).withColumnRenamed("to", "block")

    def look_up(
        self, hashes: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of a block's shared hashes, and their counts and minimum labels."""
        return self._read(0, self._keys(hashes), responses)

    def _settle(self, hop: int, reports: DataFrame) -> DataFrame:
        """Recursively aggregate one hop's partial counts and return responses for their senders."""
        map_reducers = partial(map_groups, key="to", groups=self._stations)
        if hop == self._hops - 1:
            return map_reducers(_aggregate_counts, self._layout(hop), reports)
        forwarded = map_reducers(
            partial(self._forward, hop + 1), self._layout(hop + 1), reports
        )
        responses = self._settle(hop + 1, forwarded)
        return map_reducers(
            partial(self._pass_back, hop + 1), self._layout(hop), reports, responses
        )

    def _layout(self, hop: int) -> str:
        key_type = "int" if hop == self._hops - 1 else "long"
        array_fields = f"keys array<{key_type}>, counts array<int>, labels array<int>, shared array<boolean>"
        return f"to int, sender int, {array_fields}"

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self._stations << 32)).view(np.int64)

    def _digit(self, hop: int, station: int | np.ndarray) -> int | np.ndarray:
        return station // self._radix**hop % self._radix

    def _send(self, hop: int, sender: int, key_counts: KeyCounts) -> Columns:
        """Route each key by its last digit, which is dropped from the payload."""
        prefixes, digits = np.divmod(key_counts.keys, self._radix)
        reducer_ids = sender + (digits - self._digit(hop, sender)) * self._radix**hop
        payload = key_counts._replace(
            keys=prefixes.astype(np.int32) if hop == self._hops - 1 else prefixes
        )
        return {"sender": sender} | pack_by_destination(
            "to", reducer_ids, **payload._asdict()
        )

    def _read(
        self, hop: int, keys: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        key_counts, reducer_ids = _unpack_counts(responses)
        prefixes = (
            key_counts.keys.view(np.uint32)
            if hop == self._hops - 1
            else key_counts.keys
        )
        shared_keys = prefixes * np.int64(self._radix) + self._digit(hop, reducer_ids)
        indices = pc.index_in(keys, pa.array(shared_keys))
        hits = indices.drop_null().to_numpy()
        return (
            indices.is_valid().to_numpy(False),
            key_counts.counts[hits],
            key_counts.labels[hits],
        )

    def _forward(self, hop: int, station: int, reports: pa.Table) -> Columns:
        received, senders = _unpack_counts(reports)
        return self._send(hop, station, received.merged(senders)[0])

    def _pass_back(
        self, hop: int, station: int, reports: pa.Table, responses: pa.Table
    ) -> Columns:
        received, senders = _unpack_counts(reports)
        is_shared, counts, labels = self._read(hop, received.keys, responses)
        return _build_responses(
            station, senders[is_shared], received.keys[is_shared], counts, labels
        )


def _unpack_counts(table: pa.Table) -> tuple[KeyCounts, np.ndarray]:
    senders = np.repeat(
        table["sender"].to_numpy(), pc.list_value_length(table["keys"]).to_numpy()
    )
    return KeyCounts(*unpack_arrays(table, *KeyCounts._fields)), senders


def _aggregate_counts(station: int, reports: pa.Table) -> Columns:
    received, senders = _unpack_counts(reports)
    totals, inverse = received.merged(senders)
    is_shared = totals.shared[inverse]
    counts = totals.counts[inverse[is_shared]]
    labels = totals.labels[inverse[is_shared]]
    return _build_responses(
        station, senders[is_shared], received.keys[is_shared], counts, labels
    )


def _build_responses(
    station: int,
    recipients: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> Columns:
    """Pack responses by recipient. Only shared keys get a response."""
    key_counts = KeyCounts(keys, counts, labels, np.ones(len(keys), bool))
    return {"sender": station} | pack_by_destination(
        "to", recipients, **key_counts._asdict()
    )
