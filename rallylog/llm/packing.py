"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths, assuming attention does not cross document boundaries). Following Panigrahy et al.,
"Heuristics for vector bin packing", pieces are placed longest first. Among the sequences that can
hold a piece in all three dimensions, a weighted measure of residual capacity selects the best fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from rallylog.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from rallylog.llm.tasks import (
    Columns,
    group_of,
    map_groups,
    map_partitions,
    stage_and_clean_shuffles,
)
from rallylog.llm.tokens import encode_documents, broadcast_tokenizer

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer: str | Path, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result if it exceeds ``max_tokens``.

    The first piece holds the remainder and the others are full length. The output columns are
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit token ids); other
    input columns are dropped. A null or empty text yields one piece containing only ``end_id``.
    Rows with null or duplicate ids are split independently, and empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            token_ids = encode_documents(
                tokenizer_broadcast.value, batch["text"], end_id
            )
            n_full, remainder = np.divmod(token_ids.lengths - 1, max_tokens)
            row_indices = np.repeat(np.arange(len(token_ids)), n_full + 1)
            piece_indices = concat_ranges(0, n_full + 1)
            lengths = np.where(
                piece_indices == 0, remainder[row_indices] + 1, max_tokens
            )
            pieces = Ragged(token_ids.values.astype("<u4"), lengths_to_offsets(lengths))
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": pieces.starts - token_ids.starts[row_indices],
                "length": lengths,
                "ids": pieces.to_binary(),
            }

    return map_partitions(
        docs.select("doc_id", "text"), tokenize_partition, _PIECES_SCHEMA
    )


@dataclass(frozen=True)
class VectorBestFit:
    """Best-fit sequence packer with configurable capacities and scoring heuristic.

    ``max_documents`` and ``max_attention`` default to the maximum that ``max_tokens`` allows. With
    all capacities normalized to 1, ``"norm"`` minimizes the weighted squared residual capacity
    after placement, and ``"dot"`` minimizes the weighted dot product of the piece's demand and the
    available capacity. ``weights`` apply to tokens, documents and attention, in that order.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, each packed by one task.
    """

    max_tokens: int = 1024
    max_documents: int | None = None
    max_attention: int | None = None
    measure: Literal["norm", "dot"] = "dot"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    pool_pieces: int = 16_384

    def __post_init__(self) -> None:
        if self.measure not in ("norm", "dot") or min(self.capacities) < 1:
            raise ValueError(
                "the measure must be norm or dot, and all capacities positive"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        max_documents = (
            self.max_tokens if self.max_documents is None else self.max_documents
        )
        max_attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, max_documents, max_attention

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Pack rows by ``length``, adding ``sequence_id`` and ``offset`` to the input columns.

        Rows whose length is null or below 1 get nulls. Raises ``ValueError`` if a piece exceeds the
        sequence capacity. Ties go to the sequence opened first, and equal lengths are ordered by
        content hash, so the result does not depend on how the input is partitioned.
        """
        pieces = pieces.drop("sequence_id", "offset")
        aliases = [f"column_{i}" for i in range(len(pieces.columns))]
        length = F.coalesce(F.col("length").cast("long"), F.lit(0))
        df = pieces.select("*", length).toDF(*aliases, "length")
        atomic_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        df = stage_and_clean_shuffles(
            df.withColumn("content", F.xxhash64(*atomic_cols))
        )
        n_pieces, max_length = df.select(
            F.count("*"), F.greatest(F.max("length"), F.lit(0))
        ).first()
        if max_length > self.max_tokens or max_length**2 > self.capacities[2]:
            raise ValueError(
                f"a piece of {max_length} tokens exceeds {self.capacities}"
            )
        n_pools = max(ceil(n_pieces / self.pool_pieces), 1)

        def pack_pool(pool_id: int, table: pa.Table) -> Columns:
            table = table.sort_by([("length", "descending"), ("content", "ascending")])
            sequence_ids, offsets = self.place(table["length"].to_numpy())
            return {name: table[name] for name in aliases} | {
                "sequence_id": pa.array(
                    sequence_ids * n_pools + pool_id, mask=sequence_ids < 0
                ),
                "offset": pa.array(offsets, mask=sequence_ids < 0),
            }

        passthrough_schema = df.select(*aliases).schema.toNullable()
        output_schema = passthrough_schema.add("sequence_id", "long").add(
            "offset", "long"
        )
        pooled = df.withColumn("pool", group_of(n_pools, "content"))
        packed = map_groups(
            pack_pool, output_schema, pooled, key="pool", groups=n_pools
        )
        return packed.toDF(*pieces.columns, "sequence_id", "offset")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each piece a sequence id and offset in input order. Empty pieces get -1."""
        capacities = np.array(self.capacities)
        scaled_weights = np.array(self.weights) / capacities.astype(float) ** 2
        residual = np.repeat(capacities[:, None], len(lengths), axis=1)
        sequence_ids = np.full(len(lengths), -1)
        offsets = np.full(len(lengths), -1)
        n_open = 0
        for piece in np.flatnonzero(lengths > 0):
            demand = np.array([[lengths[piece]], [1], [lengths[piece] ** 2]])
            feasible = np.flatnonzero((residual[:, :n_open] >= demand).all(axis=0))
            if len(feasible):
                available = residual.take(feasible, axis=1)
                costs = (
                    (available - demand) ** 2
                    if self.measure == "norm"
                    else available * demand
                )
                best_fit = feasible[(scaled_weights @ costs).argmin()]
            else:
                best_fit, n_open = n_open, n_open + 1
            sequence_ids[piece], offsets[piece] = (
                best_fit,
                self.max_tokens - residual[0, best_fit],
            )
            residual[:, best_fit] -= demand[:, 0]
        return sequence_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and ordered ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces.alias("of"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("of.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("of.doc_id").alias("doc_ids"),
        F.col("of.length").alias("lengths"),
    )
