"""Partition documents into numbered blocks of a few megabytes each.

The deduplication operators run in rounds: each block sends keys derived from its texts to the
shards that own them and receives the results. A block's rows and their order are deterministic, so
a position within it is a compact address that stays valid after executor loss. Each block also
deduplicates its keys before sending them, which limits skew: even a line or passage found in a
third of all documents adds only one value per block to its shard.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylog.llm.arrays import Ragged, combine_chunks
from rallylog.llm.tasks import Columns, group_count, group_of, map_groups

BLOCK_BYTES = 4 << 20
MAX_DOC_ID = np.iinfo(np.int64).max
_ROW_BYTES = 128


class Block:
    """The rows of one block, ordered by ``doc_id`` and text, nulls last."""

    def __init__(self, block_id: int, rows: pa.Table):
        self.number = block_id
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    @cached_property
    def texts(self) -> pa.Array:
        return combine_chunks(self.rows["text"])

    @cached_property
    def data(self) -> Ragged:
        return Ragged.of_bytes(self.texts)

    @cached_property
    def doc_ids(self) -> np.ndarray:
        """Document ids, with nulls replaced by :data:`MAX_DOC_ID`."""
        return self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()

    @property
    def addresses(self) -> np.ndarray:
        """A surrogate key per row, unique across the corpus even with null or duplicate ids."""
        return (self.number << 32) + np.arange(self.rows.num_rows)


class BlockedCorpus:
    """Documents hash-partitioned by id and text to spread duplicates and hot sources evenly."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
        )
        (total_bytes,) = docs.select(F.sum(row_bytes)).first()
        self.count = group_count(docs.sparkSession, total_bytes, block_bytes)
        # Alias pass-through columns to avoid name collisions with internal columns.
        self._names = {
            name.lower() if name.lower() in ("doc_id", "text") else f"column_{i}": name
            for i, name in enumerate(docs.columns)
        }
        casts = {
            "doc_id": F.col("doc_id").cast("long"),
            "text": F.col("text").cast("string"),
        }
        typed_df = docs.toDF(*self._names).withColumns(casts)
        self._rows = typed_df.withColumn(
            "block", group_of(self.count, "doc_id", "text")
        )

    def map(
        self, func: Callable[..., Columns | None], schema: str, *messages: DataFrame
    ) -> DataFrame:
        """Apply ``func(block)`` to each block and return the combined results.

        If ``messages`` is given, ``func`` also receives its rows with a matching ``block`` value.
        """
        extra_columns = self._names.keys() - {"doc_id", "text"}
        return self._map(self._rows.drop(*extra_columns), func, schema, *messages)

    def annotate(
        self,
        func: Callable[[Block, pa.Table], Columns],
        added_ddl: str,
        messages: DataFrame,
    ) -> DataFrame:
        """Add or replace document columns with those returned by ``func(block, messages)``."""
        added_schema = StructType.fromDDL(added_ddl)
        replaced = {
            alias: name.lower()
            for alias, name in self._names.items()
            if name.lower() in added_schema.names
        }
        passthrough_fields = [
            self._rows.schema[alias] for alias in self._names if alias not in replaced
        ]
        schema = StructType(passthrough_fields + added_schema.fields).toNullable()

        def annotate_block(block: Block, block_messages: pa.Table) -> Columns:
            passthrough_columns = {
                field.name: block.rows[field.name] for field in passthrough_fields
            }
            return passthrough_columns | func(block, block_messages)

        return self._map(self._rows, annotate_block, schema, messages).select(
            *(
                F.col(replaced.get(alias, alias)).alias(name)
                for alias, name in self._names.items()
            ),
            *(name for name in added_schema.names if name not in replaced.values()),
        )

    def select(self, df: DataFrame, address_col: str) -> DataFrame:
        """Return the documents whose :attr:`Block.addresses` appear in ``df[address_col]``."""
        block_id = F.shiftright(address_col, 32).cast("int")
        addresses_df = df.select(block_id, address_col).toDF("block", "address")
        names = list(self._names)

        def filter_block(block: Block, block_messages: pa.Table) -> Columns:
            mask = np.isin(block.addresses, block_messages["address"].to_numpy())
            return {name: block.rows[name].filter(mask) for name in names}

        schema = self._rows.drop("block").schema.toNullable()
        return self._map(self._rows, filter_block, schema, addresses_df).toDF(
            *self._names.values()
        )

    def _map(
        self,
        df: DataFrame,
        func: Callable,
        schema: str | StructType,
        *messages: DataFrame,
    ) -> DataFrame:
        def process_block(
            block_id: int, block_rows: pa.Table, *block_messages: pa.Table
        ) -> Columns | None:
            return func(Block(block_id, block_rows), *block_messages)

        return map_groups(
            process_block, schema, df, *messages, key="block", groups=self.count
        )
