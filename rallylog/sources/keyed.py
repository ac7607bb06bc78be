"""Merge-on-read tables with a primary key, where an upsert writes only the changed rows.

Each write adds a part (a Parquet folder sorted by key) and then commits a manifest of the active
parts. Reads return the latest version of each key. A part is compacted with all newer parts once
they total four times its size, so manifest length and write amplification grow only logarithmically
with table size. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import and_, or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from rallylog.files import SharedPath
from rallylog.operators.sequences import Sequences
from rallylog.operators.versions import keep_latest

_VERSION, _REMOVED = "_version", "_removed"
_MERGE_FACTOR = 4
_KEY_RANGES = 32
# Target rows per range partition, small enough for a task to sort in memory.
_ROWS_PER_RANGE = 200_000
# Caps the number of bucket ids that are broadcast, regardless of table or update size.
_BUCKETS = 1 << 20


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    batch_id: int | None = None
    # Size in bytes of each active part, oldest first.
    parts: dict[str, int] = field(default_factory=dict)


class KeyedTable:
    """A table with one row per ``key``. Key columns must not be null.

    DataFrames passed to its methods are evaluated more than once, so stage them first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.key = list(key)
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._made: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at ``path`` using its stored schema and key."""
        layout = json.loads(_commit_file(SharedPath(spark, path), 1).read_text())[
            "layout"
        ]
        return cls(spark, path, StructType.fromJson(layout["schema"]), layout["key"])

    def exists(self) -> bool:
        return _commit_file(self._root, 1).exists()

    def read(self) -> DataFrame:
        """Read all rows. In the oldest part, only hash buckets with later changes are shuffled."""
        parts = list(self._current().parts)
        if len(parts) < 2:
            return self._current_rows(lambda versions: versions)
        base = self._versions(parts[:1])
        deltas = self._versions(parts[1:])
        join_condition = [base[name].eqNullSafe(deltas[name]) for name in self.key]
        unaffected = self._join_buckets(base, deltas, "left_anti")
        unmatched = self._join_buckets(base, deltas, "left_semi").join(
            deltas, join_condition, "left_anti"
        )
        changed = (
            keep_latest(deltas, self.key, [_VERSION]) if len(parts) > 2 else deltas
        )
        latest = unaffected.unionByName(unmatched).unionByName(changed)
        return latest.where(~F.col(_REMOVED)).select(self._schema.names)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup_df``."""
        keys = lookup_df.select(self.key).distinct()

        def filter_by_keys(versions: DataFrame) -> DataFrame:
            candidates = self._join_buckets(
                versions.where(build_key_range_filter(keys)), lookup_df, "left_semi"
            )
            return candidates.join(keys, self.key, "left_semi")

        return self._current_rows(filter_by_keys)

    def since(self, starts: DataFrame) -> DataFrame:
        """Return the rows at or after a start position for the given sequences, such as matches.

        Requires a two-column key of sequence id and position. ``starts`` has one row per sequence;
        if its position column is missing or null, the whole sequence is returned.
        """
        sequence_col, position_col = self.key
        if position_col not in starts.columns:
            starts = starts.withColumn(position_col, F.lit(None))
        starts = starts.select(
            sequence_col, F.coalesce(position_col, F.lit(-(2**63))).alias(position_col)
        )

        def filter_from_start(versions: DataFrame) -> DataFrame:
            candidates = versions.where(
                build_key_range_filter(starts, open_ended=position_col)
            )
            joined = Sequences.of(candidates, sequence_col, [position_col]).join(
                starts.toDF(sequence_col, "_start")
            )
            return joined.rows().where(F.col(position_col) >= F.col("_start"))

        return self._current_rows(filter_from_start)

    def arrange(self, df: DataFrame, row_count: int) -> DataFrame:
        """Range-partition ``df``, of about ``row_count`` rows, by key to match the storage layout.

        Neither grouping the result by key nor an ``arranged`` upsert needs another shuffle.
        """
        return df.repartitionByRange(
            max(1, math.ceil(row_count / _ROWS_PER_RANGE)), *self.key
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        outdated: DataFrame | None = None,
        arranged: bool = False,
    ) -> None:
        """Upsert ``df`` by key, and delete the keys in ``outdated`` that are not in ``df``.

        An already committed micro-batch is skipped, so replaying it after a restart is idempotent.
        With ``arranged`` (see :meth:`arrange`), rows are written without repartitioning.
        """
        current = self._current()
        if batch_id is None:
            batch_id = current.batch_id
        elif current.batch_id is not None and batch_id <= current.batch_id:
            if batch_id < current.batch_id:
                raise ValueError(
                    f"{self._root} is ahead of the stream; was its progress lost?"
                )
            return
        changes = df.select(self._schema.names).withColumn(_REMOVED, F.lit(False))
        if outdated is not None and current.parts:
            deleted_keys = outdated.select(self.key).join(df, self.key, "left_anti")
            changes = changes.unionByName(
                deleted_keys.withColumn(_REMOVED, F.lit(True)), True
            )
        version = current.version + 1
        new_part = self._write(changes.withColumn(_VERSION, F.lit(version)), arranged)
        parts = self._merged(current.parts | new_part)
        layout = {"schema": self._schema.jsonValue(), "key": self.key}
        manifest = {
            "layout": layout,
            "commit": asdict(_Commit(version, batch_id, parts)),
        }
        _commit_file(self._root, version).publish_text(json.dumps(manifest))
        if len(parts) <= len(current.parts):
            # Delete this run's parts that an earlier compaction superseded. Their readers have had
            # time to finish.
            for name in self._made - parts.keys() - current.parts.keys():
                (self._root / name).remove()
                self._made.remove(name)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Merge ``changes`` with matching stored rows; ``combine`` reduces them to one per key."""
        self.upsert(combine(self.lookup(changes).unionByName(changes)), batch_id)

    def superseded(self) -> list[str]:
        """List the folders that a retention job may delete. Call only while no job is writing."""
        names = {name for name in self._root.names() if name.startswith("changes-")}
        return sorted(
            f"{self._root}/{name}" for name in names - self._current().parts.keys()
        )

    def _current_rows(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        parts = list(self._current().parts)
        versions = (
            filter_fn(self._versions(parts)) if parts else self._versions([]).limit(0)
        )
        latest = (
            keep_latest(versions, self.key, [_VERSION]) if len(parts) > 1 else versions
        )
        return latest.where(~F.col(_REMOVED)).select(self._schema.names)

    def _versions(self, parts: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add(_REMOVED, "boolean")
            .add(_VERSION, "integer")
        )
        return self._spark.read.schema(schema).parquet(
            *[f"{self._root}/{name}" for name in parts]
        )

    def _join_buckets(
        self, versions: DataFrame, other: DataFrame, how: str
    ) -> DataFrame:
        """Semi or anti join on a hash of the first key column, without shuffling ``versions``.

        The semi join keeps every row whose key is in ``other``, but may include false positives.
        """
        first_key = F.col(self.key[0]).try_cast(self._schema[self.key[0]].dataType)
        bucket = F.pmod(F.xxhash64(first_key), F.lit(_BUCKETS))
        other_buckets = other.select(bucket.alias("_bucket")).distinct()
        return versions.join(
            F.broadcast(other_buckets), bucket == F.col("_bucket"), how
        )

    def _write(self, versions: DataFrame, arranged: bool = False) -> dict[str, int]:
        folder = self._root / f"changes-{uuid4().hex}"
        partitioned = versions if arranged else versions.repartitionByRange(*self.key)
        partitioned.sortWithinPartitions(self.key).write.parquet(str(folder))
        self._made.add(folder.name)
        return {folder.name: folder.size()}

    def _merged(self, parts: dict[str, int]) -> dict[str, int]:
        names, sizes = list(parts), list(parts.values())
        for start, size in enumerate(sizes[:-1]):
            if _MERGE_FACTOR * size <= sum(sizes[start + 1 :]):
                latest = keep_latest(
                    self._versions(names[start:]), self.key, [_VERSION]
                )
                compacted = self._write(
                    latest if start else latest.where(~F.col(_REMOVED))
                )
                return {name: parts[name] for name in names[:start]} | compacted
        return parts

    def _current(self) -> _Commit:
        """Return the latest commit, using binary search to stay fast on long histories."""

        def is_missing(version: int) -> bool:
            return not _commit_file(self._root, version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if version == 0:
            return _Commit()
        return _Commit(
            **json.loads(_commit_file(self._root, version).read_text())["commit"]
        )


def build_key_range_filter(keys: DataFrame, open_ended: str | None = None) -> Column:
    """Build a predicate that matches all ``keys`` and enables data skipping on sorted Parquet.

    The predicate is a few dozen ranges over the integer columns. Keys are grouped by order of
    magnitude, which separates recent match ids from a long-lived id, and the end of a long match
    from its start.
    """
    int_cols = [
        column.name
        for column in keys.schema
        if isinstance(column.dataType, IntegralType)
    ]
    magnitude_hash = F.hash(*[F.length(F.bin(name)) for name in int_cols])
    min_max_exprs = [F.array(F.min(name), F.max(name)) for name in int_cols]
    key_ranges = (
        keys.groupBy(F.pmod(magnitude_hash, F.lit(_KEY_RANGES)))
        .agg(*min_max_exprs)
        .collect()
    )

    def in_range(name: str, bounds: list[int]) -> Column:
        return (
            F.col(name) >= bounds[0]
            if name == open_ended
            else F.col(name).between(*bounds)
        )

    return reduce(
        or_,
        [reduce(and_, map(in_range, int_cols, row[1:])) for row in key_ranges],
        F.lit(False),
    )


def _commit_file(root: SharedPath, version: int) -> SharedPath:
    return root / f"_commits/{version:010d}.json"
