"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import Context
from math import ceil
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import rallylog
from rallylog.files import SharedPath
from rallylog.llm.arrays import Ragged, lengths_to_offsets, run_offsets
from rallylog.scratch import scratch_folder, stage

Columns = Mapping[str, object]

_SLICE_BYTES = 4 << 20
_GROUPS_PER_TASK = 32
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_columns(
    function: Callable[..., pa.Array | Columns],
    returns: str,
    *columns: Column | str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF, a few megabytes at a time.

    To produce a struct, ``function`` returns a mapping of field names to arrays.
    """
    _ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in _iter_slices(arrays, slice_bytes):
            chunk = function(*(array[row_slice] for array in arrays))
            if isinstance(chunk, Mapping):
                chunk = pa.StructArray.from_arrays(list(chunk.values()), list(chunk))
            chunks.append(chunk.cast(arrow_type))
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, returns)(*columns)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    returns: str,
) -> DataFrame:
    """Apply ``function`` to each partition, passed as record batches of a few megabytes."""
    _ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_slices(batch.columns)
        )
        for columns in function(slices):
            yield from _as_table(columns, schema).to_batches()

    return df.mapInArrow(apply, returns)


def map_groups(
    function: Callable[..., Columns | None],
    returns: str | StructType,
    *tables: DataFrame,
    key: str,
    groups: int,
) -> DataFrame:
    """Call ``function(group_id, *arrow_tables)`` per group of one table or two cogrouped tables.

    The ``key`` column holds group ids from 0 to ``groups - 1``. Callers must use enough groups to
    keep each small. Groups are assigned to tasks round-robin, which balances better than hashing.
    """
    _ship_library(tables[0].sparkSession)
    returns = StructType.fromDDL(returns) if isinstance(returns, str) else returns
    schema = to_arrow_schema(returns)

    def apply(group_key, *arrow_tables):
        return _as_table(function(group_key[0].as_py(), *arrow_tables), schema)

    first, *others = (_repartition_and_group(table, key, groups) for table in tables)
    # Spark passes the grouping key only if the function's signature has a parameter for it.
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda k, left, right: apply(k, left, right), returns
        )
    return first.applyInArrow(lambda k, group: apply(k, group), returns)


def group_count(spark: SparkSession, total_size: int | None, group_size: int) -> int:
    """Return the number of groups needed to stay within ``group_size``, at least one per core."""
    return max(
        ceil((total_size or 0) / group_size), spark.sparkContext.defaultParallelism
    )


def group_of(groups: int, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(groups)).cast("int")


def pack_by_destination(
    key: str, destinations: np.ndarray, **values: np.ndarray
) -> dict[str, object]:
    """Pack values into one row of lists per destination, which makes the shuffle much cheaper."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    offsets = run_offsets(destinations[order])
    lists = {
        name: Ragged(column[order], offsets).to_lists()
        for name, column in values.items()
    }
    return {key: destinations[order[offsets[:-1]]], **lists}


def unpack_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each of the named list columns into a single array."""
    return [Ragged.of_lists(table[name]).values for name in names]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends, instead of at its next cleanup."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stage_and_clean_shuffles(df: DataFrame) -> DataFrame:
    with freeing_shuffles(df.sparkSession):
        return stage(df)


def stage_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` and stage the result for joining back to rows that may have hot keys.

    Spark splits skewed joins automatically, but not while either side is still an aggregation.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return stage_and_clean_shuffles(df.groupBy(key).agg(*agg_exprs))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _repartition_and_group(df: DataFrame, key: str, groups: int) -> GroupedData:
    num_partitions = max(
        shuffle_partitions(df.sparkSession), ceil(groups / _GROUPS_PER_TASK)
    )
    return df.repartitionById(num_partitions, key).groupBy(key)


def _as_table(columns: Columns | None, schema: pa.Schema) -> pa.Table:
    """Build a table with ``schema``. Integers become constant columns; None gives an empty table."""
    if columns is None:
        return schema.empty_table()
    num_rows = next(
        len(column) for column in columns.values() if not isinstance(column, int)
    )
    ordered = [columns[name] for name in schema.names]
    arrays = [
        np.full(num_rows, column) if isinstance(column, int) else column
        for column in ordered
    ]
    return pa.table(arrays, schema.names).cast(schema)


def _iter_slices(
    columns: Sequence[pa.Array], size: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices that each hold about ``size`` string bytes and list elements in total."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if not pa.types.is_primitive(column.type):
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(column.type)
                else pc.binary_length
            )
            row_sizes += length_fn(column).fill_null(0).to_numpy()
    boundaries = run_offsets(lengths_to_offsets(row_sizes)[:-1] // size).tolist()
    return map(slice, boundaries, boundaries[1:])


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, even if only the submitting host has it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(rallylog.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    # An executor that joins later needs the file too, so it must outlive any scratch scope.
    folder = Context().run(scratch_folder, spark)
    path = SharedPath(spark, folder) / f"{Path(folder).name}.zip"
    path.publish_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(path))
    _contexts_with_library.add(spark.sparkContext)
