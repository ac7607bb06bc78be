"""Flatten nested structs into top-level columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from rallylog.operators.projections import expand_column

FieldPath = tuple[str, ...]


def schema_paths(schema: StructType) -> Iterator[tuple[FieldPath, DataType]]:
    """Recursively yield each field's path and type in schema order. Arrays are not traversed."""
    for field in schema:
        yield (field.name,), field.dataType
        if isinstance(field.dataType, StructType):
            for path, data_type in schema_paths(field.dataType):
                yield (field.name, *path), data_type


def leaf_paths(schema: StructType) -> list[FieldPath]:
    """Return the paths of all non-struct fields in ``schema``."""
    return [
        path
        for path, data_type in schema_paths(schema)
        if not isinstance(data_type, StructType)
    ]


def flatten_struct(
    df: DataFrame, column: str, separator: str = "_", keep_prefix: bool = True
) -> DataFrame:
    """Replace the struct ``column`` with its leaf fields, named by path. Arrays stay nested."""
    paths = leaf_paths(df.schema[column].dataType)
    names = [separator.join((column, *path) if keep_prefix else path) for path in paths]
    name_counts = Counter(name.lower() for name in (*df.drop(column).columns, *names))
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"flattening {column} with {separator!r} repeats the names {duplicates}"
        )

    def extract_leaves(struct_col: Column) -> list[Column]:
        return [
            reduce(getitem, path, struct_col).alias(name)
            for name, path in zip(names, paths)
        ]

    return expand_column(df, column, extract_leaves)


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Suffix duplicate column names with ``#2``, ``#3``, etc., ignoring case as Spark does."""
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}#{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
