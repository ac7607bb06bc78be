"""Binary indicator columns for predefined categories or those found in the data."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.operators.flatten import deduplicate_column_names
from rallylog.operators.projections import quoted


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def collect_distinct_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each string column's distinct non-null values in one pass, sorted by code point."""
    distinct_df = df.unpivot([], list(columns), "column", "value").dropna().distinct()
    pairs = sorted(distinct_df.collect())
    return {
        name: [value for column, value in pairs if column == name] for name in columns
    }


def indicator_array(column: str, values: Sequence[str]) -> Column:
    """One-hot encode ``column`` as an array with one flag per value."""
    position = _value_position(column, values)
    zero = F.lit(0)
    hot_bit = F.array_repeat(F.lit(1), F.least(position, F.lit(1)))
    return F.concat(
        F.array_repeat(zero, position - 1),
        hot_bit,
        F.array_repeat(zero, len(values) - position),
    )


def one_hot(df: DataFrame, categories: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a ``<column>_<value>`` indicator for each column and value in ``categories``."""
    raw_names = [
        f"{column}_{value}" for column, values in categories.items() for value in values
    ]
    names = map(quoted, deduplicate_column_names(raw_names, taken=df.columns))
    position_cols = {
        f"_place_{i}": _value_position(*item)
        for i, item in enumerate(categories.items())
    }
    flags = [
        f"if({position_col} = {position}, 1, 0) AS {next(names)}"
        for position_col, values in zip(position_cols, categories.values())
        for position in range(1, len(values) + 1)
    ]
    return df.withColumns(position_cols).selectExpr(*map(quoted, df.columns), *flags)


def indicator_pivot(
    df: DataFrame, key: Sequence[str], column: str, values: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key and one column per value: 1 if the key has that value, else 0."""
    flags = [F.max(flag(F.col(column) == value)).alias(value) for value in values]
    return df.groupBy(*key).agg(*flags)


def _value_position(column: str, values: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``values``, or 0. The list is sent as a single literal."""
    values_array = F.from_json(F.lit(json.dumps(list(values))), "array<string>")
    return F.coalesce(F.array_position(values_array, F.col(column)), F.lit(0)).cast(
        "int"
    )
