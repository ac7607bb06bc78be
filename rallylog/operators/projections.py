"""Projection helpers for two cases where a plain ``select`` produces a slow query plan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive ``expr`` as a column evaluated once per row, regardless of downstream use."""
    # Catalyst inlines a projected expression into every filter and join key that references it,
    # but a generator acts as an optimization barrier.
    return df.withColumn(name, F.explode(F.array(expr)))


def expand_column(
    df: DataFrame,
    column: str,
    expand_fn: Callable[[Column], list[Column]],
    converted: Column | None = None,
) -> DataFrame:
    """Replace ``column`` with any number of named columns derived from it by ``expand_fn``.

    If ``converted`` is given, it is evaluated once per row and passed to ``expand_fn`` instead.
    """
    input_col = quoted(column) if converted is None else converted
    # Codegen turns a wide projection into a single method that is too large for the JVM to compile.
    # The code for a generator's output is split across several smaller methods.
    struct_array = F.transform(
        F.array(input_col), lambda value: F.struct(expand_fn(value))
    )
    return df.select(*map(quoted, df.drop(column).columns), F.inline(struct_array))


def quoted(*path: str) -> str:
    """Return the escaped, backtick-quoted identifier for the column or nested field at ``path``."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)
