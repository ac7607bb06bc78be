"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordered by ``version_columns``; nulls sort lowest.

    This is an aggregation, so each task deduplicates its own rows before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    if not value_columns:
        return df.distinct()
    latest = F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias(
        "latest"
    )
    return df.groupBy(*key).agg(latest).select(*key, "latest.*")
