"""Sequence operators applied to a non-tennis dataset: a website's user activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import (
    previous_non_null,
    next_row,
    row_number,
    previous_row,
    running_count,
)
from rallylog.sources.inputs import Source, read_user_log


def user_log_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate user events and add adjacent event types, attempt number and running purchases.

    ``attempt`` works like the serve number: an error makes the next event a second attempt, a
    click carries the number forward, and any other event resets it.
    """
    order_cols = ("ts", "event_id", "event_type")
    event_type = F.col("event_type")
    log_df = (
        read_user_log(spark, source)
        .select("user_id", *order_cols)
        .dropna(subset="user_id")
    )
    events = Sequences.of(log_df, "user_id", order_cols).latest()
    enriched_events = events.scan(
        ordinal=row_number(),
        previous=previous_row("event_type"),
        next=next_row("event_type"),
        after_error=previous_non_null(
            F.when(~event_type.eqNullSafe("click"), event_type.eqNullSafe("error"))
        ),
        purchases=running_count(event_type == "purchase"),
    )
    return enriched_events.rows().select(
        "user_id",
        "ordinal",
        "event_id",
        "event_type",
        F.col("previous.event_type").alias("previous_type"),
        F.col("next.event_type").alias("next_type"),
        F.when(F.col("after_error"), 2).otherwise(1).alias("attempt"),
        "purchases",
    )
