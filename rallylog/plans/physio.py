"""Physio call analysis: treatments, stoppage durations and points won before and after a call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import (
    is_point,
    is_point_for,
    is_type,
    struct_with_message_id,
)
from rallylog.functions.times import millis_between
from rallylog.operators.indicators import flag
from rallylog.operators.steps import (
    next_non_null,
    previous_non_null,
    overall_count,
    running_count,
)
from rallylog.plans.events import read_match_events
from rallylog.schema import (
    MEDICAL_TREATMENT,
    MESSAGE_KEY,
    PHYSIO_CALLED,
    POINT_STARTED,
    STATUS_UPDATE,
    TEAM_A,
    TEAMS,
)
from rallylog.sources.inputs import Source


def physio_stoppages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the treatment status, treatment location and stoppage duration of each physio call.

    A stoppage lasts until the next serve. A treatment is attributed to the most recent preceding
    call, unless a serve occurs between the two.
    """
    is_treatment = is_type(STATUS_UPDATE) & (F.col("state") == MEDICAL_TREATMENT)
    follow_up_event = struct_with_message_id(
        is_treatment | is_type(PHYSIO_CALLED, POINT_STARTED),
        "event_type",
        "treatment_location",
    )
    calls = (
        read_match_events(
            spark, source, "team", "state", "treatment_location", "event_time"
        )
        .where(follow_up_event.isNotNull())
        .scan(
            sequel=next_non_null(follow_up_event),
            serve=next_non_null(
                struct_with_message_id(is_type(POINT_STARTED), "event_time")
            ),
        )
        .where(is_type(PHYSIO_CALLED))
    )
    was_treated = F.col("sequel.event_type").eqNullSafe(STATUS_UPDATE)
    return calls.rows().select(
        *MESSAGE_KEY,
        "team",
        was_treated.alias("treated"),
        F.when(was_treated, F.col("sequel.treatment_location")).alias(
            "treatment_location"
        ),
        F.col("serve.message_id").alias("resumed_message_id"),
        millis_between("event_time", "serve.event_time").alias("stoppage_ms"),
    )


def physio_call_impact(
    spark: SparkSession, source: Source, span: int = 10
) -> DataFrame:
    """Count the points the calling team won in the ``span`` points before and after a physio call."""
    is_call = is_type(PHYSIO_CALLED) & F.col("team").isin(*TEAMS)
    won_a, played = F.col("won_a"), F.col("played")
    # Team A's points in a window are the difference between its running totals at the two bounds.
    total_before_point = F.when(is_point(), won_a - flag(is_point_for(TEAM_A)))
    total_after_point = F.when(is_point(), won_a)
    calls = (
        read_match_events(spark, source, "scored_by", "team")
        .where(is_point() | is_call)
        .scan(
            played=running_count(is_point()),
            won_a=running_count(is_point_for(TEAM_A)),
            played_in_all=overall_count(is_point()),
            won_a_in_all=overall_count(is_point_for(TEAM_A)),
        )
        .scan(
            at_start=previous_non_null(total_before_point, span),
            at_end=next_non_null(total_after_point, span),
        )
        .where(is_call)
    )

    def build_window_columns(
        suffix: str, available_points: Column, points_a: Column
    ) -> list[Column]:
        points = F.least(available_points, F.lit(span))
        points_won = F.when(F.col("team") == TEAM_A, points_a).otherwise(
            points - points_a
        )
        return [points.alias(f"points_{suffix}"), points_won.alias(f"won_{suffix}")]

    won_a_before = won_a - F.coalesce("at_start", F.lit(0))
    won_a_after = F.coalesce("at_end", "won_a_in_all") - won_a
    return calls.rows().select(
        *MESSAGE_KEY,
        "team",
        *build_window_columns("before", played, won_a_before),
        *build_window_columns("after", F.col("played_in_all") - played, won_a_after),
    )
