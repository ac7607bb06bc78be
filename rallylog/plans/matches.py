"""Match-level aggregates: results, state intervals, umpire statistics and concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import (
    is_arrival,
    is_point_for,
    is_type,
    struct_with_message_id,
)
from rallylog.functions.scores import recount_sets, format_set_scores
from rallylog.functions.times import millis_between, utc_date
from rallylog.operators.sequences import scan_table
from rallylog.operators.steps import (
    previous_non_null,
    next_row,
    overall_count,
    running_count,
    running_sum,
)
from rallylog.plans.events import PLAYER_IDS, PLAYER_NAMES, read_match_events
from rallylog.plans.set_scores import final_sets
from rallylog.schema import (
    CHALLENGE_DECIDED,
    MATCH_FINISHED,
    POINT_SCORED,
    STATUS_UPDATE,
    TEAM_A,
    TEAM_B,
    TEAMS,
    UMPIRE_OVERRULE,
)
from rallylog.sources.inputs import Source

_RESULT_FIELDS = ("state", *PLAYER_IDS, "won", "scored_by", "event_time")


def match_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per match with players, winner, recomputed set score, scoreline and times."""
    fields = ("state", *PLAYER_NAMES, "won", "reason", "sets", "event_time")
    matches = read_match_events(spark, source, *fields).aggregate(
        players=F.max(struct_with_message_id(is_arrival(), *PLAYER_NAMES)),
        finish=F.max(struct_with_message_id(is_type(MATCH_FINISHED), "won", "reason")),
        sets=final_sets(),
        points=F.count_if(is_type(POINT_SCORED)),
        started_at=F.min("event_time"),
        ended_at=F.max("event_time"),
    )
    sets_won = recount_sets(F.col("sets"))
    return matches.rows().select(
        "match_id",
        "players.player_a",
        "players.player_b",
        F.col("finish.won").alias("winner"),
        F.col("finish.reason").alias("finish_reason"),
        sets_won["setsA"].alias("sets_a"),
        sets_won["setsB"].alias("sets_b"),
        format_set_scores(F.col("sets")).alias("scoreline"),
        "points",
        "started_at",
        "ended_at",
    )


def match_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return the winner, loser, points and finish time of matches with known players and winner.

    Includes retirements and walkovers. Ratings and head-to-head records are built on this table.
    """
    return (
        read_match_events(spark, source, *_RESULT_FIELDS)
        .transform(_compute_match_results)
        .rows()
    )


def match_state_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the warm-up, play, treatment, challenge and suspension intervals with point counts.

    An interval runs from one state change to the next; the last one in a match is open-ended.
    """
    state = F.when(is_type(STATUS_UPDATE), F.col("state"))
    spans = (
        read_match_events(spark, source, "state", "event_time")
        .scan(
            previous_state=previous_non_null(state),
            points_so_far=running_count(is_type(POINT_SCORED)),
            points_in_all=overall_count(is_type(POINT_SCORED)),
        )
        .where(state.isNotNull() & ~state.eqNullSafe(F.col("previous_state")))
        .scan(end=next_row("message_id", "event_time", "points_so_far"))
    )
    return spans.rows().select(
        "match_id",
        F.col("message_id").alias("start_message_id"),
        "state",
        F.col("end.message_id").alias("end_message_id"),
        F.col("event_time").alias("started_at"),
        F.col("end.event_time").alias("ended_at"),
        millis_between("event_time", "end.event_time").alias("duration_ms"),
        (
            F.coalesce("end.points_so_far", "points_in_all") - F.col("points_so_far")
        ).alias("points"),
    )


def concurrent_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily peak number of concurrent matches, measured at match start times.

    A match is live from its first event time to its last, inclusive. The count is a running sum
    of starts and ends over a single timeline (a sweep line), which avoids a self-join.
    """
    matches = read_match_events(spark, source, "event_time").aggregate(
        start=F.min("event_time"), end=F.max("event_time")
    )
    boundaries = matches.rows().dropna().unpivot([], ["start", "end"], "edge", "at")
    boundary_counts = boundaries.groupBy("at").agg(
        F.count_if(F.col("edge") == "start").alias("starts"),
        F.count_if(F.col("edge") == "end").alias("ends"),
    )
    running_totals = scan_table(
        boundary_counts, ["at"], still_live=running_sum(F.col("starts") - F.col("ends"))
    )
    live_count = F.col("still_live") + F.col("ends")
    return (
        running_totals.where(F.col("starts") > 0)
        .groupBy(utc_date("at").alias("start_date"))
        .agg(
            F.sum("starts").alias("matches_started"),
            F.max(live_count).alias("peak_live"),
            F.min_by("at", F.struct(-live_count, "at")).alias("peak_at"),
        )
    )


def umpire_challenges(spark: SparkSession, source: Source) -> DataFrame:
    """Count the challenged, overturned and overruled line calls per umpire."""
    has_umpire = is_type(STATUS_UPDATE) & F.col("umpire_code").isNotNull()
    is_challenge = is_type(STATUS_UPDATE) & (F.col("state") == CHALLENGE_DECIDED)
    count_exprs = {
        "challenges": F.count_if(is_challenge),
        "challenges_won": F.count_if(is_challenge & (F.col("challenge_won") == "Yes")),
        "overrules": F.count_if(is_type(UMPIRE_OVERRULE)),
    }
    events = read_match_events(spark, source, "state", "challenge_won", "umpire_code")
    matches = events.aggregate(
        umpire_code=F.max(struct_with_message_id(has_umpire, "umpire_code"))[
            "umpire_code"
        ],
        **count_exprs,
    )
    return (
        matches.rows()
        .dropna(subset="umpire_code")
        .groupBy("umpire_code")
        .agg(
            F.count("*").alias("matches"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
        .withColumn("success_rate", F.try_divide("challenges_won", "challenges"))
    )


def _compute_match_results(events: DataFrame) -> DataFrame:
    matches = events.groupBy("match_id").agg(
        F.max(struct_with_message_id(is_arrival(), *PLAYER_IDS)).alias("players"),
        F.max(
            struct_with_message_id(is_type(MATCH_FINISHED), "won", "event_time")
        ).alias("finish"),
        F.count_if(is_point_for(TEAM_A)).alias("points_a"),
        F.count_if(is_point_for(TEAM_B)).alias("points_b"),
    )
    player_a = F.col("players.player_a_id")
    player_b = F.col("players.player_b_id")
    winning_team = F.col("finish.won")

    def if_a_won(value: Column, otherwise: Column) -> Column:
        return F.when(winning_team == TEAM_A, value).otherwise(otherwise)

    decided_matches = matches.where((player_a != player_b) & winning_team.isin(*TEAMS))
    return decided_matches.select(
        "match_id",
        if_a_won(player_a, player_b).alias("winner_id"),
        if_a_won(player_b, player_a).alias("loser_id"),
        if_a_won(F.col("points_a"), F.col("points_b")).alias("winner_points"),
        if_a_won(F.col("points_b"), F.col("points_a")).alias("loser_points"),
        F.col("finish.event_time").alias("finished_at"),
    )
