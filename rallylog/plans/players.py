"""Player statistics, keyed by player id because names can change and are not unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallylog.functions.play import (
    is_ace,
    is_arrival,
    is_type,
    next_serve_number,
    server_id,
)
from rallylog.functions.scores import is_game_over
from rallylog.functions.times import millis_between, utc_week
from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import (
    Step,
    previous_non_null,
    next_row,
    row_number,
    overall_count,
    overall_sum,
    previous_row,
    running_sum,
)
from rallylog.plans.events import (
    PLAYER_IDS,
    last_arrival,
    last_deciding_type,
    read_match_events,
)
from rallylog.plans.matches import match_results
from rallylog.schema import (
    DOUBLE_FAULT,
    FOOT_FAULT,
    NET,
    OUT,
    POINT_FAULT,
    POINT_SCORED,
    POINT_STARTED,
    SERVE_RESULTS,
)
from rallylog.scratch import stage
from rallylog.sources.inputs import Source

SERVER_FIELDS = ("server_team", "state", *PLAYER_IDS)
_APPEARANCE_SCHEMA = (
    "struct<side:string,player_id:string,player_name:string,country:string>"
)


def with_server_ids(events: Sequences, **extra_steps: Step) -> Sequences:
    """Add the server's ``player_id``, dropping events without one. Requires :data:`SERVER_FIELDS`."""
    with_players = events.scan(players=last_arrival(*PLAYER_IDS), **extra_steps)
    with_server = with_players.with_columns(player_id=server_id(F.col("players")))
    return with_server.where(F.col("player_id").isNotNull())


def player_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 player dimension with a new version for each name or country change."""
    fields_by_side = {
        side: (f"player_{side}_id", f"player_{side}", f"player_{side}_country")
        for side in ("a", "b")
    }
    fields = ("event_time", *fields_by_side["a"], *fields_by_side["b"])
    arrivals = read_match_events(spark, source, "state", *fields).where(is_arrival())
    matches = arrivals.aggregate(arrival=F.max(F.struct("message_id", *fields)))
    appearance_structs = F.array(
        *[
            F.struct(F.lit(side), *columns).cast(_APPEARANCE_SCHEMA)
            for side, columns in fields_by_side.items()
        ]
    )
    appearances = (
        matches.rows()
        .select("match_id", "arrival.*")
        .select("match_id", "event_time", F.inline(appearance_structs))
        .dropna(subset=["event_time", "player_id"])
    )

    tracked_cols = ("player_name", "country")
    versions = (
        Sequences.of(
            stage(appearances), "player_id", order=("event_time", "match_id", "side")
        )
        .scan(
            was=previous_row(*tracked_cols),
            nth=row_number(),
            in_all=overall_count(F.lit(True)),
        )
        .where(~F.col("was").eqNullSafe(F.struct(*tracked_cols)))
        .scan(version_no=row_number(), successor=next_row("event_time", "nth"))
    )
    return versions.rows().select(
        "player_id",
        "version_no",
        *tracked_cols,
        F.col("event_time").alias("valid_from"),
        F.col("successor.event_time").alias("valid_to"),
        (F.coalesce("successor.nth", F.col("in_all") + 1) - F.col("nth")).alias(
            "appearances"
        ),
    )


def ace_leaderboard(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return the top players by ace count per week. Tied players share a rank and are all kept."""
    events = read_match_events(
        spark, source, *SERVER_FIELDS, "event_time", "point_type"
    )
    aces = with_server_ids(events).where(
        is_type(POINT_SCORED) & is_ace() & F.col("event_time").isNotNull()
    )
    week = utc_week("event_time").alias("week_start")
    match_totals = aces.aggregate(week, "player_id", aces=F.count("*")).rows()
    weekly_totals = match_totals.groupBy("week_start", "player_id").agg(
        F.sum("aces").alias("aces"), F.count("*").alias("matches")
    )
    # Spark pushes the rank limit down into each task, so only top-N candidates are shuffled.
    rank = F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("aces")))
    return weekly_totals.withColumn("place", rank).where(F.col("place") <= places)


def head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate matches, wins and points for each pair of players who have played each other."""
    player_1_won = F.col("winner_id") < F.col("loser_id")

    def sum_points(is_winner: Column) -> Column:
        return F.sum(
            F.when(is_winner, F.col("winner_points")).otherwise(F.col("loser_points"))
        )

    return (
        match_results(spark, source)
        .groupBy(
            F.least("winner_id", "loser_id").alias("player_1"),
            F.greatest("winner_id", "loser_id").alias("player_2"),
        )
        .agg(
            F.count("*").alias("matches"),
            F.count_if(player_1_won).alias("wins_1"),
            F.count_if(~player_1_won).alias("wins_2"),
            sum_points(player_1_won).alias("points_1"),
            sum_points(~player_1_won).alias("points_2"),
        )
    )


def serve_speed_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate radar-measured speeds per player for first and second serves.

    Only newer consoles send a speed, and they send 0 when the radar missed the ball. The field is
    not in the declared schema, so this job needs the raw log rather than a typed table.
    """
    events = read_match_events(spark, source, *SERVER_FIELDS, "serve_speed")
    speed = F.when(F.col("serve_speed") > 0, F.col("serve_speed"))
    return (
        with_server_ids(events, decided_by=last_deciding_type())
        .where(is_type(POINT_STARTED))
        .rows()
        .groupBy(
            "player_id", next_serve_number(F.col("decided_by")).alias("serve_number")
        )
        .agg(
            F.count("*").alias("serves"),
            F.count(speed).alias("measured"),
            F.avg(speed).alias("mean_kph"),
            F.max(speed).alias("max_kph"),
        )
    )


def fault_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fault rate and counts by fault type for each player's first and second serves.

    Only some consoles send a fault event before scoring a double fault. If it is missing, the
    scored point counts as the fault. These faults and those of unknown type are ``unspecified``.
    """
    events = read_match_events(
        spark, source, *SERVER_FIELDS, "fault_type", "point_type"
    )
    last_play = previous_non_null(
        F.when(is_type(POINT_STARTED, *SERVE_RESULTS), F.col("event_type"))
    )
    is_double_fault = is_type(POINT_SCORED) & (F.col("point_type") == DOUBLE_FAULT)
    is_fault = is_type(POINT_FAULT) | (
        is_double_fault & ~F.col("last_play").eqNullSafe(POINT_FAULT)
    )
    fault_type = F.when(is_type(POINT_FAULT), F.col("fault_type"))
    fault_types = {"in_net": NET, "out": OUT, "foot_faults": FOOT_FAULT}
    return (
        with_server_ids(events, decided_by=last_deciding_type(), last_play=last_play)
        .where(is_type(POINT_STARTED) | is_fault)
        .rows()
        .groupBy(
            "player_id", next_serve_number(F.col("decided_by")).alias("serve_number")
        )
        .agg(
            F.count_if(is_type(POINT_STARTED)).alias("serves"),
            F.count_if(is_fault).alias("faults"),
            *[
                F.count_if(fault_type == value).alias(name)
                for name, value in fault_types.items()
            ],
        )
        .withColumn("unspecified", F.col("faults") - sum(map(F.col, fault_types)))
        .withColumn("fault_rate", F.try_divide("faults", "serves"))
    )


def time_between_points(
    spark: SparkSession, source: Source, limit_ms: int = 25_000
) -> DataFrame:
    """Summarize each server's time between points within a game and count serve clock overruns.

    The median and 90th percentile are exact. They are computed from each player's cumulative
    histogram of durations, which avoids collecting all of a player's values in a single task.
    """
    events = read_match_events(spark, source, *SERVER_FIELDS, "game", "event_time")
    in_game = (is_type(POINT_SCORED) & ~is_game_over(F.col("game"))).alias("in_game")
    duration_ms = F.col("length")
    pause_count = F.col("pauses")
    histogram = (
        with_server_ids(events, previous=previous_row("event_time", in_game))
        .where(is_type(POINT_STARTED) & F.col("previous.in_game"))
        .with_columns(length=millis_between("previous.event_time", "event_time"))
        .where(duration_ms >= 0)
        .rows()
        .groupBy("player_id", "length")
        .agg(F.count("*").alias("pauses"))
    )
    cumulative_counts = Sequences.of(
        stage(histogram), "player_id", order=["length"]
    ).scan(up_to_here=running_sum(pause_count), in_all=overall_sum(pause_count))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to_here") >= percent * F.col("in_all"), duration_ms)
        )

    return cumulative_counts.aggregate(
        pauses=F.sum(pause_count),
        over_limit=F.sum(F.when(duration_ms > limit_ms, pause_count).otherwise(0)),
        mean_ms=F.sum(duration_ms.cast("double") * pause_count) / F.sum(pause_count),
        median_ms=percentile(50),
        p90_ms=percentile(90),
    ).rows()
