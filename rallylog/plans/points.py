"""Match statistics: points, games, sets, break points, streaks and momentum."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import (
    is_ace,
    is_point,
    is_point_for,
    is_service_point,
    is_type,
    next_serve_number,
    server_won,
    struct_with_message_id,
)
from rallylog.functions.scores import is_break_point, is_game_over, set_winner
from rallylog.functions.times import millis_between
from rallylog.operators.indicators import flag
from rallylog.operators.steps import (
    next_non_null,
    previous_non_null,
    max_before,
    row_number,
    previous_row,
    running_count,
)
from rallylog.plans.events import last_deciding_type, read_match_events
from rallylog.schema import (
    DOUBLE_FAULT,
    POINT_FAULT,
    POINT_LET,
    POINT_SCORED,
    POINT_STARTED,
    TEAM_A,
    TEAM_B,
    TEAMS,
    TIE_BREAK,
)
from rallylog.sources.inputs import Source


def points_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per point with its duration and its serve, fault and let counts."""
    result_fields = ("server_team", "scored_by", "point_type")
    is_scored = is_type(POINT_SCORED)
    points = (
        read_match_events(spark, source, *result_fields, "event_time")
        .scan(points_so_far=running_count(is_scored))
        .aggregate(
            (F.col("points_so_far") - flag(is_scored) + 1).alias("point_no"),
            result=F.max(
                struct_with_message_id(is_scored, *result_fields, "event_time")
            ),
            first_serve=F.min(
                struct_with_message_id(is_type(POINT_STARTED), "event_time")
            ),
            serves=F.count_if(is_type(POINT_STARTED)),
            faults=F.count_if(is_type(POINT_FAULT)),
            lets=F.count_if(is_type(POINT_LET)),
        )
    )
    finished_df = points.rows().where(F.col("result").isNotNull())
    return finished_df.select(
        "match_id",
        "point_no",
        *[f"result.{name}" for name in ("message_id", *result_fields)],
        "serves",
        "faults",
        "lets",
        millis_between("first_serve.event_time", "result.event_time").alias(
            "duration_ms"
        ),
    )


def games_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per finished game, flagging whether serve was held (null for tie-breaks)."""
    ends_game = is_game_over(F.col("game"))
    games = (
        read_match_events(spark, source, "server_team", "scored_by", "game")
        .where(is_type(POINT_SCORED))
        .scan(games_so_far=running_count(ends_game))
        .aggregate(
            (F.col("games_so_far") - flag(ends_game) + 1).alias("game_no"),
            last_message_id=F.max("message_id"),
            points=F.count("*"),
            server_team=F.min_by("server_team", "message_id"),
            winner=F.max_by("scored_by", "message_id"),
            tie_break=F.bool_or(
                F.col("game.gameType").eqNullSafe(TIE_BREAK) & ~ends_game
            ),
            finished=F.bool_or(ends_game),
        )
    )
    server = F.col("server_team")
    winner = F.col("winner")
    held = F.when(
        ~F.col("tie_break") & server.isin(*TEAMS) & winner.isin(*TEAMS),
        winner == server,
    )
    return games.rows().where("finished").drop("finished").withColumn("held", held)


def sets_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per finished set with its result, point counts, aces and duration.

    A set ends when the list of finished sets reaches a new maximum length, which becomes
    ``set_no``. Sets already listed at the first logged point are excluded. A shorter list is
    treated as a transient error unless the next two are also short, which indicates a score reset
    (as in practice sessions) and increments ``restarts``. Points without a score do not affect set
    boundaries. Duration is measured from the set's first scored point to its last.
    """
    has_score = F.col("game").isNotNull() | F.col("reported_sets").isNotNull()
    set_count = F.coalesce(F.array_size("sets"), F.when(has_score, 0))
    reset_checks = [
        size < F.col("last")
        for size in (set_count, F.col("next"), F.col("next_but_one"))
    ]
    progress = F.when(
        set_count.isNotNull(), F.struct("restarts", set_count.alias("listed"))
    )
    is_new_max = (F.col("best.restarts") == F.col("restarts")) & (
        set_count > F.col("best.listed")
    )
    ends_set = is_new_max.eqNullSafe(True)
    result = F.try_element_at("sets", F.lit(-1)).alias("result")
    fields = ("scored_by", "point_type", "sets", "game", "reported_sets", "event_time")
    set_stats = (
        read_match_events(spark, source, *fields)
        .where(is_type(POINT_SCORED))
        .scan(
            last=previous_non_null(set_count),
            next=next_non_null(set_count),
            next_but_one=next_non_null(set_count, 2),
        )
        .scan(restarts=running_count(reduce(and_, reset_checks)))
        .scan(best=max_before(progress))
        .scan(sets_so_far=running_count(ends_set))
        .aggregate(
            "restarts",
            (F.col("sets_so_far") - flag(ends_set)).alias("sets_before"),
            start=F.min(F.struct("message_id", "event_time")),
            end=F.max(
                struct_with_message_id(
                    ends_set, "event_time", result, set_count.alias("set_no")
                )
            ),
            points_a=F.count_if(is_point_for(TEAM_A)),
            points_b=F.count_if(is_point_for(TEAM_B)),
            aces=F.count_if(is_ace()),
        )
    )
    finished_df = set_stats.rows().dropna(subset="end")
    return finished_df.select(
        "match_id",
        "restarts",
        "end.set_no",
        F.col("start.message_id").alias("first_message_id"),
        F.col("end.message_id").alias("last_message_id"),
        F.col("end.result.gamesA").alias("games_a"),
        F.col("end.result.gamesB").alias("games_b"),
        set_winner(F.col("end.result")).alias("winner"),
        "points_a",
        "points_b",
        "aces",
        millis_between("start.event_time", "end.event_time").alias("duration_ms"),
    )


def match_serve_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate first and second serve points, aces and double faults per match and team."""
    is_first_serve = next_serve_number(F.col("decided_by")) == 1
    return (
        read_match_events(spark, source, "server_team", "scored_by", "point_type")
        .scan(decided_by=last_deciding_type())
        .where(is_service_point())
        .aggregate(
            F.col("server_team").alias("team"),
            first_points=F.count_if(is_first_serve),
            first_won=F.count_if(is_first_serve & server_won()),
            second_points=F.count_if(~is_first_serve),
            second_won=F.count_if(~is_first_serve & server_won()),
            aces=F.count_if(is_ace()),
            double_faults=F.count_if(F.col("point_type") == DOUBLE_FAULT),
            first_serve_rate=F.count_if(is_first_serve) / F.count("*"),
        )
        .rows()
    )


def break_points(spark: SparkSession, source: Source) -> DataFrame:
    """Count break points faced and saved per match and serving team."""
    return (
        read_match_events(spark, source, "server_team", "scored_by", "game")
        .where(is_type(POINT_SCORED))
        .scan(previous=previous_row("game"))
        .where(
            is_service_point()
            & is_break_point(F.col("previous.game"), F.col("server_team"))
        )
        .aggregate(
            F.col("server_team").alias("team"),
            faced=F.count("*"),
            saved=F.count_if(server_won()),
            save_rate=F.count_if(server_won()) / F.count("*"),
        )
        .rows()
    )


def point_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the longest point streak per match and team, breaking ties by earliest start."""
    # The opponent's total is constant within a streak and grows between streaks, so group by it.
    opponent_points = F.when(F.col("scored_by") == TEAM_A, F.col("won_b")).otherwise(
        F.col("won_a")
    )
    streaks = (
        read_match_events(spark, source, "scored_by")
        .where(is_point())
        .scan(
            won_a=running_count(is_point_for(TEAM_A)),
            won_b=running_count(is_point_for(TEAM_B)),
        )
        .aggregate(
            F.col("scored_by").alias("team"),
            opponent_points.alias("conceded"),
            length=F.count("*"),
            first=F.min("message_id"),
            last=F.max("message_id"),
        )
    )
    longest_then_earliest = F.struct(-F.col("length"), "first")
    return streaks.aggregate(
        "team",
        runs=F.count("*"),
        longest=F.max("length"),
        first_message_id=F.min_by("first", longest_then_earliest),
        last_message_id=F.min_by("last", longest_then_earliest),
    ).rows()


def rolling_momentum(spark: SparkSession, source: Source, span: int = 10) -> DataFrame:
    """Return team A's point lead and its share of the last ``span`` points after each point."""
    point_no = F.col("point_no")
    won_a = F.col("won_a")
    points = (
        read_match_events(spark, source, "scored_by")
        .where(is_point())
        .scan(point_no=row_number(), won_a=running_count(is_point_for(TEAM_A)))
        .scan(won_a_earlier=previous_non_null(won_a, span))
    )
    recent_won_a = won_a - F.coalesce("won_a_earlier", F.lit(0))
    return points.rows().select(
        "match_id",
        "point_no",
        "message_id",
        (2 * won_a - point_no).alias("lead_a"),
        (recent_won_a / F.least(point_no, F.lit(span))).alias("recent_share_a"),
    )
