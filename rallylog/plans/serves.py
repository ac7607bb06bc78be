"""Tables with one row per serve.

A serve is a ``PointStarted`` event. The event carries no outcome, so the outcome is derived from
the next event, and the physio call flag from the previous event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import (
    is_ace,
    is_type,
    next_serve_number,
    server_name,
    struct_with_message_id,
)
from rallylog.functions.scores import recount_sets
from rallylog.operators.indicators import flag
from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import (
    Step,
    next_non_null,
    previous_non_null,
    next_row,
    row_number,
    previous_row,
    running_count,
)
from rallylog.plans.events import (
    PLAYER_NAMES,
    parse_player_arrivals,
    last_arrival,
    last_deciding_type,
    read_match_events,
    parse_match_rows,
)
from rallylog.schema import (
    MESSAGE_KEY,
    PHYSIO_CALLED,
    POINT_FAULT,
    POINT_LET,
    POINT_SCORED,
    POINT_STARTED,
    SERVE_RESULTS,
    TEAM_A,
    TEAM_B,
)
from rallylog.sources.inputs import Source, read_log

OUTCOME_FLAGS = ("PointFault", "PointLet", "TeamA_scored", "TeamB_scored")
SERVE_FLAGS = ("PhysioCalled", *OUTCOME_FLAGS)
SERVE_FIELDS = ("server_team", "scored_by")

SERVES_COLUMNS = ("server", "PhysioCalled", "serveid", *OUTCOME_FLAGS, *MESSAGE_KEY)
SECOND_SERVE_COLUMNS = (
    "server",
    "PhysioCalled",
    "SecondServe",
    "serveid",
    *OUTCOME_FLAGS,
    "match_id",
)


def serves_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per serve with its server, ordinal, preceding physio call and outcome.

    Uses the raw log in console order (``seqNum``). Duplicate rows are kept and share their flags.
    Matches without a player arrival event produce no rows, and each additional arrival duplicates
    the match's serves. See :func:`enriched_serves` for the deduplicated version.
    """
    log_df = read_log(spark, source)
    return with_server_names(extract_log_serves(log_df), log_df).select(*SERVES_COLUMNS)


def second_serve_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the serves table with a flag for serves that directly follow a faulted serve.

    A let resets the flag and a second fault does not. For a serve number that is preserved across
    lets, see :func:`rallylog.plans.outcomes.serve_number`.
    """
    log_df = read_log(spark, source)
    return with_server_names(
        flag_second_serves(extract_log_serves(log_df)), log_df
    ).select(*SECOND_SERVE_COLUMNS)


def enriched_serves(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated serves with their server, outcome, serve number and prior ace count."""
    events = read_match_events(
        spark, source, *SERVE_FIELDS, "point_type", "state", *PLAYER_NAMES
    )
    serves = select_serves(
        events,
        players=last_arrival(*PLAYER_NAMES),
        decided_by=last_deciding_type(),
        aces=running_count(is_ace()),
    )
    return serves.rows().select(
        *MESSAGE_KEY,
        "serveid",
        server_name(F.col("players")).alias("server"),
        *SERVE_FLAGS,
        next_serve_number(F.col("decided_by")).alias("serve_number"),
        (F.col("aces") - flag(is_ace())).alias("aces_before"),
    )


def score_before_serve(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill the last known score to each serve, recounting sets and starting from 0-0."""
    has_score = is_type(POINT_SCORED) & F.col("score").isNotNull()
    events = read_match_events(spark, source, "score").scan(
        known=previous_non_null(struct_with_message_id(has_score, "score"))
    )
    score = F.col("known.score")

    def get_score_field(struct_name: str, field_name: str, default: object) -> Column:
        return F.when(score.isNull(), F.lit(default)).otherwise(
            score[struct_name][field_name]
        )

    set_score = recount_sets(score["previousSetsScore"])
    serves_df = events.where(is_type(POINT_STARTED)).rows()
    return serves_df.select(
        *MESSAGE_KEY,
        F.col("known.message_id").alias("source_message_id"),
        get_score_field("currentGameScore", "pointsA", "0").alias("points_a"),
        get_score_field("currentGameScore", "pointsB", "0").alias("points_b"),
        get_score_field("currentSetScore", "gamesA", 0).alias("games_a"),
        get_score_field("currentSetScore", "gamesB", 0).alias("games_b"),
        set_score["setsA"].alias("sets_a"),
        set_score["setsB"].alias("sets_b"),
    )


def recovered_serve_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each serve with the first fault, let or scored point before the next serve.

    The serves tables only check the next event, so they miss the outcome when a challenge or an
    unrelated event comes in between. ``status`` is ``direct`` if the outcome is the next event,
    ``recovered`` if it comes later, and ``lost`` if the log has none.
    """
    boundary_event = struct_with_message_id(
        is_type(POINT_STARTED, *SERVE_RESULTS), "place", "event_type", "scored_by"
    )
    events = read_match_events(spark, source, "scored_by").scan(place=row_number())
    serves_df = (
        events.scan(closed_by=next_non_null(boundary_event))
        .where(is_type(POINT_STARTED))
        .rows()
    )
    outcome = F.when(F.col("closed_by.event_type") != POINT_STARTED, F.col("closed_by"))
    event_gap = outcome["place"] - F.col("place") - 1
    status = (
        F.when(event_gap == 0, "direct")
        .when(event_gap > 0, "recovered")
        .otherwise("lost")
    )
    return serves_df.select(
        *MESSAGE_KEY,
        status.alias("status"),
        outcome["message_id"].alias("outcome_message_id"),
        outcome["event_type"].alias("outcome"),
        F.when(outcome["event_type"] == POINT_SCORED, outcome["scored_by"]).alias(
            "scored_by"
        ),
        event_gap.alias("events_between"),
    )


def serve_rule_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Count second serves per match under both rules, and how often the rules disagree.

    ``by_flag`` follows :func:`second_serve_table`: the previous serve was directly followed by a
    fault. ``by_number`` follows :func:`enriched_serves`, where a let keeps the number and a physio
    call resets it.
    """
    events = read_match_events(spark, source, "scored_by")
    serves = flag_second_serves(select_serves(events, decided_by=last_deciding_type()))
    by_flag = F.col("SecondServe") == 1
    by_number = next_serve_number(F.col("decided_by")) == 2
    return serves.aggregate(
        serves=F.count("*"),
        by_flag=F.count_if(by_flag),
        by_number=F.count_if(by_number),
        disagreements=F.count_if(by_flag != by_number),
        first_message_id=F.min(F.when(by_flag != by_number, F.col("message_id"))),
    ).rows()


def select_serves(events: Sequences, **extra_steps: Step) -> Sequences:
    """Filter ``events`` to serves, adding ``serveid``, :data:`SERVE_FLAGS` and ``extra_steps``."""
    serves = events.scan(
        serveid=running_count(is_type(POINT_STARTED)),
        preceding=previous_row("event_type"),
        outcome=next_row("event_type", "scored_by"),
        **extra_steps,
    ).where(is_type(POINT_STARTED))
    outcome = F.col("outcome.event_type")
    scorer = F.when(outcome == POINT_SCORED, F.col("outcome.scored_by"))
    flagged_serves = serves.with_columns(
        PhysioCalled=flag(F.col("preceding.event_type") == PHYSIO_CALLED),
        PointFault=flag(outcome == POINT_FAULT),
        PointLet=flag(outcome == POINT_LET),
        TeamA_scored=flag(scorer == TEAM_A),
        TeamB_scored=flag(scorer == TEAM_B),
    )
    return flagged_serves.transform(lambda df: df.drop("preceding", "outcome"))


def extract_log_serves(log_df: DataFrame) -> Sequences:
    """Extract serve rows from the log in console order; duplicates of a message share their flags.

    Rows with a null message id consume a ``serveid`` and count as adjacent events, but are dropped
    from the result.
    """
    events = parse_match_rows(
        log_df.where(F.col("match_id").isNotNull()), "seq_num", *SERVE_FIELDS
    )
    serves = select_serves(events.ordered_by("seq_num", "message_id", "row_id"))
    valid_serves = serves.where(F.col("message_id").isNotNull())
    return valid_serves.share_greatest("message_id", *SERVE_FLAGS).ordered_by("serveid")


def flag_second_serves(serves: Sequences) -> Sequences:
    flagged_serves = serves.scan(SecondServe=previous_non_null("PointFault"))
    return flagged_serves.with_columns(SecondServe=F.coalesce("SecondServe", F.lit(0)))


def with_server_names(serves: Sequences, log_df: DataFrame) -> DataFrame:
    """Add server names by joining to the match's player arrivals, one row per serve and arrival."""
    players = F.struct(*PLAYER_NAMES).alias("players")
    joined_df = serves.join(
        parse_player_arrivals(log_df, *PLAYER_NAMES).select("match_id", players)
    ).rows()
    return joined_df.withColumns(
        {
            "server": server_name(F.col("players")),
            "serveid": F.col("serveid").cast("int"),
        }
    )
