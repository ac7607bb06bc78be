"""Parse the log into ordered events, the starting point for most jobs.

Each job specifies the fields it needs, so only those are parsed and shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rallylog.functions.play import (
    serve_deciding_event_type,
    has_ids,
    is_arrival,
    struct_with_message_id,
)
from rallylog.functions.times import parse_timestamp
from rallylog.operators.documents import (
    prefilter_by_keywords,
    parse_documents,
    prune_schema,
)
from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import Step, previous_non_null, overall_max
from rallylog.schema import DOCUMENT_SCHEMA, PLAYERS_ARRIVE
from rallylog.sources.inputs import Source, read_log

# Maps short column names to field paths in the event document.
FIELD_PATHS = {
    "event_type": "eventElementType",
    "event_time": "timestamp",
    "seq_num": "seqNum",
    "server_team": "server.team",
    "next_server": "nextServer.team",
    "scored_by": "details.scoredBy",
    "point_type": "details.pointType",
    "fault_type": "faultType",
    "score": "score",
    "game": "score.currentGameScore",
    "sets": "score.previousSetsScore",
    "reported_sets": "score.overallSetScore",
    "team": "team",
    "won": "won",
    "reason": "reason",
    "state": "matchStatus.matchState.state",
    "challenge_won": "matchStatus.matchState.won",
    "treatment_location": "matchStatus.matchState.treatmentLocation",
    "umpire_code": "matchStatus.umpireCode",
    "player_a": "matchStatus.teamAPlayer1",
    "player_b": "matchStatus.teamBPlayer1",
    "player_a_id": "matchStatus.teamAPlayersDetails.player1Id",
    "player_b_id": "matchStatus.teamBPlayersDetails.player1Id",
    "player_a_country": "matchStatus.teamAPlayersDetails.player1Country",
    "player_b_country": "matchStatus.teamBPlayersDetails.player1Country",
    "serve_speed": "serveSpeedKph",
}
PLAYER_NAMES = ("player_a", "player_b")
PLAYER_IDS = ("player_a_id", "player_b_id")

# Newer consoles send a serve speed that the declared schema does not have yet.
_KNOWN_FIELDS = StructType(
    [*DOCUMENT_SCHEMA, StructField("serveSpeedKph", DoubleType())]
)


def document_schema(*fields: str) -> StructType:
    """Return the schema pruned to the given :data:`FIELD_PATHS`, or the declared schema if none."""
    if not fields:
        return DOCUMENT_SCHEMA
    return prune_schema(_KNOWN_FIELDS, [FIELD_PATHS[name] for name in fields])


def with_documents(rows: DataFrame, *fields: str) -> DataFrame:
    """Parse the ``match_element`` column of ``rows`` using :func:`document_schema`."""
    return parse_documents(rows, "match_element", document_schema(*fields))


def extract_fields(
    rows: DataFrame, *fields: str, readable_only: bool = False
) -> DataFrame:
    """Replace ``match_element`` with ``event_type`` and the given :data:`FIELD_PATHS` columns."""
    fields = ("event_type", *fields)
    parsed_df = with_documents(rows, *fields)
    if readable_only:
        parsed_df = parsed_df.where(F.col("match_element").isNotNull())
    return parsed_df.withColumns({name: get_field(name) for name in fields}).drop(
        "match_element"
    )


def get_field(name: str, document_col: str = "match_element") -> Column:
    """Return a :data:`FIELD_PATHS` field of a parsed document, with ``event_time`` as a timestamp."""
    value = F.col(f"{document_col}.{FIELD_PATHS[name]}")
    return parse_timestamp(value) if name == "event_time" else value


def parse_valid_messages(rows: DataFrame, *fields: str) -> DataFrame:
    """Extract fields from the log or feed rows that have both ids and a parseable document."""
    return extract_fields(rows.where(has_ids()), *fields, readable_only=True)


def group_by_match(log: DataFrame) -> Sequences:
    """Group all raw log rows by match, ordered by ``message_id`` and ``row_id``."""
    return Sequences.of(log, "match_id", order=("message_id", "row_id"))


def parse_match_rows(log: DataFrame, *fields: str) -> Sequences:
    """Apply :func:`group_by_match` and extract ``fields``, keeping duplicate and malformed rows."""
    return group_by_match(log).transform(lambda rows: extract_fields(rows, *fields))


def read_match_events(spark: SparkSession, source: Source, *fields: str) -> Sequences:
    """Read each match's *events*: its valid messages in order, deduplicated to the latest version."""
    log = read_log(spark, source).where(has_ids())
    versions = group_by_match(log).transform(
        lambda rows: parse_valid_messages(rows, *fields)
    )
    return versions.ordered_by("message_id").latest("row_id")


def parse_player_arrivals(rows: DataFrame, *fields: str) -> DataFrame:
    """Parse the player arrival rows. They are rare, so a keyword prefilter avoids most parsing."""
    candidates = prefilter_by_keywords(rows, "match_element", PLAYERS_ARRIVE)
    return extract_fields(candidates, "state", *fields).where(is_arrival())


def last_arrival(*fields: str) -> Step:
    """Build a step returning a struct of ``fields`` from the match's last arrival event.

    Requires the ``state`` column.
    """
    return overall_max(struct_with_message_id(is_arrival(), *fields))


def last_deciding_type() -> Step:
    """Build a step returning the type of the previous event that determines the serve number.

    Pass the resulting column to :func:`rallylog.functions.play.next_serve_number`.
    """
    return previous_non_null(serve_deciding_event_type())
