"""Predicates and lookups over the event columns provided by :mod:`rallylog.plans.events`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylog.schema import (
    ACE,
    PHYSIO_CALLED,
    PLAYERS_ARRIVE,
    POINT_FAULT,
    POINT_SCORED,
    STATUS_UPDATE,
    TEAM_A,
    TEAM_B,
    TEAMS,
)


def has_ids() -> Column:
    return F.col("match_id").isNotNull() & F.col("message_id").isNotNull()


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def is_arrival() -> Column:
    """Check for the player arrival status update, which identifies the players."""
    return is_type(STATUS_UPDATE) & (F.col("state") == PLAYERS_ARRIVE)


def is_ace() -> Column:
    return F.col("point_type") == ACE


def is_point_for(*teams: str) -> Column:
    return is_type(POINT_SCORED) & F.col("scored_by").isin(*teams)


def is_point() -> Column:
    """Check for a scored point with a known winner."""
    return is_point_for(*TEAMS)


def is_service_point() -> Column:
    """Check for a scored point with a known winner and a known server."""
    return is_point() & F.col("server_team").isin(*TEAMS)


def server_won() -> Column:
    return F.col("scored_by") == F.col("server_team")


def serve_deciding_event_type() -> Column:
    """Return the event type if it determines the next serve number, otherwise null.

    Lets are excluded because the serve is replayed.
    """
    return F.when(
        is_type(POINT_FAULT, POINT_SCORED, PHYSIO_CALLED), F.col("event_type")
    )


def next_serve_number(last_deciding_type: Column) -> Column:
    """Return the next serve number: 2 after any fault (even a second fault), otherwise 1."""
    return F.when(last_deciding_type == POINT_FAULT, 2).otherwise(1)


def struct_with_message_id(condition: Column, *columns: Column | str) -> Column:
    """Build a struct of ``message_id`` and ``columns`` where ``condition`` is true, otherwise null.

    ``message_id`` is the first field, so taking the max selects the latest message.
    """
    return F.when(condition, F.struct("message_id", *columns))


def server_name(players: Column) -> Column:
    """Return player B's name if TeamB is serving, otherwise default to player A's."""
    b_serves = F.col("server_team") == TEAM_B
    return F.when(b_serves, players["player_b"]).otherwise(players["player_a"])


def receiver_name(players: Column) -> Column:
    b_serves = F.col("server_team") == TEAM_B
    return F.when(b_serves, players["player_a"]).otherwise(players["player_b"])


def server_id(players: Column) -> Column:
    """Return the server's id, or null for an unknown team to avoid misattributing statistics."""
    team = F.col("server_team")
    return F.when(team == TEAM_A, players["player_a_id"]).when(
        team == TEAM_B, players["player_b_id"]
    )
