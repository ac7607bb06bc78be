"""Column expressions for tennis scoring rules.

``sets`` is an array of completed sets and ``game`` is the current game score, both as defined in
the event schema.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylog.schema import GAME_POINTS, STANDARD_GAME, TEAM_A, TEAM_B

_BELOW_FORTY = GAME_POINTS[: GAME_POINTS.index("40")]


def recount_sets(sets: Column, level_goes_to_b: bool = False) -> Column:
    """Count the sets won by each team, as a non-null struct of ``setsA`` and ``setsB``.

    Only game counts determine the winner. Sets with missing game counts are ignored. Tied sets
    count for team B if ``level_goes_to_b`` is true and are ignored otherwise.
    """

    def count_sets(predicate: Callable[[Column, Column], Column]) -> Column:
        won_sets = F.filter(
            sets, lambda played: predicate(played["gamesA"], played["gamesB"])
        )
        return F.coalesce(F.array_size(won_sets), F.lit(0))

    return F.struct(
        count_sets(lambda a, b: a > b).alias("setsA"),
        count_sets(lambda a, b: a <= b if level_goes_to_b else a < b).alias("setsB"),
    )


def corrected_set_score(sets: Column, reported_score: Column) -> Column:
    """Recompute the set score, awarding ties to B. Use the reported score if no sets are listed."""
    recomputed_score = recount_sets(sets, level_goes_to_b=True).cast(
        "struct<setsA:bigint,setsB:bigint>"
    )
    return F.when(has_sets(sets), recomputed_score).otherwise(reported_score)


def has_sets(sets: Column) -> Column:
    return F.array_size(sets) > 0


def set_winner(played: Column) -> Column:
    """Return the set winner by games, or by tie-break points if games are tied; otherwise null."""

    def get_leader(a: Column, b: Column) -> Column:
        return F.when(a > b, TEAM_A).when(a < b, TEAM_B)

    games_a = played["gamesA"]
    games_b = played["gamesB"]
    tie_break = played["tieBreakScore"]
    tie_break_winner = get_leader(tie_break["pointsA"], tie_break["pointsB"])
    return F.when(games_a == games_b, tie_break_winner).otherwise(
        get_leader(games_a, games_b)
    )


def format_set_scores(sets: Column) -> Column:
    """Format set scores as a string such as ``6-4 ? 7-6``, using ``?`` for missing game counts."""

    def format_set(played: Column) -> Column:
        games_a = played["gamesA"].cast("string")
        games_b = played["gamesB"].cast("string")
        return F.coalesce(F.concat(games_a, F.lit("-"), games_b), F.lit("?"))

    return F.array_join(F.transform(sets, format_set), " ")


def format_game_score(game: Column) -> Column:
    """Format a game score as a string such as ``40-AD``."""
    return F.concat(game["pointsA"], F.lit("-"), game["pointsB"])


def is_game_over(game: Column) -> Column:
    """Check whether the score has reset to 0-0, which marks the end of a game. Never null."""
    return game["pointsA"].eqNullSafe("0") & game["pointsB"].eqNullSafe("0")


def has_standard_points(game: Column) -> Column:
    return game["pointsA"].isin(*GAME_POINTS) & game["pointsB"].isin(*GAME_POINTS)


def is_standard_game(game: Column) -> Column:
    """Check whether ``game`` is a well-formed score outside a tie-break."""
    return (game["gameType"] == STANDARD_GAME) & has_standard_points(game)


def team_and_opponent_points(team: Column, game: Column) -> tuple[Column, Column]:
    """Return the points of ``team`` and its opponent, in that order."""
    a, b = game["pointsA"], game["pointsB"]
    return F.when(team == TEAM_A, a).otherwise(b), F.when(team == TEAM_A, b).otherwise(
        a
    )


def point_rank(points: Column) -> Column:
    """Map points to an ordinal from 0 (love) to 4 (advantage), or null for any other value."""
    position = F.array_position(F.lit(list(GAME_POINTS)), points)
    return F.when(position > 0, position - 1)


def is_break_point(game: Column, server: Column) -> Column:
    """Check whether the receiver is one point from winning the game. Deuce is always excluded."""
    server_points, receiver_points = team_and_opponent_points(server, game)
    receiver_leads_at_forty = (receiver_points == "40") & server_points.isin(
        *_BELOW_FORTY
    )
    return (game["gameType"] == STANDARD_GAME) & (
        (receiver_points == "AD") | receiver_leads_at_forty
    )


def is_valid_transition(before: Column, after: Column, scorer: Column) -> Column:
    """Check whether one point for ``scorer`` can take a standard game from ``before`` to ``after``."""
    valid_transitions = [
        "-".join((*score, *next_score))
        for score in product(GAME_POINTS, repeat=2)
        for next_score in _next_scores(*score)
    ]
    transition = F.array(
        *team_and_opponent_points(scorer, before),
        *team_and_opponent_points(scorer, after),
    )
    return F.array_join(transition, "-", null_replacement="?").isin(valid_transitions)


def _next_scores(scorer_points: str, opponent_points: str) -> list[tuple[str, str]]:
    """Return the possible scores after the scorer wins a point.

    Deuce can lead to either advantage or game, because some matches use no-ad scoring.
    """
    if scorer_points in _BELOW_FORTY:
        return [(GAME_POINTS[GAME_POINTS.index(scorer_points) + 1], opponent_points)]
    if (scorer_points, opponent_points) == ("40", "AD"):
        return [("40", "40")]
    if (scorer_points, opponent_points) == ("40", "40"):
        return [("AD", "40"), ("0", "0")]
    return [("0", "0")]
