"""Model a game as a Markov chain over its 25 possible scores, from the server's perspective."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import is_service_point, is_type, server_won
from rallylog.functions.scores import (
    has_standard_points,
    is_standard_game,
    point_rank,
    team_and_opponent_points,
)
from rallylog.operators.steps import previous_row
from rallylog.plans.events import read_match_events
from rallylog.schema import GAME_POINTS, POINT_SCORED
from rallylog.scratch import stage
from rallylog.sources.inputs import Source

_NUM_SCORE_STATES = len(GAME_POINTS) ** 2
_LOVE_ALL = 0


def hold_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the server's probability of winning the game from each score.

    Spark counts the observed score transitions. The resulting system of at most 25 linear equations
    is solved exactly, which accounts for any number of deuces.
    """
    previous_game = F.col("previous.game")
    current_game = F.col("game")
    server_points, receiver_points = team_and_opponent_points(
        F.col("server_team"), previous_game
    )
    counts_df = stage(
        read_match_events(spark, source, "server_team", "scored_by", "game")
        .where(is_type(POINT_SCORED))
        .scan(previous=previous_row("game"))
        .where(
            is_service_point()
            & is_standard_game(previous_game)
            & has_standard_points(current_game)
        )
        .rows()
        .groupBy(
            server_points.alias("server_points"),
            receiver_points.alias("receiver_points"),
            _score_index(previous_game).alias("origin"),
            _score_index(current_game).alias("target"),
        )
        .agg(F.count("*").alias("moves"), F.count_if(server_won()).alias("won"))
    )
    probabilities = _solve_hold_probabilities(
        counts_df.select("origin", "target", "moves", "won").collect()
    )
    return (
        counts_df.groupBy("server_points", "receiver_points", "origin")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("hold_probability", F.get(F.lit(probabilities.tolist()), "origin"))
        .drop("origin")
    )


def _score_index(game: Column) -> Column:
    server_rank, receiver_rank = map(
        point_rank, team_and_opponent_points(F.col("server_team"), game)
    )
    return (server_rank * len(GAME_POINTS) + receiver_rank).cast("int")


def _solve_hold_probabilities(counts: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Solve for the hold probability from each score. A transition to love-all ends the game."""
    totals = np.zeros(_NUM_SCORE_STATES)
    holds = np.zeros(_NUM_SCORE_STATES)
    transitions = np.zeros((_NUM_SCORE_STATES, _NUM_SCORE_STATES))
    for origin, target, count, server_wins in counts:
        totals[origin] += count
        if target == _LOVE_ALL:
            holds[origin] = server_wins
        else:
            transitions[origin, target] = count

    # States with no observed path to a hold have probability 0. Excluding them also removes any
    # closed cycle, which would make the system singular.
    can_hold = holds > 0
    for _ in range(_NUM_SCORE_STATES):
        can_hold |= transitions[:, can_hold].any(axis=1)
    coefficients = (np.diag(totals) - transitions)[np.ix_(can_hold, can_hold)]
    probabilities = np.zeros(_NUM_SCORE_STATES)
    probabilities[can_hold] = np.linalg.solve(coefficients, holds[can_hold])
    return probabilities.clip(0.0, 1.0)
