"""Bradley-Terry player strengths, fitted jointly to all match results.

Each player has a skill ``x``. The loss is the sum of ``ln(1 + exp(x_loser - x_winner))`` over all
results plus an L2 penalty of half the sum of ``x ** 2``. The penalty keeps the skills of unbeaten
players finite and makes the solution unique, even across disconnected groups of players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.models.ratings import aggregate_head_to_head
from rallylog.plans.matches import match_results
from rallylog.scratch import IterationCheckpointer, stage
from rallylog.sources.inputs import Source

# The maximum absolute gradient bounds every skill's distance from the optimum.
TOLERANCE = 1e-7
_ROUNDING_PER_MATCH = 1e-14


def player_strengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's strength, ``exp(x)``. The ratio of two strengths gives the win odds."""
    matchups_df = stage(aggregate_head_to_head(match_results(spark, source)))
    players_df = matchups_df.groupBy("player_id").agg(
        F.sum("matches").alias("matches"), F.sum("wins").alias("wins")
    )
    fitted_df = _run_gradient_descent(
        matchups_df, players_df.withColumn("x", F.lit(0.0))
    )
    return fitted_df.select(
        "player_id", "matches", "wins", F.exp("x").alias("strength")
    )


def _run_gradient_descent(matchups_df: DataFrame, initial_df: DataFrame) -> DataFrame:
    """Optimize the skills in ``initial_df`` using joins, which scales to any number of players.

    Uses Nesterov's accelerated gradient descent, restarting whenever the momentum points uphill.
    Each player's step is the gradient divided by ``1 + matches / 2``, which bounds the curvature.
    The optimal skills sum to 0, and enforcing that removes the slowest-converging direction.
    """
    df = initial_df.withColumn("settled", F.col("x"))
    since_restart = 0
    checkpointer = IterationCheckpointer()
    x = F.col("x")
    gradient = F.col("slope")
    step_size = 1 / (1 + F.col("matches") / 2)
    while True:
        df = checkpointer.stage(_with_gradients(matchups_df, df))
        max_gradient, mean_gradient, directional_derivative = df.select(
            F.max(F.abs(gradient) - _ROUNDING_PER_MATCH * F.col("matches")),
            F.sum(step_size * gradient) / F.sum(step_size),
            F.sum(gradient * (x - step_size * gradient - F.col("settled"))),
        ).first()
        if max_gradient is None or max_gradient <= TOLERANCE:
            return df
        since_restart = 0 if directional_derivative > 0 else since_restart + 1
        next_x = x - step_size * (gradient - mean_gradient)
        momentum = (
            max(since_restart - 1, 0)
            / (since_restart + 2)
            * (next_x - F.col("settled"))
        )
        df = df.withColumns({"x": next_x + momentum, "settled": next_x})


def _with_gradients(matchups_df: DataFrame, players_df: DataFrame) -> DataFrame:
    skills_df = players_df.select("player_id", "x", "settled")
    expected_wins = F.col("matches") / (1 + F.exp(F.col("opponent_x") - F.col("x")))
    return (
        matchups_df.join(
            skills_df.drop("settled").toDF("opponent_id", "opponent_x"), "opponent_id"
        )
        .join(skills_df, "player_id")
        .groupBy(skills_df.columns)
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("wins").alias("wins"),
            (F.col("x") + F.sum(expected_wins - F.col("wins"))).alias("slope"),
        )
    )
