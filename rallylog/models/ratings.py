"""Player Elo ratings computed from match results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.times import utc_week
from rallylog.plans.matches import match_results
from rallylog.scratch import scratch_folder, stage
from rallylog.sources.inputs import Source

# Initial rating, maximum rating change per match, and the rating difference for 10:1 odds.
START_RATING = 1500.0
K_FACTOR = 32.0
TENFOLD_LEAD = 400.0
# A week is identified by its Monday, in days since the Unix epoch.
_RATINGS_SCHEMA = (
    "player_id string, week int, matches bigint, wins bigint, rating double"
)


def elo_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's Elo rating after every week in which they played.

    All results in a week are evaluated against the start-of-week ratings, so each week is a single
    join-and-aggregate batch. Only the weeks are processed sequentially.
    """
    week = F.unix_date(utc_week("finished_at"))
    results_df = (
        match_results(spark, source).withColumn("week", week).dropna(subset="week")
    )
    # Sort the staged files by week so that each weekly filter benefits from data skipping.
    matchups_df = stage(
        aggregate_head_to_head(results_df, "week").sortWithinPartitions("week")
    )

    history_path = scratch_folder(spark)
    reader = spark.read.schema(_RATINGS_SCHEMA)
    for (week_id,) in sorted(matchups_df.select("week").distinct().collect()):
        ratings_df = _rate_week(
            matchups_df.where(F.col("week") == week_id), reader.parquet(history_path)
        )
        ratings_df.write.mode("append").parquet(history_path)
    week_start = F.date_from_unix_date("week").alias("week_start")
    return reader.parquet(history_path).select(
        "player_id", week_start, "matches", "wins", "rating"
    )


def aggregate_head_to_head(results_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``matches`` and ``wins`` for each ``player_id`` against each ``opponent_id``."""

    def player_result(player_col: str, opponent_col: str, won: int) -> Column:
        columns = (
            F.col(player_col).alias("player_id"),
            F.col(opponent_col).alias("opponent_id"),
        )
        return F.struct(*columns, F.lit(won).alias("won"))

    outcomes = F.array(
        player_result("winner_id", "loser_id", 1),
        player_result("loser_id", "winner_id", 0),
    )
    return (
        results_df.select(*group_cols, F.inline(outcomes))
        .groupBy(*group_cols, "player_id", "opponent_id")
        .agg(F.count("*").alias("matches"), F.sum("won").alias("wins"))
    )


def _rate_week(matchups_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return updated ratings for the players in one week's ``matchups_df``."""
    active_history_df = history_df.join(matchups_df, "player_id", "left_semi")
    ratings_df = active_history_df.groupBy("player_id").agg(
        F.max_by("rating", "week").alias("rating")
    )
    joined_df = matchups_df.join(ratings_df, "player_id", "left").join(
        ratings_df.toDF("opponent_id", "opponent_rating"), "opponent_id", "left"
    )
    rating, opponent_rating = (
        F.coalesce(name, F.lit(START_RATING)) for name in ("rating", "opponent_rating")
    )
    expected_wins = F.col("matches") / (
        1 + F.pow(F.lit(10.0), (opponent_rating - rating) / TENFOLD_LEAD)
    )
    return joined_df.groupBy("player_id", "week").agg(
        F.sum("matches").alias("matches"),
        F.sum("wins").alias("wins"),
        (F.max(rating) + K_FACTOR * F.sum(F.col("wins") - expected_wins)).alias(
            "rating"
        ),
    )
