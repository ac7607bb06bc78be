"""In-play prediction models. Both train on 80% of the matches and score the remaining 20%."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.files import SharedPath
from rallylog.functions.play import (
    is_point,
    is_service_point,
    is_type,
    next_serve_number,
    server_won,
    struct_with_message_id,
)
from rallylog.functions.scores import (
    is_break_point,
    point_rank,
    recount_sets,
    team_and_opponent_points,
)
from rallylog.operators.indicators import flag
from rallylog.operators.steps import (
    previous_non_null,
    overall_count,
    overall_max,
    previous_row,
    running_count,
    running_sum,
)
from rallylog.plans.events import last_deciding_type, read_match_events
from rallylog.schema import (
    MATCH_FINISHED,
    MESSAGE_KEY,
    POINT_FAULT,
    POINT_SCORED,
    TEAM_A,
    TEAM_B,
    TEAMS,
    TIE_BREAK,
)
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source

# Matches whose id is a multiple of this form the test set. Splitting by match prevents leakage.
HOLD_OUT_EVERY = 5
_REGULARIZATION = 0.001
# Smoothing prior for a team's form: this many pseudo-points at a 50% win rate.
_PRIOR_POINTS = 20
_COMPLETION_MARKER = "_COMPLETE"


def point_winner_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train a model of the server's point win probability and score the held-out matches.

    The features are the serve number, the score before the point and both teams' serve form, all
    derived from earlier events. The model is saved under ``<output>/models``.
    """
    form_steps = {}
    for team in TEAMS:
        is_team_serve = is_service_point() & (F.col("server_team") == team)
        form_steps[f"served_{team}"] = running_count(is_team_serve)
        form_steps[f"held_{team}"] = running_count(is_team_serve & server_won())
    points = (
        read_match_events(spark, source, "server_team", "scored_by", "game")
        .scan(
            decided_by=last_deciding_type(),
            previous=previous_row("event_type"),
            last_point=previous_non_null(
                struct_with_message_id(is_type(POINT_SCORED), "game")
            ),
            **form_steps,
        )
        .where(is_service_point())
        .with_columns(
            serve_number=next_serve_number(F.col("decided_by")),
            server_won=flag(server_won()),
        )
    )

    def serve_form(team: str) -> Column:
        """Return the team's smoothed win rate on its earlier service points, minus 0.5."""
        is_serving = flag(F.col("server_team") == team)
        points_served = F.col(f"served_{team}") - is_serving
        points_won = F.col(f"held_{team}") - is_serving * F.col("server_won")
        return (points_won - points_served / 2) / (points_served + _PRIOR_POINTS)

    game = F.col("last_point.game")
    server = F.col("server_team")
    features = [
        F.col("serve_number") == 2,
        F.col("previous.event_type") == POINT_FAULT,
        *map(point_rank, team_and_opponent_points(server, game)),
        game["gameType"] == TIE_BREAK,
        is_break_point(game, server),
        F.when(server == TEAM_A, serve_form(TEAM_A)).otherwise(serve_form(TEAM_B)),
        F.when(server == TEAM_A, serve_form(TEAM_B)).otherwise(serve_form(TEAM_A)),
    ]
    examples_df = points.rows().select(
        *MESSAGE_KEY,
        "serve_number",
        "server_won",
        _assemble_features(features),
        F.lit(1.0).alias("weight"),
    )
    return _fit_and_score(
        examples_df, "server_won", resolve_output_folder(spark, output)
    )


def match_winner_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train a model of team A's match win probability after each point and score held-out matches.

    The features are the lead in sets, games and points. Every match has the same total training
    weight, regardless of its length. The model is saved under ``<output>/models``.
    """
    lead_delta = F.when(
        is_point(), F.when(F.col("scored_by") == TEAM_A, 1).otherwise(-1)
    )
    points = (
        read_match_events(spark, source, "scored_by", "score", "won")
        .scan(
            finish=overall_max(struct_with_message_id(is_type(MATCH_FINISHED), "won")),
            lead_a=running_sum(lead_delta),
            played=running_count(is_point()),
            played_in_all=overall_count(is_point()),
        )
        .where(is_point() & F.col("finish.won").isin(*TEAMS))
    )

    def clipped_lead(a: Column, b: Column, limit: int) -> Column:
        """Return ``a - b`` clipped to ``[-limit, limit]`` to bound the effect of score entry errors."""
        difference = F.coalesce(a.cast("double") - b, F.lit(0))
        return F.greatest(F.least(difference, F.lit(limit)), F.lit(-limit))

    sets = recount_sets(F.col("score.previousSetsScore"))
    games = F.col("score.currentSetScore")
    features = [
        clipped_lead(sets["setsA"], sets["setsB"], limit=2),
        clipped_lead(games["gamesA"], games["gamesB"], limit=5),
        F.signum("lead_a"),
        F.tanh(F.col("lead_a") / _PRIOR_POINTS),
        F.tanh(F.col("lead_a") / F.sqrt(F.col("played") + _PRIOR_POINTS)),
    ]
    examples_df = points.rows().select(
        *MESSAGE_KEY,
        "lead_a",
        flag(F.col("finish.won") == TEAM_A).alias("a_won"),
        _assemble_features(features),
        (1 / F.col("played_in_all")).alias("weight"),
    )
    return _fit_and_score(examples_df, "a_won", resolve_output_folder(spark, output))


def load_model(spark: SparkSession, output: str) -> LogisticRegressionModel:
    """Load the latest fully saved model from ``output``."""
    models_dir = SharedPath(spark, output) / "models"
    versions = [
        name
        for name in models_dir.names()
        if (models_dir / name / _COMPLETION_MARKER).exists()
    ]
    return LogisticRegressionModel.load(str(models_dir / max(versions)))


def _save_model(
    spark: SparkSession, model: LogisticRegressionModel, output: str
) -> None:
    """Save the model to a timestamped directory, keeping earlier versions as a fallback."""
    model_dir = (
        SharedPath(spark, output) / "models" / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    model.save(str(model_dir))
    (model_dir / _COMPLETION_MARKER).publish_text("")


def _assemble_features(columns: Sequence[Column]) -> Column:
    values = [F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns]
    return F.array(*values).alias("features", metadata={"length": len(values)})


def _fit_and_score(df: DataFrame, label_col: str, output_dir: str) -> DataFrame:
    spark, df = df.sparkSession, stage(df)
    is_holdout = F.col("match_id") % HOLD_OUT_EVERY == 0
    vector_cols = {"features": array_to_vector(F.col("features"))}
    # One all-zero example per class acts as a prior, so training succeeds even on an empty log.
    zero_features = F.array_repeat(F.lit(0.0), df.schema["features"].metadata["length"])
    prior_df = spark.range(2, numPartitions=1).select(
        zero_features.alias("features"),
        F.col("id").alias(label_col),
        F.lit(1.0).alias("weight"),
    )
    train_df = df.where(~is_holdout).select(prior_df.columns).unionByName(prior_df)
    estimator = LogisticRegression(
        labelCol=label_col, weightCol="weight", regParam=_REGULARIZATION
    )
    _save_model(spark, estimator.fit(train_df.withColumns(vector_cols)), output_dir)

    scored_df = load_model(spark, output_dir).transform(
        df.where(is_holdout).withColumns(vector_cols)
    )
    output_cols = [name for name in df.columns if name not in ("features", "weight")]
    return scored_df.select(
        *output_cols, vector_to_array(F.col("probability"))[1].alias("probability")
    )
