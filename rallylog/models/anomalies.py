"""Rank matches by how anomalous their event logs are.

Three aspects of a log are each modelled as the frequency of an *observation* given a *context*:

* order: the event type, given the previous event type;
* timing: the log-scale time since the previous event, given both event types;
* scoring: the game score after a point, given the previous score and who scored.

An observation's surprisal is its negative log frequency, centred on the mean for its context. A
normal match therefore averages zero on each aspect, regardless of its length and mix of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallylog.functions.play import is_point, is_type, struct_with_message_id
from rallylog.functions.scores import (
    format_game_score,
    has_standard_points,
    is_standard_game,
)
from rallylog.functions.times import millis_between
from rallylog.operators.sequences import scan_table
from rallylog.operators.steps import previous_non_null, row_number, previous_row
from rallylog.plans.events import read_match_events
from rallylog.schema import EVENT_TYPES, POINT_SCORED
from rallylog.scratch import stage
from rallylog.sources.inputs import Source

ASPECTS = ("order", "timing", "scoring")
_OBSERVATION_KEY = ["aspect", "context", "observation"]
# Smoothing pseudo-count, so that a single outlier cannot rank a very short match first.
_PRIOR_OBSERVATIONS = 50


def suspicious_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each match with its anomaly score, rank (1 is the most anomalous) and main cause.

    Each aspect's score is a z-score across matches. The anomaly score is the Euclidean norm of
    the positive z-scores.
    """
    counts_df = stage(_count_observations(spark, source))

    def mean_surprisal(aspect: str) -> Column:
        weight = F.when(F.col("aspect") == aspect, F.col("seen")).otherwise(0)
        return F.sum(weight * F.col("surprise")) / (F.sum(weight) + _PRIOR_OBSERVATIONS)

    # Unknown types and scores map to "other", so the broadcast model has under 20,000 rows.
    matches_df = stage(
        counts_df.join(F.broadcast(_fit_surprisal(counts_df)), _OBSERVATION_KEY)
        .groupBy("match_id")
        .agg(
            F.sum(F.when(F.col("aspect") == "order", F.col("seen"))).alias("events"),
            *[mean_surprisal(aspect).alias(aspect) for aspect in ASPECTS],
        )
    )
    aspect_stats = matches_df.select(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in ASPECTS]
    ).first()
    z_scores = {
        aspect: (F.col(aspect) - mean) / stddev if stddev else F.lit(0.0)
        for aspect, (mean, stddev) in zip(ASPECTS, aspect_stats)
    }
    anomaly_score = F.sqrt(
        sum(F.greatest(score, F.lit(0.0)) ** 2 for score in z_scores.values())
    )
    causes = [
        F.struct(score, F.lit(aspect).alias("aspect"))
        for aspect, score in z_scores.items()
    ]
    scored_df = matches_df.select(
        "match_id",
        "events",
        *[
            F.round(score, 6).alias(f"{aspect}_score")
            for aspect, score in z_scores.items()
        ],
        F.round(anomaly_score, 6).alias("anomaly_score"),
        F.when(anomaly_score > 0, F.greatest(*causes)["aspect"]).alias("main_cause"),
    )
    sortable_df = scored_df.withColumn("_descending", -F.col("anomaly_score"))
    return scan_table(sortable_df, ["_descending", "match_id"], rank=row_number()).drop(
        "_descending"
    )


def _count_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences per match, aspect, context and observation, in the ``seen`` column."""

    def normalize_event_type(event_type: Column) -> Column:
        return F.when(event_type.isin(*EVENT_TYPES), event_type).otherwise("other")

    def build_observation(
        aspect: str, context: list[Column], observation: Column
    ) -> Column:
        fields = (F.lit(aspect), F.concat_ws(" ", *context), observation.cast("string"))
        return F.struct(
            *[field.alias(name) for field, name in zip(fields, _OBSERVATION_KEY)]
        )

    previous = F.col("previous")
    game = F.col("game")
    previous_game = F.col("last_point.game")
    current_type = normalize_event_type(F.col("event_type"))
    previous_type = F.when(previous.isNull(), "start").otherwise(
        normalize_event_type(previous["event_type"])
    )
    gap_seconds = millis_between(previous["event_time"], "event_time") / 1000
    gap_bucket = F.when(gap_seconds < 0, -1).otherwise(
        F.floor(F.log2(1 + F.abs(gap_seconds)))
    )
    new_score = F.when(has_standard_points(game), format_game_score(game)).otherwise(
        "other"
    )
    observations = F.array(
        build_observation("order", [previous_type], current_type),
        build_observation("timing", [previous_type, current_type], gap_bucket),
        build_observation(
            "scoring",
            [format_game_score(previous_game), F.col("scored_by")],
            F.when(is_point() & is_standard_game(previous_game), new_score),
        ),
    )
    return (
        read_match_events(spark, source, "event_time", "scored_by", "game")
        .scan(
            previous=previous_row("event_type", "event_time"),
            last_point=previous_non_null(
                struct_with_message_id(is_type(POINT_SCORED), "game")
            ),
        )
        .select(F.inline(observations))
        .where(F.col("observation").isNotNull())
        .aggregate(*_OBSERVATION_KEY, seen=F.count("*"))
        .rows()
    )


def _fit_surprisal(counts_df: DataFrame) -> DataFrame:
    context_window = Window.partitionBy("aspect", "context")
    surprisal = -F.log("share")
    entropy = F.sum(F.col("share") * surprisal).over(context_window)
    return (
        counts_df.groupBy(_OBSERVATION_KEY)
        .agg(F.sum("seen").alias("seen"))
        .withColumn("share", F.col("seen") / F.sum("seen").over(context_window))
        .select(*_OBSERVATION_KEY, (surprisal - entropy).alias("surprise"))
    )
