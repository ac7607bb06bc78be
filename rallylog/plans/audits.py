"""Data quality reports for the log: duplicate keys, ordering, gaps and event transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import has_ids, is_point, is_type
from rallylog.functions.scores import (
    is_valid_transition,
    format_game_score,
    is_standard_game,
)
from rallylog.operators.indicators import indicator_pivot
from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import (
    next_non_null,
    previous_non_null,
    row_number,
    previous_row,
)
from rallylog.plans.events import read_match_events, extract_fields
from rallylog.schema import MESSAGE_KEY, PLAY_TYPES, POINT_SCORED
from rallylog.scratch import stage
from rallylog.sources.inputs import Source, read_feed, read_log


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates from conflicting versions."""
    # Group by a digest of the text to avoid shuffling the documents.
    digest = F.unhex(F.sha2("match_element", 256))
    log = read_log(spark, source).where(has_ids())
    versions = log.groupBy(*MESSAGE_KEY, digest).agg(
        F.count("*").alias("copies"),
        F.min("row_id").alias("first"),
        F.max("row_id").alias("last"),
    )
    key_stats = versions.groupBy(*MESSAGE_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        (F.count("*") > 1).alias("conflicting"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
    )
    return key_stats.where(F.col("copies") > 1)


def sequence_gaps(
    spark: SparkSession, source: Source, feed: Source | None = None
) -> DataFrame:
    """Report ranges of missing message ids per match, and how many the live feed can backfill."""

    def select_keys(df: DataFrame, is_logged: bool) -> DataFrame:
        return df.where(has_ids()).select(
            *MESSAGE_KEY, F.lit(is_logged).alias("logged")
        )

    feed_df = read_feed(spark, source if feed is None else feed)
    all_keys = select_keys(read_log(spark, source), True).unionByName(
        select_keys(feed_df, False)
    )
    logged_id = F.when(F.col("logged"), F.col("message_id"))
    # Group each id by the preceding logged id to avoid enumerating gaps or using a range join.
    id_ranges = (
        Sequences.of(all_keys, "match_id", order=["message_id"])
        .aggregate("message_id", logged=F.max("logged"))
        .scan(lower=previous_non_null(logged_id))
        .aggregate(
            "lower", upper=F.max(logged_id), in_feed=F.count_if(~F.col("logged"))
        )
    )
    gap_start = F.try_add("lower", F.lit(1))
    gap_end = F.try_subtract("upper", F.lit(1))
    gaps = id_ranges.rows().where(gap_start <= gap_end)
    return gaps.select(
        "match_id",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        F.try_subtract(gap_end, "lower").alias("missing"),
        "in_feed",
    )


def order_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Report events whose position by message id differs from their position in console order."""
    ranked_events = (
        read_match_events(spark, source, "seq_num")
        .where(F.col("seq_num").isNotNull())
        .scan(message_position=row_number())
        .ordered_by("seq_num", "message_id")
        .scan(seq_position=row_number())
    )
    mismatches = ranked_events.where(
        F.col("message_position") != F.col("seq_position")
    ).rows()
    return mismatches.select(
        *MESSAGE_KEY, "seq_num", "message_position", "seq_position"
    )


def game_score_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report invalid game score transitions, which indicate a missing or mistyped event."""
    points = read_match_events(spark, source, "scored_by", "game").where(
        is_type(POINT_SCORED)
    )
    previous_score = F.col("previous.game")
    score = F.col("game")
    is_checkable = (
        is_standard_game(previous_score)
        & is_point()
        & format_game_score(score).isNotNull()
    )
    with_previous = points.scan(previous=previous_row("game")).rows()
    return with_previous.where(
        is_checkable & ~is_valid_transition(previous_score, score, F.col("scored_by"))
    ).select(
        *MESSAGE_KEY,
        format_game_score(previous_score).alias("score_before"),
        "scored_by",
        format_game_score(score).alias("score_after"),
    )


def event_type_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Count the messages in each match, in total and for each main event type.

    Duplicates count once, but a message sent with two types counts under both.
    """
    events = extract_fields(read_log(spark, source).where(has_ids()).drop("row_id"))
    per_message = indicator_pivot(events, MESSAGE_KEY, "event_type", PLAY_TYPES)
    return per_message.groupBy("match_id").agg(
        F.count("*").alias("messages"),
        *[F.sum(name).alias(name) for name in PLAY_TYPES],
    )


def event_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Report each event type transition's count, match count and share of its ``from_type``."""
    per_match = (
        read_match_events(spark, source)
        .scan(to_type=next_non_null("event_type"))
        .where(F.col("event_type").isNotNull() & F.col("to_type").isNotNull())
        .aggregate(
            F.col("event_type").alias("from_type"), "to_type", pairs=F.count("*")
        )
    )
    counts = stage(
        per_match.rows()
        .groupBy("from_type", "to_type")
        .agg(F.sum("pairs").alias("pairs"), F.count("*").alias("matches"))
    )
    totals = counts.groupBy("from_type").agg(F.sum("pairs").alias("total"))
    shares = counts.join(totals, "from_type").withColumn(
        "share", F.col("pairs") / F.col("total")
    )
    return shares.drop("total")
