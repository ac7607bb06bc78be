"""Summaries of very large logs: approximate aggregates, frequent patterns and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import is_point_for, is_type
from rallylog.functions.times import millis_between, utc_date
from rallylog.operators.steps import previous_non_null, next_row
from rallylog.plans.events import PLAYER_IDS, parse_player_arrivals, read_match_events
from rallylog.schema import (
    POINT_FAULT,
    POINT_LET,
    POINT_STARTED,
    SERVE_RESULTS,
    TEAM_A,
    TEAM_B,
)
from rallylog.scratch import resolve_output_folder
from rallylog.sources.inputs import Source, read_log
from rallylog.sources.tables import replace_table

_PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# 2**14 registers per sketch give a standard error below 1%.
_SKETCH_BITS = 14
_PATTERN_LENGTH = 5


def approx_serve_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles of the time from serve to outcome, per outcome type."""
    events = read_match_events(spark, source, "event_time")
    with_next_df = events.scan(next=next_row("event_type", "event_time")).rows()
    outcome = F.col("next.event_type")
    duration = millis_between("event_time", "next.event_time")
    serves_df = with_next_df.where(
        is_type(POINT_STARTED) & outcome.isin(*SERVE_RESULTS) & (duration >= 0)
    )
    percentiles = F.percentile_approx(
        duration, [pct / 100 for pct in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    per_outcome_df = serves_df.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("serves"),
        F.map_from_arrays(F.lit(list(_PERCENTILES)), percentiles).alias("percentiles"),
    )
    exploded_df = per_outcome_df.select(
        "*", F.explode("percentiles").alias("pct", "duration_ms")
    )
    return exploded_df.select("outcome", "pct", "serves", "duration_ms")


def approx_active_players(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct players arriving on court per day and over a trailing 7-day window.

    Builds one HyperLogLog sketch per day and unions the daily sketches for each window.
    """
    arrivals_df = parse_player_arrivals(
        read_log(spark, source), "event_time", *PLAYER_IDS
    ).dropna(subset="event_time")
    players_df = arrivals_df.unpivot(
        [utc_date("event_time").alias("day")], list(PLAYER_IDS), "side", "id"
    )
    # Hash the ids because sketches ignore the empty string, which is a possible id.
    player_hash = F.when(F.col("id").isNotNull(), F.xxhash64("id"))
    daily_df = players_df.groupBy("day").agg(
        F.count_if(F.col("side") == PLAYER_IDS[0]).alias("arrivals"),
        F.hll_sketch_agg(player_hash, _SKETCH_BITS).alias("sketch"),
    )
    exploded_df = daily_df.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )

    def get_current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("days_later") == 0, value))

    rolling_df = exploded_df.groupBy(
        F.date_add("day", "days_later").alias("play_date")
    ).agg(
        get_current_day_value(F.col("arrivals")).alias("arrivals"),
        get_current_day_value(F.hll_sketch_estimate("sketch")).alias("players"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players_7d"),
    )
    return rolling_df.dropna(subset="arrivals")


def frequent_event_patterns(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find frequent 5-grams of serve outcomes, encoded as F (fault), L (let), A or B (scorer).

    There are only 4**5 patterns, so exact counts use no more memory than a sketch would.
    """
    outcome_code = (
        F.when(is_type(POINT_FAULT), "F")
        .when(is_type(POINT_LET), "L")
        .when(is_point_for(TEAM_A), "A")
        .when(is_point_for(TEAM_B), "B")
    )
    lag_steps = {
        f"back_{n}": previous_non_null("letter", n)
        for n in range(_PATTERN_LENGTH - 1, 0, -1)
    }
    encoded_events = read_match_events(spark, source, "scored_by").select(
        outcome_code.alias("letter")
    )
    ngrams_df = (
        encoded_events.where(F.col("letter").isNotNull()).scan(**lag_steps).rows()
    )
    counts_df = (
        ngrams_df.groupBy(F.concat(*lag_steps, "letter").alias("pattern"))
        .count()
        .dropna()
    )
    entry = F.struct("pattern", F.col("count").alias("occurrences"))
    summary_df = counts_df.agg(
        F.collect_list(entry).alias("patterns"), F.sum("count").alias("total")
    )
    patterns_df = summary_df.select(F.inline("patterns"), "total")
    return patterns_df.where(F.col("occurrences") / F.col("total") >= min_share).drop(
        "total"
    )


def sample_whole_matches(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of whole matches and return row counts for every match.

    Row-level sampling would break event adjacency. Selection depends only on a hash of the match
    id and the seed, so matches stay in the ``sample`` table as the log grows.
    """
    num_buckets = 1 << 32
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), "match_id"), F.lit(num_buckets)
    )
    is_sampled = bucket < int(fraction * num_buckets)
    log_df = read_log(spark, source).dropna(subset="match_id")
    sample_df = replace_table(
        log_df.where(is_sampled), f"{resolve_output_folder(spark, output)}/sample"
    )
    total_counts_df = log_df.groupBy("match_id").agg(F.count("*").alias("total_rows"))
    sample_counts_df = sample_df.groupBy("match_id").count()
    return total_counts_df.join(sample_counts_df, "match_id", "left").select(
        "match_id",
        "total_rows",
        is_sampled.alias("in_sample"),
        F.coalesce("count", F.lit(0)).alias("sampled_rows"),
    )
