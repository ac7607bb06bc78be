"""Lookup tables with one current row per live match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import (
    has_ids,
    is_ace,
    is_arrival,
    is_point_for,
    is_type,
    struct_with_message_id,
)
from rallylog.functions.scores import recount_sets
from rallylog.operators.indicators import flag
from rallylog.operators.versions import keep_latest
from rallylog.plans.events import (
    PLAYER_NAMES,
    parse_player_arrivals,
    parse_valid_messages,
)
from rallylog.schema import (
    FEED_ORDER,
    MESSAGE_KEY,
    POINT_FAULT,
    POINT_LET,
    POINT_SCORED,
    TEAM_A,
    TEAM_B,
)
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, read_log, stream_feed
from rallylog.sources.keyed import KeyedTable, build_key_range_filter
from rallylog.streaming.runner import for_each_batch

_SCOREBOARD_SCHEMA = """match_id bigint, message_id bigint, player_a string, player_b string,
    sets_a int, sets_b int, games_a bigint, games_b bigint, points_a string, points_b string,
    next_server string"""


def stream_live_scoreboard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    log: Source | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each live match's players and current score, with sets recounted, into ``scoreboard``.

    The score comes from the highest message id, so a late record never overwrites a newer score.
    Matches that started before the feed get their players from the batch log.
    """
    has_score = is_type(POINT_SCORED) & F.col("score").isNotNull()
    feed = stream_feed(spark, source, files_per_batch)
    events = parse_valid_messages(feed, "score", "next_server", "state", *PLAYER_NAMES)
    updates = events.where(has_score | is_arrival()).select(
        "match_id",
        struct_with_message_id(has_score, *FEED_ORDER, "score", "next_server").alias(
            "point"
        ),
        struct_with_message_id(is_arrival(), *FEED_ORDER, *PLAYER_NAMES).alias(
            "live_players"
        ),
    )
    log_records = read_log(spark, source if log is None else log).where(has_ids())
    logged_players = stage(
        parse_player_arrivals(log_records, *PLAYER_NAMES)
        .groupBy("match_id")
        .agg(
            F.max(F.struct("message_id", "row_id", *PLAYER_NAMES)).alias(
                "logged_players"
            )
        )
        .orderBy("match_id")
    )
    folder = resolve_output_folder(spark, output)
    scoreboard_table = KeyedTable(
        spark, f"{folder}/scoreboard", _SCOREBOARD_SCHEMA, ["match_id"]
    )
    latest_table = KeyedTable(spark, f"{folder}/latest", updates.schema, ["match_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        max_exprs = [F.max(name).alias(name) for name in ("point", "live_players")]
        changed = stage(
            latest_table.lookup(batch)
            .unionByName(batch)
            .groupBy("match_id")
            .agg(*max_exprs)
        )
        scored = changed.dropna(subset="point")
        players = logged_players.where(
            build_key_range_filter(scored.select("match_id"))
        )
        scoreboard_table.upsert(
            _build_scoreboard_rows(scored.join(players, "match_id", "left")), batch_id
        )
        latest_table.upsert(changed, batch_id)

    for_each_batch(updates, process_batch, folder, every)
    return scoreboard_table.read()


def stream_match_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain per-match counts of events, aces, faults, lets and points in ``totals``.

    The ``shares`` table stores what the latest version of each message contributes to the totals.
    Each batch applies only the delta in those contributions, so a resent message counts once, a
    correction can lower a total, and no match ever needs a full recompute.
    """
    metric_conditions = {
        "events": F.lit(True),
        "TotalMatchAces": is_ace(),
        "faults": is_type(POINT_FAULT),
        "lets": is_type(POINT_LET),
        "points_a": is_point_for(TEAM_A),
        "points_b": is_point_for(TEAM_B),
    }
    feed = stream_feed(spark, source, files_per_batch)
    contributions = parse_valid_messages(feed, "point_type", "scored_by").select(
        *MESSAGE_KEY,
        *FEED_ORDER,
        *[
            flag(condition).cast("bigint").alias(name)
            for name, condition in metric_conditions.items()
        ],
    )
    folder = resolve_output_folder(spark, output)
    contributions_table = KeyedTable(
        spark, f"{folder}/shares", contributions.schema, MESSAGE_KEY
    )
    totals_schema = contributions.select("match_id", *metric_conditions).schema
    totals_table = KeyedTable(spark, f"{folder}/totals", totals_schema, ["match_id"])

    def sum_by_match(df: DataFrame) -> DataFrame:
        return df.groupBy("match_id").agg(
            *[F.sum(name).alias(name) for name in metric_conditions]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous = contributions_table.lookup(batch)
        latest = stage(
            keep_latest(batch.unionByName(previous), MESSAGE_KEY, FEED_ORDER)
        )
        retractions = previous.withColumns(
            {name: -F.col(name) for name in metric_conditions}
        )
        totals_table.merge(
            stage(sum_by_match(latest.unionByName(retractions))), sum_by_match, batch_id
        )
        # Write contributions last so that a replayed batch computes the same delta.
        contributions_table.upsert(latest, batch_id)

    for_each_batch(contributions, process_batch, folder, every)
    return totals_table.read()


def _build_scoreboard_rows(matches: DataFrame) -> DataFrame:
    def resolve_player(name: str) -> Column:
        live = F.col("live_players")
        logged = F.col("logged_players")
        return F.when(live.isNotNull(), live[name]).otherwise(logged[name]).alias(name)

    score = F.col("point.score")
    sets = recount_sets(score["previousSetsScore"])
    return matches.select(
        "match_id",
        "point.message_id",
        *map(resolve_player, PLAYER_NAMES),
        sets["setsA"].alias("sets_a"),
        sets["setsB"].alias("sets_b"),
        score["currentSetScore"]["gamesA"].alias("games_a"),
        score["currentSetScore"]["gamesB"].alias("games_b"),
        score["currentGameScore"]["pointsA"].alias("points_a"),
        score["currentGameScore"]["pointsB"].alias("points_b"),
        "point.next_server",
    )
