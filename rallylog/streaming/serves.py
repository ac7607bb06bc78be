"""Incrementally maintain the serves table, handling late, duplicate and corrected events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import is_arrival, server_name, struct_with_message_id
from rallylog.operators.sequences import Sequences
from rallylog.operators.versions import keep_latest
from rallylog.plans.events import PLAYER_NAMES, parse_valid_messages
from rallylog.plans.serves import SERVE_FIELDS, SERVE_FLAGS, select_serves
from rallylog.schema import FEED_ORDER, MESSAGE_KEY
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, stream_feed
from rallylog.sources.keyed import KeyedTable
from rallylog.streaming.runner import for_each_batch

_SERVES_SCHEMA = """match_id bigint, message_id bigint, serveid bigint, server string, PhysioCalled int,
    PointFault int, PointLet int, TeamA_scored int, TeamB_scored int"""
_MATCH_STATE_SCHEMA = """match_id bigint, players struct<message_id:bigint,player_a:string,player_b:string>,
    last_serve struct<message_id:bigint,serveid:bigint,PhysioCalled:int>"""


def stream_serves_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one row per serve in ``serves``, inserted on arrival and updated with its outcome.

    The ``events`` table stores the latest version of every message, and ``matches`` stores each
    match's players and last serve. A batch recomputes a match from the last serve before its
    earliest change, normally the serve in ``matches``. Only a change of players triggers a full
    recompute of the match.
    """
    feed = stream_feed(spark, source, files_per_batch).drop("shard")
    messages = parse_valid_messages(feed, *SERVE_FIELDS, "state", *PLAYER_NAMES)
    folder = resolve_output_folder(spark, output)
    events_table = KeyedTable(spark, f"{folder}/events", messages.schema, MESSAGE_KEY)
    serves_table = KeyedTable(spark, f"{folder}/serves", _SERVES_SCHEMA, MESSAGE_KEY)
    matches_table = KeyedTable(
        spark, f"{folder}/matches", _MATCH_STATE_SCHEMA, ["match_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        versions = events_table.lookup(batch).unionByName(batch)
        changed_events = stage(keep_latest(versions, MESSAGE_KEY, FEED_ORDER))
        events_table.upsert(changed_events, batch_id)
        restart_points = stage(
            _find_restart_points(
                changed_events, matches_table.lookup(changed_events), serves_table
            )
        )
        replay_events = stage(
            events_table.since(restart_points.select("match_id", "anchor.message_id"))
        )
        restart_points = stage(_with_latest_players(restart_points, replay_events))
        recomputed = stage(_recompute_serves(replay_events, restart_points))
        serves_table.upsert(
            recomputed, batch_id, outdated=serves_table.lookup(changed_events)
        )
        # Write match state last so that a replayed batch uses the same restart points.
        matches_table.upsert(
            restart_points.join(_get_last_serves(recomputed), "match_id", "left"),
            batch_id,
        )

    for_each_batch(messages, process_batch, folder, every)
    return serves_table.read()


def _find_restart_points(
    changed_events: DataFrame, match_states: DataFrame, serves_table: KeyedTable
) -> DataFrame:
    """Return each changed match's known ``players`` and ``anchor``, the serve to resume from."""
    changes = changed_events.groupBy("match_id").agg(
        F.min("message_id").alias("first_change"),
        F.max(struct_with_message_id(is_arrival(), *PLAYER_NAMES)).alias("announced"),
    )
    old_players = F.col("players")
    new_players = F.col("announced")
    same_names = new_players.dropFields("message_id").eqNullSafe(
        old_players.dropFields("message_id")
    )
    arrival_unaffected = old_players.isNull() | (
        old_players["message_id"] < F.col("first_change")
    )
    changes = stage(
        changes.join(match_states, "match_id", "left")
        .withColumn("resumes", arrival_unaffected & (new_players.isNull() | same_names))
        .withColumnRenamed("last_serve", "latest")
    )
    is_late = F.col("latest.message_id") >= F.col("first_change")
    late_changes = changes.where(F.col("resumes") & is_late).select(
        "match_id", "first_change"
    )
    stored_serves = (
        Sequences.of(serves_table.since(late_changes), "match_id", ["message_id"])
        .join(late_changes)
        .rows()
    )
    preceding_serves = _get_last_serves(
        stored_serves.where(F.col("message_id") < F.col("first_change"))
    )
    anchor = F.when(is_late, F.col("last_serve")).otherwise(F.col("latest"))
    return changes.join(preceding_serves, "match_id", "left").select(
        "match_id",
        F.when(F.col("resumes"), old_players).alias("players"),
        F.when(F.col("resumes"), anchor).alias("anchor"),
    )


def _with_latest_players(
    restart_points: DataFrame, replay_events: DataFrame
) -> DataFrame:
    latest_arrival = F.max(struct_with_message_id(is_arrival(), *PLAYER_NAMES)).alias(
        "announced"
    )
    joined = restart_points.join(
        replay_events.groupBy("match_id").agg(latest_arrival), "match_id", "left"
    )
    return joined.select(
        "match_id", "anchor", F.coalesce("announced", "players").alias("players")
    )


def _get_last_serves(serves: DataFrame) -> DataFrame:
    last_serve = F.max(F.struct("message_id", "serveid", "PhysioCalled"))
    return serves.groupBy("match_id").agg(last_serve.alias("last_serve"))


def _recompute_serves(replay_events: DataFrame, restart_points: DataFrame) -> DataFrame:
    """Recompute serves from each restart point. The anchor keeps values from earlier events."""
    serves = (
        select_serves(Sequences.of(replay_events, "match_id", ["message_id"]))
        .join(restart_points)
        .rows()
    )
    is_anchor = F.col("message_id") == F.col("anchor.message_id")
    adjusted_serves = serves.withColumns(
        {
            "serveid": F.col("serveid")
            + F.coalesce(F.col("anchor.serveid") - 1, F.lit(0)),
            "server": server_name(F.col("players")),
            "PhysioCalled": F.when(is_anchor, F.col("anchor.PhysioCalled")).otherwise(
                F.col("PhysioCalled")
            ),
        }
    )
    return adjusted_serves.select(*MESSAGE_KEY, "serveid", "server", *SERVE_FLAGS)
