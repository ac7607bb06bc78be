"""Assign immutable sequence numbers to live events in arrival order.

State is persisted between micro-batches as one table row per match. Each batch is processed with
the sequence operators, so the backlog of a single hot match is distributed across many tasks,
whereas a per-key state function would process it in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import (
    serve_deciding_event_type,
    is_ace,
    is_type,
    next_serve_number,
    struct_with_message_id,
)
from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import previous_non_null, max_before, running_count
from rallylog.plans.events import parse_valid_messages
from rallylog.schema import FEED_ORDER, MESSAGE_KEY, OUTCOME_TYPES
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, stream_feed
from rallylog.sources.keyed import KeyedTable
from rallylog.sources.tables import append_batch, read_table
from rallylog.streaming.runner import for_each_deduplicated_batch

_STATE_SCHEMA = """match_id bigint, state struct<
    taken:bigint, dropped:bigint, aces:bigint, last:struct<message_id:bigint,event_type:string>,
    decided_by:string>"""
_NUMBERED_EVENTS_SCHEMA = """match_id bigint, message_id bigint, ordinal bigint, event_type string,
    previous_type string, serve_number int, TotalMatchAces bigint, dropped_before bigint"""


def stream_sequence_state(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each in-order event to ``numbered`` with its ordinal, serve number and running aces.

    The output is append-only. A record whose message id does not exceed all earlier ids in its
    match (late, resent or corrected) is dropped and counted in ``dropped_before`` on later rows.
    Redeliveries are not counted.
    """
    folder = resolve_output_folder(spark, output)
    numbered_path = f"{folder}/numbered"
    state_table = KeyedTable(spark, f"{folder}/states", _STATE_SCHEMA, ["match_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = stage(_advance_state(batch, state_table.lookup(batch)))
        append_batch(_build_numbered_events(records), numbered_path, batch_id)
        # Write state last so that a replayed batch starts from the same state.
        final_state = F.max_by("state", F.struct(*FEED_ORDER)).alias("state")
        state_table.upsert(records.groupBy("match_id").agg(final_state), batch_id)

    events = parse_valid_messages(
        stream_feed(spark, source).drop("shard"), "point_type"
    )
    for_each_deduplicated_batch(events, process_batch, folder, every)
    return read_table(spark, numbered_path, _NUMBERED_EVENTS_SCHEMA)


def _advance_state(batch: DataFrame, states: DataFrame) -> DataFrame:
    """Return each record with ``is_taken``, prior-event fields and the updated match ``state``."""
    prior_state = F.col("state")
    is_accepted = F.col("is_taken")
    high_water_mark = F.greatest("highest_in_batch", prior_state["last"]["message_id"])
    accepted_event = struct_with_message_id(is_accepted, "event_type")
    deciding_type = F.when(is_accepted, serve_deciding_event_type())
    records = (
        Sequences.of(batch, "match_id", FEED_ORDER)
        .scan(highest_in_batch=max_before("message_id"))
        .join(states, how="left")
        .with_columns(
            is_taken=high_water_mark.isNull() | (F.col("message_id") > high_water_mark)
        )
        .scan(
            taken=running_count(is_accepted),
            dropped=running_count(~is_accepted),
            aces=running_count(is_accepted & is_ace()),
            last=previous_non_null(accepted_event),
            decided_by=previous_non_null(deciding_type),
        )
        .with_columns(
            last=F.coalesce("last", prior_state["last"]),
            decided_by=F.coalesce("decided_by", prior_state["decided_by"]),
        )
    )

    def add_prior_count(name: str) -> Column:
        return (F.col(name) + F.coalesce(prior_state[name], F.lit(0))).alias(name)

    state = F.struct(
        *map(add_prior_count, ("taken", "dropped", "aces")),
        F.coalesce(accepted_event, "last").alias("last"),
        F.coalesce(deciding_type, "decided_by").alias("decided_by"),
    )
    output_columns = (
        *MESSAGE_KEY,
        *FEED_ORDER,
        "event_type",
        "is_taken",
        "last",
        "decided_by",
    )
    return records.rows().select(*output_columns, state.alias("state"))


def _build_numbered_events(records: DataFrame) -> DataFrame:
    return records.where("is_taken").select(
        *MESSAGE_KEY,
        F.col("state.taken").alias("ordinal"),
        "event_type",
        F.col("last.event_type").alias("previous_type"),
        F.when(is_type(*OUTCOME_TYPES), next_serve_number(F.col("decided_by"))).alias(
            "serve_number"
        ),
        F.col("state.aces").alias("TotalMatchAces"),
        F.col("state.dropped").alias("dropped_before"),
    )
