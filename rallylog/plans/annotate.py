"""Jobs that add columns to every log row, including duplicate and malformed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions import json_text
from rallylog.functions.play import (
    is_arrival,
    receiver_name,
    server_name,
    struct_with_message_id,
)
from rallylog.operators.documents import inspect_documents
from rallylog.operators.flatten import flatten_struct
from rallylog.operators.steps import next_row, overall_max, previous_row, running_count
from rallylog.plans.events import (
    PLAYER_NAMES,
    group_by_match,
    document_schema,
    get_field,
    parse_match_rows,
    with_documents,
)
from rallylog.schema import ACE, LOG_IDS
from rallylog.sources.inputs import Source, read_log


def flat_events(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the log to one column per leaf of the document schema; arrays stay nested."""
    return flatten_documents(read_log(spark, source))


def flatten_documents(df: DataFrame) -> DataFrame:
    """Flatten ``match_element`` in any batch or streaming DataFrame, as in :func:`flat_events`."""
    return flatten_struct(with_documents(df), "match_element")


def running_aces(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the running ace count per match across both teams, including duplicate aces.

    Use :func:`with_running_aces` to get the same count alongside the full document.
    """
    ace_counts = with_running_aces(read_log(spark, source), "point_type")
    return ace_counts.select(
        *LOG_IDS, get_field("point_type").alias("pointType"), "TotalMatchAces"
    )


def with_running_aces(log: DataFrame, *fields: str) -> DataFrame:
    """Parse the log and add ``TotalMatchAces``. If ``fields`` are given, parse only those."""
    matches = group_by_match(log).transform(lambda df: with_documents(df, *fields))
    return matches.scan(
        TotalMatchAces=running_count(get_field("point_type") == ACE)
    ).rows()


def event_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Add the sequence number, event type and scorer of the previous and next rows."""
    aliases = {
        "seq_num": "seqNum",
        "event_type": "eventElementType",
        "scored_by": "scoredBy",
    }
    matches = parse_match_rows(read_log(spark, source), "seq_num", "scored_by")
    in_console_order = matches.ordered_by("seq_num", "message_id", "row_id")
    with_neighbours = in_console_order.scan(
        LAG=previous_row(*aliases), LEAD=next_row(*aliases)
    )
    return with_neighbours.rows().select(
        *LOG_IDS,
        *[F.col(name).alias(aliases[name]) for name in ("seq_num", "event_type")],
        *[
            F.col(direction)[name].alias(f"{direction}_{alias}")
            for direction in ("LAG", "LEAD")
            for name, alias in aliases.items()
        ],
    )


def attach_players(spark: SparkSession, source: Source) -> DataFrame:
    """Add server and receiver names to every row, using the match's latest arrival event."""
    matches = parse_match_rows(
        read_log(spark, source), "server_team", "state", *PLAYER_NAMES
    )
    arrival = struct_with_message_id(
        is_arrival() & F.col("match_id").isNotNull(), "row_id", *PLAYER_NAMES
    )
    players = F.col("players")
    with_players = matches.scan(players=overall_max(arrival)).rows()
    return with_players.select(
        *LOG_IDS,
        server_name(players).alias("server"),
        receiver_name(players).alias("receiver"),
        players.isNotNull().alias("has_arrival"),
    )


def normalize_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Rewrite single-quoted documents as standard JSON, for consumers with strict parsers.

    Only the quoting changes: apostrophes, undeclared fields and number formatting are preserved,
    and standard documents pass through unchanged. The free-text fields are also returned, since
    they would reveal an incorrect rewrite.
    """
    raw_json = F.col("match_element")
    log = read_log(spark, source).select("row_id", "match_element")
    parsed_df = inspect_documents(
        log, "match_element", document_schema(*PLAYER_NAMES, "reason")
    )
    dialect = (
        F.when(F.col("document").isNull(), "unreadable")
        .when(json_text.has_standard_quotes(raw_json), "strict")
        .otherwise("single_quoted")
    )
    strict_json = F.when(F.col("dialect") == "strict", raw_json).when(
        F.col("dialect") == "single_quoted", json_text.with_standard_quotes(raw_json)
    )
    return parsed_df.withColumn("dialect", dialect).select(
        "row_id",
        "dialect",
        strict_json.alias("strict_json"),
        get_field("player_a", "document").alias("team_a_player"),
        get_field("player_b", "document").alias("team_b_player"),
        get_field("reason", "document").alias("reason"),
    )
