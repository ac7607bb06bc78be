"""Merge late, resent and corrected live feed records into tables built from the log.

Stored events are versioned by their source feed record; events from the log have a null version,
so any feed record supersedes them. Updates are therefore idempotent, and replaying an older feed
is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import has_ids
from rallylog.operators.documents import filter_valid_json
from rallylog.operators.sequences import Sequences
from rallylog.operators.versions import keep_latest
from rallylog.plans.events import read_match_events, parse_valid_messages
from rallylog.plans.outcomes import number_outcomes
from rallylog.schema import FEED_SCHEMA, FEED_ORDER, MESSAGE_KEY
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, read_feed, read_log
from rallylog.sources.keyed import KeyedTable

_VERSIONED_SCHEMA = (
    "match_id bigint, message_id bigint, arrived_at timestamp, record_id bigint"
)
_TEXTS_SCHEMA = f"{_VERSIONED_SCHEMA}, match_element string, outcome string"
_EVENT_TYPES_SCHEMA = f"{_VERSIONED_SCHEMA}, event_type string"
_SERVE_NUMBERS_SCHEMA = """match_id bigint, message_id bigint, event_type string, serve_id bigint,
    serve_number int, refreshed boolean"""


def merge_feed_into_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: Source | None = None,
) -> DataFrame:
    """Upsert the feed into the ``events`` table, which the first run builds from the log.

    Malformed JSON never overwrites valid JSON, and nothing is deleted. ``outcome`` records each
    message's merge result: ``kept`` (untouched), ``inserted``, ``unchanged`` or ``updated``.
    """
    events = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/events",
        _TEXTS_SCHEMA,
        MESSAGE_KEY,
    )
    if not events.exists():
        log = read_log(spark, source).where(has_ids())
        log_versions = events.arrange(
            _select_readable_versions(log, "row_id"), log.count()
        )
        latest_df = keep_latest(log_versions, MESSAGE_KEY, ["row_id"]).drop("row_id")
        events.upsert(
            _with_null_feed_order(latest_df).withColumn("outcome", F.lit("kept")),
            arranged=True,
        )
    feed_df = read_feed(spark, source if feed is None else feed).where(has_ids())
    versions = _select_readable_versions(feed_df, *FEED_ORDER).unionByName(
        events.lookup(feed_df), True
    )
    events.upsert(
        _get_latest_changes(events.arrange(versions, feed_df.count())), arranged=True
    )
    return events.read().select(*MESSAGE_KEY, "match_element", "outcome")


def refresh_serve_numbers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: Source | None = None,
) -> DataFrame:
    """Incrementally refresh the ``serve_numbers`` table, recomputing only matches in the feed.

    The first run builds it from the log. The ``event_types`` table stores the type of every
    message, so a refresh never reparses the log and needs only the new feed records.
    """
    folder = resolve_output_folder(spark, output)
    events = KeyedTable(
        spark, f"{folder}/event_types", _EVENT_TYPES_SCHEMA, MESSAGE_KEY
    )
    serve_numbers = KeyedTable(
        spark, f"{folder}/serve_numbers", _SERVE_NUMBERS_SCHEMA, MESSAGE_KEY
    )
    if not serve_numbers.exists():
        events.upsert(_with_null_feed_order(read_match_events(spark, source).rows()))
        serve_numbers.upsert(_compute_serve_numbers(events.read(), refreshed=False))

    changes = stage(
        parse_valid_messages(
            read_feed(spark, source if feed is None else feed).drop("shard")
        )
    )
    events.merge(changes, lambda df: keep_latest(df, MESSAGE_KEY, FEED_ORDER))
    affected_matches = stage(changes.select("match_id").distinct())
    recomputed_df = stage(
        _compute_serve_numbers(stage(events.since(affected_matches)), refreshed=True)
    )
    serve_numbers.upsert(recomputed_df, outdated=serve_numbers.since(affected_matches))
    return serve_numbers.read()


def _select_readable_versions(df: DataFrame, *version_columns: str) -> DataFrame:
    """Select each message's latest valid version, plus no more older ones than fit in one task."""
    messages = df.select(*MESSAGE_KEY, *version_columns, "match_element")
    matches = Sequences.of(messages, "match_id", ["message_id"])
    valid_messages = matches.transform(
        lambda part_df: filter_valid_json(part_df, "match_element")
    )
    return valid_messages.thinned(*version_columns).rows()


def _with_null_feed_order(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {name: F.lit(None).cast(FEED_SCHEMA[name].dataType) for name in FEED_ORDER}
    )


def _get_latest_changes(versions: DataFrame) -> DataFrame:
    """Return each message's latest change and its ``outcome``, if newer than the stored version.

    Stored rows in ``versions`` are identified by a non-null ``outcome``.
    """
    is_stored = F.col("outcome").isNotNull()
    versioned_document = F.struct(
        F.struct(*FEED_ORDER).alias("version"), "match_element"
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(old["match_element"] == new["match_element"], "unchanged")
        .otherwise("updated")
    )
    return (
        versions.groupBy(*MESSAGE_KEY)
        .agg(
            F.max(F.when(is_stored, versioned_document)).alias("old"),
            F.max(F.when(~is_stored, versioned_document)).alias("new"),
        )
        .where(old.isNull() | (new["version"] > old["version"]))
        .select(
            *MESSAGE_KEY, "new.version.*", "new.match_element", outcome.alias("outcome")
        )
    )


def _compute_serve_numbers(events: DataFrame, refreshed: bool) -> DataFrame:
    matches = Sequences.of(
        events.select(*MESSAGE_KEY, "event_type"), "match_id", ["message_id"]
    )
    return number_outcomes(matches).withColumn("refreshed", F.lit(refreshed))
