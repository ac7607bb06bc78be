"""Enforce the data contract on the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.plans.validation import (
    ACCEPTED,
    validate_documents,
    split_by_verdict,
    union_verdicts,
)
from rallylog.schema import FEED_ORDER, MESSAGE_KEY
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, stream_feed
from rallylog.sources.keyed import KeyedTable
from rallylog.sources.tables import append_batch, read_table
from rallylog.streaming.runner import for_each_deduplicated_batch

_PASSTHROUGH_COLUMNS = ("record_id", "shard", "arrived_at", *MESSAGE_KEY)
_VERSION_KEY = [*MESSAGE_KEY, "digest"]
_VERSIONS_SCHEMA = "match_id bigint, message_id bigint, digest binary"


def stream_enforce_contract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Drop redeliveries, route each record to ``accepted`` or ``quarantine``; return the verdicts.

    In addition to the batch contract's checks, a record is quarantined as ``resent`` if the same
    message and payload were seen before, with no time limit. A correction has a new payload and
    is accepted. The ``versions`` table stores a digest of every accepted payload.
    """
    folder = resolve_output_folder(spark, output)
    feed = stream_feed(spark, source)
    table_paths = (f"{folder}/accepted", f"{folder}/quarantine")
    versions_table = KeyedTable(
        spark, f"{folder}/versions", _VERSIONS_SCHEMA, _VERSION_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = stage(validate_documents(batch))
        new_versions = _find_new_versions(batch, versions_table)
        accepted_ids = new_versions.select(
            "record_id", F.lit(ACCEPTED).alias("if_first")
        )
        classified = batch.join(accepted_ids, "record_id", "left").withColumn(
            "verdict", F.coalesce("fault", "if_first", F.lit("resent"))
        )
        for path, df in zip(
            table_paths, split_by_verdict(classified, *_PASSTHROUGH_COLUMNS)
        ):
            append_batch(df, path, batch_id)
        # Write digests last so that a replayed batch gets the same verdicts.
        versions_table.upsert(new_versions, batch_id)

    for_each_deduplicated_batch(feed, process_batch, folder, every)
    schema_dfs = split_by_verdict(
        validate_documents(feed).withColumnRenamed("fault", "verdict"),
        *_PASSTHROUGH_COLUMNS,
    )
    accepted, quarantine = (
        read_table(spark, path, df.schema) for path, df in zip(table_paths, schema_dfs)
    )
    return union_verdicts(accepted, quarantine, "record_id", *MESSAGE_KEY)


def _find_new_versions(batch: DataFrame, versions_table: KeyedTable) -> DataFrame:
    """Return the earliest valid record for each previously unseen (message, payload) pair."""
    digest = F.unhex(F.sha2("match_element", 256)).alias("digest")
    earliest_record_id = F.min_by("record_id", F.struct(*FEED_ORDER)).alias("record_id")
    valid_records = batch.where(F.col("fault").isNull())
    batch_versions = stage(
        valid_records.groupBy(*MESSAGE_KEY, digest).agg(earliest_record_id)
    )
    return stage(
        batch_versions.join(
            versions_table.lookup(batch_versions), _VERSION_KEY, "left_anti"
        )
    )
