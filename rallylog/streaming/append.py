"""Stateless streaming jobs that append one row per input record, including redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallylog.functions.times import utc_date
from rallylog.plans.annotate import flatten_documents
from rallylog.plans.set_scores import compare_set_scores
from rallylog.schema import MESSAGE_KEY
from rallylog.scratch import resolve_output_folder
from rallylog.sources.inputs import Source, stream_feed
from rallylog.streaming.runner import append_to_files, append_to_partitions

LAKE_PARTITION_COLUMN = "arrival_date"


def stream_land_raw(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Land every delivered record unchanged in ``lake``, partitioned by UTC arrival date."""
    feed = stream_feed(spark, source, files_per_batch).withColumn(
        LAKE_PARTITION_COLUMN, utc_date("arrived_at")
    )
    return append_to_partitions(
        feed, resolve_output_folder(spark, output), "lake", every, LAKE_PARTITION_COLUMN
    )


def stream_flat_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flatten incoming event documents into columns and append them to ``flat_events``."""
    feed = stream_feed(spark, source, files_per_batch)
    records = feed.select("record_id", *MESSAGE_KEY, "match_element")
    flattened = flatten_documents(records)
    return append_to_files(
        flattened, resolve_output_folder(spark, output), "flat_events", every
    )


def stream_set_score_repair(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each feed record's reported and recomputed set score to ``set_scores``."""
    feed = stream_feed(spark, source, files_per_batch)
    scores = compare_set_scores(feed, "record_id", *MESSAGE_KEY)
    return append_to_files(
        scores, resolve_output_folder(spark, output), "set_scores", every
    )
