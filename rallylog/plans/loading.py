"""Load the raw event log from CSV exports into tables, and export it back to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.files import SharedPath
from rallylog.functions.json_text import is_json_object
from rallylog.functions.play import has_ids
from rallylog.functions.times import utc_date
from rallylog.operators.documents import inspect_documents
from rallylog.plans.events import document_schema, get_field
from rallylog.schema import MESSAGE_KEY
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.archive import unpack_archive
from rallylog.sources.exports import (
    FIELDS,
    parse_long,
    listed_file_ids,
    read_exports,
    stream_exports,
    write_exports,
)
from rallylog.sources.inputs import Source, export_folder, find_archive, read_log
from rallylog.sources.keyed import KeyedTable
from rallylog.sources.tables import replace_partitions, replace_table
from rallylog.streaming.runner import for_each_batch

_ID_COLUMNS = FIELDS[:3]
# Deduplication keeps the copy of each message that sorts highest by these columns.
_PRECEDENCE = ("delivered_at", "file_id", "row_index", "match_element")
_INGESTED_SCHEMA = """match_id bigint, message_id bigint, delivered_at timestamp, file_id bigint,
    row_index bigint, match_element string, copies bigint"""


def read_event_csv(
    spark: SparkSession, source: Source, with_path: bool = False
) -> DataFrame:
    """Read a folder of CSV exports as strings, tagging each record with its source file.

    ``file_id`` is the last number in the file name. If that number is missing or not unique, set
    ``with_path`` to add the ``file`` column.
    """
    records = read_exports(spark, export_folder(spark, source))
    return records.select("file_id", *FIELDS, *(["file"] if with_path else []))


def read_event_csv_typed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load CSV exports with numeric ids, and return every record with its validation status.

    Valid records are written to the ``records`` table. Records with the wrong field count or an
    invalid id are written to ``rejected``, with their source file, rejection reason and raw ids.
    """
    status = (
        F.when(~F.col("has_four_fields"), "wrong_width")
        .when(F.col("match_id").isNull(), "bad_match_id")
        .when(F.col("message_id").isNull(), "bad_message_id")
        .otherwise("ok")
    )
    validated = stage(
        read_exports(spark, export_folder(spark, source))
        .withColumns({f"sent_{name}": F.col(name) for name in _ID_COLUMNS})
        .withColumns({name: parse_long(name) for name in _ID_COLUMNS})
        .withColumn("status", status)
        .drop("has_four_fields", "delivered_at")
    )
    folder = resolve_output_folder(spark, output)
    is_valid = F.col("status") == "ok"
    replace_table(
        validated.where(is_valid).select("file_id", *FIELDS), f"{folder}/records"
    )
    replace_table(validated.where(~is_valid), f"{folder}/rejected")
    return validated.select("file_id", *FIELDS, "status")


def write_event_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rows_per_file: int = 200_000,
    compression: str = "gzip",
) -> DataFrame:
    """Write the log as CSV files to a new ``exports`` folder and return the written records.

    Exports are not splittable on read, so each file is sized for a single task. The format cannot
    distinguish empty strings from nulls. Uncompressed CSV is about ten times the size of the stored
    log, so files are written as ``.csv.gz`` unless ``compression`` is ``none``.
    """
    folder = f"{resolve_output_folder(spark, output)}/exports"
    write_exports(read_log(spark, source), folder, rows_per_file, compression)
    return read_event_csv(spark, folder)


def land_raw_events(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the raw log to the ``lake`` table, partitioned by UTC date, and return the table.

    Rows without an event time get their own partition. Only partitions present in the source are
    overwritten, so the load is idempotent.
    """
    log = read_log(spark, source)
    parsed = inspect_documents(log, "match_element", document_schema("event_time"))
    event_date = utc_date(get_field("event_time", "document"))
    log_with_date = parsed.select(*log.columns, event_date.alias("event_date"))
    return replace_partitions(
        log_with_date, f"{resolve_output_folder(spark, output)}/lake", "event_date"
    )


def ingest_new_exports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally upsert new exports into the ``events`` table and return the table.

    The table has one row per message, with the most recently delivered valid payload and the number
    of copies seen. ``source`` is either the landing folder for exports or the export archive, whose
    new files are first unpacked into the ``inbox`` folder. The streaming checkpoint tracks loaded
    files, and batch ids keep the counts exact across restarts.
    """
    folder = resolve_output_folder(spark, output)
    archive = find_archive(spark, source)
    inbox = (
        str(source)
        if archive is None
        else _unpack_new_files(archive, f"{folder}/inbox")
    )
    records = stream_exports(spark, inbox, files_per_batch)
    records = records.withColumns({name: parse_long(name) for name in _ID_COLUMNS})
    valid_records = records.where(
        has_ids() & is_json_object(F.col("match_element"))
    ).select(*MESSAGE_KEY, *_PRECEDENCE, F.lit(1).cast("bigint").alias("copies"))
    events = KeyedTable(spark, f"{folder}/events", _INGESTED_SCHEMA, MESSAGE_KEY)
    for_each_batch(
        valid_records,
        lambda batch, batch_id: events.merge(batch, _deduplicate_with_counts, batch_id),
        folder,
    )
    return events.read().select(*MESSAGE_KEY, "match_element", "file_id", "copies")


def _unpack_new_files(archive: DataFrame, inbox: str) -> str:
    spark = archive.sparkSession
    if SharedPath(spark, inbox).exists():
        archive = archive.join(
            stage(listed_file_ids(spark, inbox)), "file_id", "left_anti"
        )
    unpack_archive(archive, inbox)
    return inbox


def _deduplicate_with_counts(copies: DataFrame) -> DataFrame:
    deduplicated = copies.groupBy(*MESSAGE_KEY).agg(
        F.max(F.struct(*_PRECEDENCE)).alias("latest"), F.sum("copies").alias("copies")
    )
    return deduplicated.select(*MESSAGE_KEY, "latest.*", "copies")
