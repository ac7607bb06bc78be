"""Resolve and read job inputs.

Every job takes a *source*: either a data folder containing the input tables under their standard
names, or the input itself as a path or a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rallylog import schema
from rallylog.files import SharedPath
from rallylog.scratch import scratch_folder, stage
from rallylog.sources import exports
from rallylog.sources.archive import unpack_archive

Source = str | DataFrame

# Table names within a data folder. Each is a Parquet file or a folder of Parquet files.
LOG_TABLE = "keystrokes.parquet"
FEED_TABLE = "feed_records.parquet"
ARCHIVE_TABLE = "export_files.parquet"
RULES_TABLE = "field_rules.parquet"
USER_LOG_TABLE = "events.parquet"


def read_log(spark: SparkSession, source: Source) -> DataFrame:
    """Read the batch log from a data folder, a ``.parquet`` path, a stored table, or CSV exports.

    For the ``row_id`` of CSV records, see :func:`exports.records_to_log` and
    :func:`exports.flatten_row_id`.
    """
    if isinstance(source, DataFrame):
        return source
    path = _locate(spark, source, LOG_TABLE)
    if str(path).endswith(".parquet"):
        return spark.read.schema(schema.LOG_SCHEMA).parquet(str(path))
    if path.holds("*.parquet"):
        return spark.read.parquet(str(path))
    # The CSV files are neither splittable nor columnar, so read them once and stage the result.
    log = stage(exports.records_to_log(exports.read_exports(spark, str(path))))
    return exports.flatten_row_id(log) if path.is_file() else log


def read_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the live feed records as a batch DataFrame."""
    return _read(spark, source, FEED_TABLE, schema.FEED_SCHEMA)


def stream_feed(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the live feed from Parquet files, or pass through a stream with the feed's columns."""
    if isinstance(source, DataFrame):
        return source
    path = _locate(spark, source, FEED_TABLE)
    folder, separator, name = str(path).rpartition("/")
    # The file source requires a folder or a glob, so express a single file as a glob.
    location = f"{folder}{separator}{{{name}}}" if path.is_file() else str(path)
    return (
        exports.create_file_stream_reader(spark, files_per_batch)
        .schema(schema.FEED_SCHEMA)
        .parquet(location)
    )


def read_rules(spark: SparkSession, source: Source) -> DataFrame:
    return _read(spark, source, RULES_TABLE, schema.FIELD_RULES_SCHEMA)


def read_user_log(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return spark.read.parquet(str(_locate(spark, source, USER_LOG_TABLE)))


def find_archive(spark: SparkSession, source: Source) -> DataFrame | None:
    """Return the export archive table, or None if ``source`` is a folder of CSV files."""
    if isinstance(source, DataFrame) or str(
        _locate(spark, source, ARCHIVE_TABLE)
    ).endswith(".parquet"):
        return _read(spark, source, ARCHIVE_TABLE, schema.EXPORT_ARCHIVE_SCHEMA)
    return None


def export_folder(spark: SparkSession, source: Source) -> str:
    """Return a folder of CSV exports: ``source``, or its archive unpacked into scratch space."""
    archive = find_archive(spark, source)
    if archive is None:
        return str(source)
    folder = scratch_folder(spark)
    unpack_archive(archive, folder)
    return folder


def _read(
    spark: SparkSession, source: Source, table: str, table_schema: StructType
) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(table_schema).parquet(str(_locate(spark, source, table)))


def _locate(spark: SparkSession, source: str, table: str) -> SharedPath:
    path = SharedPath(spark, source)
    return path / table if (path / table).exists() else path
