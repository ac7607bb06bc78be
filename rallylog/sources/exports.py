"""Read and write CSV log exports: a header, then rows of index, both ids and the event document."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rallylog.schema import TEXT, build_struct

FIELDS = ("row_index", "match_id", "message_id", "match_element")

_CORRUPT_RECORD_COLUMN = "_misshapen"
_SCHEMA = build_struct(**dict.fromkeys((*FIELDS, _CORRUPT_RECORD_COLUMN), TEXT))
# A quote is escaped by doubling it. No other character is special, not even NUL.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    # By default the parser infers the separator from a file's first line ending. Setting it
    # explicitly allows mixed LF and CRLF, but leaves a CR to strip from the last field.
    "lineSep": "\n",
    # A record's field count is validated only if all of its fields are read.
    "columnPruning": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "recursiveFileLookup": "true",
}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The low bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROWS_PER_PARTITION = 1 << 33


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read one export, or all exports under a folder recursively, as untrimmed strings.

    In addition to :data:`FIELDS`, each record has:

    * ``file``, the source file path;
    * ``file_id``, from ``file_id=<number>`` in that path, or else the last number in the file name;
    * ``delivered_at``, from ``delivered=<epoch microseconds>`` in that path, or else the file's
      modification time;
    * ``has_four_fields``.

    Quoted fields can span lines, so files are not splittable and each is read by a single task.
    """
    return _normalize_records(
        spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).csv(path)
    )


def stream_exports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files in ``folder``, with the same columns as :func:`read_exports`."""
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(_SCHEMA)
        .options(**_READ_OPTIONS)
    )
    return _normalize_records(reader.csv(folder))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader. ``files_per_batch`` splits a backlog into checkpointed batches."""
    # Files can arrive with an old modification time and must not be skipped because of it.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def write_exports(
    log: DataFrame, folder: str, rows_per_file: int, compression: str = "gzip"
) -> None:
    """Write the log to a new ``folder`` as exports of about ``rows_per_file`` records each.

    File ids and the index within each file follow ``row_id``, which preserves arrival order.
    ``compression`` is a codec supported by Spark's CSV writer, or ``none``. Each export is read by
    a single task anyway, so compression does not reduce parallelism.
    """
    num_files = max(1, math.ceil(log.count() / rows_per_file))
    sorted_log = log.repartitionByRange(num_files, "row_id").sortWithinPartitions(
        "row_id"
    )
    records = sorted_log.select(
        F.spark_partition_id().alias("file_id"),
        (F.monotonically_increasing_id() % _ROWS_PER_PARTITION).alias(""),
        *FIELDS[1:],
    )
    writer = records.write.partitionBy("file_id").options(**_WRITE_OPTIONS)
    writer.csv(folder, compression=compression)


def listed_file_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id`` of every export in ``folder`` without opening any files."""
    return _read_binary_files(spark, folder).select(
        _extract_file_id(F.col("_metadata.file_path")).alias("file_id")
    )


def compute_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and SHA-256 content ``digest`` of every non-empty export."""
    non_empty = _read_binary_files(spark, folder).where("length > 0")
    return non_empty.select(
        file_name("_metadata.file_path"), F.sha2("content", 256).alias("digest")
    )


def file_name(path: str) -> Column:
    """Extract the file name from ``file_name=<name>`` in the path, or else its last segment."""
    encoded = F.regexp_extract(path, r"(?:/file_name=|/(?=[^/]*$))([^/]*)", 1)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("file_name")


def parse_long(field: str) -> Column:
    """Parse ASCII digits, with optional sign and space padding, as a bigint; null if invalid."""
    return F.when(
        F.col(field).rlike(r"^ *[+-]?[0-9]+ *\z"), F.trim(field).try_cast("bigint")
    )


def records_to_log(records: DataFrame) -> DataFrame:
    """Convert records from multiple exports to the log's columns, with invalid ids as nulls.

    ``row_id`` is a struct that sorts by ``file_id``, path and index. Its last field is the record's
    position, so it is unique even if file ids or indexes are duplicated. Stage the result before
    using it more than once.
    """
    row_id = F.struct(
        "file_id",
        "file",
        parse_long("row_index").alias("row_index"),
        F.monotonically_increasing_id().alias("position"),
    )
    return records.select(
        row_id.alias("row_id"),
        parse_long("match_id").alias("match_id"),
        parse_long("message_id").alias("message_id"),
        "match_element",
    )


def flatten_row_id(log: DataFrame) -> DataFrame:
    """Replace the struct ``row_id`` from :func:`records_to_log` with a scalar, for a single export.

    Uses the row index if it is valid and unique for every record, and the position otherwise.
    """
    (has_unique_index,) = log.select(
        F.count_distinct("row_id.row_index") == F.count("*")
    ).first()
    return log.withColumn(
        "row_id", F.col("row_id")["row_index" if has_unique_index else "position"]
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def _normalize_records(raw_records: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    delivered_at = F.coalesce(
        F.timestamp_micros(_extract_long(path, r"\bdelivered=(-?\d+)")),
        F.col("_metadata.file_modification_time"),
    )
    is_blank_line = F.col(FIELDS[0]).eqNullSafe("\r") & F.coalesce(*FIELDS[1:]).isNull()
    return raw_records.where(~is_blank_line).select(
        path.alias("file"),
        _extract_file_id(path).alias("file_id"),
        delivered_at.alias("delivered_at"),
        *[_strip_trailing_cr(F.col(field)).alias(field) for field in FIELDS],
        F.col(_CORRUPT_RECORD_COLUMN).isNull().alias("has_four_fields"),
    )


def _extract_file_id(path: Column) -> Column:
    name = F.url_decode(F.substring_index(path, "/", -1))
    return F.coalesce(
        _extract_long(path, r"\bfile_id=(-?\d+)"), _extract_long(name, r"(\d+)\D*$")
    )


def _strip_trailing_cr(field: Column) -> Column:
    stripped = F.nullif(field.substr(F.lit(1), F.length(field) - 1), F.lit(""))
    return F.when(field.endswith("\r"), stripped).otherwise(field)


def _extract_long(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("bigint")
