"""Compact the small files that streaming leaves in the raw lake, and deduplicate redeliveries."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rallylog.files import SharedPath
from rallylog.schema import FEED_SCHEMA, FEED_ORDER
from rallylog.scratch import resolve_output_folder
from rallylog.sources.inputs import Source
from rallylog.sources.tables import (
    list_data_files,
    create_staging_folder,
    move_files,
    read_table,
    make_backup_path,
)
from rallylog.streaming.append import LAKE_PARTITION_COLUMN, stream_land_raw

_LAKE_SCHEMA = StructType(list(FEED_SCHEMA)).add(LAKE_PARTITION_COLUMN, "date")
_ROWS_PER_FILE = 2_000_000


def compact_raw_lake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rows_per_file: int = _ROWS_PER_FILE,
) -> DataFrame:
    """Land new feed records, compact the completed daily partitions, and return ``lake``."""
    folder = resolve_output_folder(spark, output)
    stream_land_raw(spark, source, folder)
    return compact_lake(spark, f"{folder}/lake", rows_per_file)


def compact_lake(
    spark: SparkSession, path: str, rows_per_file: int = _ROWS_PER_FILE
) -> DataFrame:
    """Compact and deduplicate every daily partition except the latest, and return the lake.

    A compacted partition gets a marker with a digest of its file names, and is skipped while the
    digest matches. New files are added before the old ones move to ``_replaced``, so an interrupted
    run can only leave extra duplicates, which the next run drops. Files appended concurrently are
    preserved.
    """
    lake = SharedPath(spark, path)
    files = list_data_files(lake)
    pending_days = [
        day
        for day in sorted(files)[:-1]
        if not _compaction_marker_path(lake / day, files[day]).exists()
    ]
    if pending_days:
        old_files = {day: files[day] for day in pending_days}
        paths = [
            f"{lake}/{day}/{name}" for day in pending_days for name in old_files[day]
        ]
        records = (
            spark.read.schema(_LAKE_SCHEMA)
            .option("basePath", str(lake))
            .parquet(*paths)
        )
        deduplicated = records.dropDuplicates(
            [LAKE_PARTITION_COLUMN, "record_id"]
        ).hint("rebalance", LAKE_PARTITION_COLUMN)
        writer = deduplicated.sortWithinPartitions(
            LAKE_PARTITION_COLUMN, *FEED_ORDER
        ).write.partitionBy(LAKE_PARTITION_COLUMN)
        with create_staging_folder(lake) as staging_folder:
            writer.option("maxRecordsPerFile", rows_per_file).parquet(
                str(staging_folder / "rows")
            )
            new_files = list_data_files(staging_folder / "rows")
            move_files(new_files, staging_folder / "rows", lake)
        move_files(old_files, lake, make_backup_path(lake))
        for day, names in new_files.items():
            _compaction_marker_path(lake / day, names).publish_text("")
    return read_table(spark, path, _LAKE_SCHEMA)


def _compaction_marker_path(partition: SharedPath, file_names: list[str]) -> SharedPath:
    return (
        partition
        / f"_compacted-{sha256('/'.join(sorted(file_names)).encode()).hexdigest()}"
    )
