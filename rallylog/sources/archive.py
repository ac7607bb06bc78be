"""Extract CSV files from the export archive, a table with one file's contents per row."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rallylog.files import SharedPath, TemporaryFolder


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write each export under ``folder``, encoding its id and delivery time in the path."""
    files = archive.select(
        F.unix_micros("delivered_at").alias("delivered"), "file_id", "csv_text"
    )
    _unpack(
        files,
        folder,
        F.format_string("delivered=%d.file_id=%d.csv", "delivered", "file_id"),
    )


def unpack_archive_by_name(archive: DataFrame, folder: str) -> None:
    """Write each export under ``folder``, named by its ``file_name``."""
    _unpack(archive.select("file_name", "csv_text"), folder, F.col("file_name"))


def _unpack(files: DataFrame, folder: str, file_name: Column) -> None:
    if mount_path := SharedPath(files.sparkSession, folder).mount_path():
        _write_to_flat_folder(files.select(file_name, "csv_text"), Path(mount_path))
    else:
        # Spark's writer supports every file system, but controls only folder names, not file names.
        files.write.partitionBy(files.drop("csv_text").columns).mode("append").text(
            folder
        )


def _write_to_flat_folder(files: DataFrame, folder: Path) -> None:
    """Write all files to one folder, which is much faster to write and list than a folder per file.

    Tasks write through a hidden staging folder created on the driver. A task on an executor without
    the shared mount cannot find that folder and fails, instead of silently writing to local disk.
    """
    folder.mkdir(parents=True, exist_ok=True)
    with TemporaryFolder(
        files.sparkSession, f"file://{folder}", prefix="_draft"
    ) as temp_folder:
        staging_folder = folder / temp_folder.name

        def write_partition(rows: Iterable[Row]) -> None:
            for name, text in rows:
                temp_file = staging_folder / uuid4().hex
                temp_file.write_bytes(text.encode())
                # Idempotent: a retried task overwrites the same file.
                temp_file.replace(folder / name)

        files.foreachPartition(write_partition)
