"""Read and write tables as plain Parquet folders, which any tool can read.

New rows are written to a hidden staging folder and then renamed into place, so an interrupted job
never leaves a partially written table or partition. Data from earlier runs is never deleted:
replaced data is moved to a ``_replaced`` folder next to the table, for a retention job to clean up.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rallylog.files import SharedPath, TemporaryFolder
from rallylog.operators.projections import quoted

REPLACED_FOLDER = "_replaced"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return it as read back from storage."""
    table = SharedPath(df.sparkSession, path)
    with create_staging_folder(table) as staging_folder:
        df.write.parquet(str(staging_folder / "rows"))
        _swap_folder(table, staging_folder / "rows", make_backup_path(table))
    return read_table(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite the partitions present in ``df``, one at a time, and return the whole table."""
    table = SharedPath(df.sparkSession, path)
    with create_staging_folder(table) as staging_folder:
        staged_path = staging_folder / "rows"
        backup_path = make_backup_path(table)
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            str(staged_path)
        )
        for name in staged_path.names():
            if name.startswith(f"{partition_col}="):
                _swap_folder(table / name, staged_path / name, backup_path / name)
    return read_table(df.sparkSession, path, df.schema)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch as its own folder, skipping a replayed batch that is already written."""
    table = SharedPath(df.sparkSession, path)
    _publish_batch(df.write, table, "batch=", batch_id)


def append_partitions(
    df: DataFrame, path: str, partition_col: str, batch_id: int
) -> None:
    """Append a micro-batch to a partitioned table exactly once.

    The whole batch is first committed to a hidden folder, then its files are moved into the table.
    A replay after a restart finds that folder and moves any remaining files.
    """
    table = SharedPath(df.sparkSession, path)
    batch_folder = _publish_batch(
        df.write.partitionBy(partition_col), table, "_batches/", batch_id
    )
    move_files(list_data_files(batch_folder), batch_folder, table)


def list_data_files(table: SharedPath) -> dict[str, list[str]]:
    """Return the data file names in each non-empty partition folder."""
    partitions = (
        [name for name in table.names() if "=" in name] if table.exists() else []
    )
    all_files = {folder: (table / folder).names() for folder in partitions}
    data_files = {
        folder: [name for name in names if name[0] not in "._"]
        for folder, names in all_files.items()
    }
    return {folder: names for folder, names in data_files.items() if names}


def move_files(
    files: dict[str, list[str]], source: SharedPath, target: SharedPath
) -> None:
    for folder, names in files.items():
        for name in names:
            (source / f"{folder}/{name}").move_to(target / f"{folder}/{name}")


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [str(path)] if SharedPath(spark, path).exists() else []
    return (
        spark.read.schema(schema).parquet(*paths).selectExpr(*map(quoted, schema.names))
    )


def create_staging_folder(table: SharedPath) -> TemporaryFolder:
    return TemporaryFolder(table.spark, str(table.parent), prefix="_draft")


def make_backup_path(table: SharedPath) -> SharedPath:
    return table.parent / f"{REPLACED_FOLDER}/{table.name}-{uuid4().hex}"


def _publish_batch(
    writer: DataFrameWriter, table: SharedPath, prefix: str, batch_id: int
) -> SharedPath:
    if (table / f"{prefix}{batch_id + 1}").exists():
        raise ValueError(f"{table} is ahead of the stream; was its progress lost?")
    if not (folder := table / f"{prefix}{batch_id}").exists():
        with create_staging_folder(table) as staging_folder:
            writer.parquet(str(staging_folder / "rows"))
            folder.publish_folder(staging_folder / "rows")
    return folder


def _swap_folder(
    folder: SharedPath, staged_path: SharedPath, backup_path: SharedPath
) -> None:
    if folder.exists():
        folder.move_to(backup_path)
    folder.publish_folder(staged_path)
