"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet instead of being held by executors, so they outlive the loss of any
executor, and the optimizer knows their true size when it picks a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rallylog.files import SharedPath, TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder that all executors can access for the lifetime of the application."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return str(folder)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder."""
    return scratch_folder(spark) if output is None else str(output)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` and read them back to truncate lineage, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    return _stage_to_folder(scratch_folder(spark), rows, spark)


class IterationCheckpointer:
    """Checkpoints the state of a loop, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._latest: SharedPath | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_path = self._latest
        self._latest = SharedPath(spark, scratch_folder(spark))
        staged_df = _stage_to_folder(str(self._latest), rows, spark)
        if previous_path is not None:
            previous_path.remove()
        return staged_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove all scratch folders created inside the block on exit."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _stage_to_folder(folder: str, rows: DataFrame, spark: SparkSession) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
    )
