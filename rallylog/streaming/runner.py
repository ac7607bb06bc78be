"""Run streaming queries with checkpointing.

With ``every=None`` a job processes all available data and returns; with a trigger interval such as
``"10 seconds"`` it runs until stopped. In both modes, progress and state are checkpointed in
``<folder>/progress``, and the next run with the same folder resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rallylog.scratch import scratch_scope, stage
from rallylog.sources.keyed import KeyedTable
from rallylog.sources.tables import append_partitions, read_table

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def append_to_files(
    stream: DataFrame, folder: str, table: str, every: str | None
) -> DataFrame:
    """Append the stream exactly once to Parquet in ``<folder>/<table>`` and return the table."""
    spark = stream.sparkSession
    path = f"{folder}/{table}"
    writer = stream.writeStream.format("parquet").option("path", path)
    _run_query(spark, writer, folder, every)
    return spark.read.schema(stream.schema).parquet(path)


def append_to_partitions(
    stream: DataFrame, folder: str, table: str, every: str | None, partition_col: str
) -> DataFrame:
    """Append the stream exactly once to a partitioned table and return the table.

    Unlike :func:`append_to_files`, this writes no sink metadata log, so files can be compacted.
    """
    path = f"{folder}/{table}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_partitions(batch, path, partition_col, batch_id)

    _run_query(
        stream.sparkSession, stream.writeStream.foreachBatch(write_batch), folder, every
    )
    return read_table(stream.sparkSession, path, stream.schema)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its batch id.

    After a restart the last batch may be replayed with the same id and rows. Each batch is staged
    first, so ``process_batch`` can reuse it without reading and parsing it again.
    """

    def process_staged_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(stage(batch, stream.sparkSession), batch_id)

    writer = stream.writeStream.foreachBatch(process_staged_batch)
    _run_query(stream.sparkSession, writer, folder, every)


def for_each_deduplicated_batch(
    records: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> None:
    """Run :func:`for_each_batch` on deduplicated feed records, however late a redelivery arrives.

    The ``seen`` table stores the arrival time and id of every record. It is sorted by arrival time,
    so each batch scans only the time range it covers.
    """
    key = ["arrival_micros", "record_id"]
    schema = "arrival_micros bigint, record_id bigint"
    seen = KeyedTable(records.sparkSession, f"{folder}/seen", schema, key)

    def process_new_records(batch: DataFrame, batch_id: int) -> None:
        seen_ids = seen.lookup(batch).select("record_id")
        new_records = stage(
            batch.dropDuplicates(["record_id"]).join(seen_ids, "record_id", "left_anti")
        )
        process_batch(new_records.drop("arrival_micros"), batch_id)
        # Update ``seen`` last, so that a replayed batch yields the same new records.
        seen.upsert(new_records, batch_id)

    keyed_records = records.withColumn("arrival_micros", F.unix_micros("arrived_at"))
    for_each_batch(keyed_records, process_new_records, folder, every)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> None:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with _limit_listing_parallelism(spark):
        query = (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism, unless it is already configured.

    By default a stream lists each new file in its own task, which costs more than reading the file.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)
