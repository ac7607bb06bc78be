"""Audit delivered CSV exports and the corrections made by scorers."""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rallylog.functions.json_text import is_json_object
from rallylog.functions.play import has_ids
from rallylog.functions.times import utc_date
from rallylog.operators.flatten import schema_paths
from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import previous_row
from rallylog.plans.events import group_by_match, with_documents
from rallylog.schema import DOCUMENT_SCHEMA, MESSAGE_KEY
from rallylog.scratch import scratch_folder, stage
from rallylog.sources.archive import unpack_archive_by_name
from rallylog.sources.exports import (
    FIELDS,
    parse_long,
    compute_file_digests,
    file_name,
    read_exports,
)
from rallylog.sources.inputs import Source, find_archive, read_log

_RECORD_STATUSES = ("rejected", "added", "repeated", "changed")


def audit_export_deliveries(
    spark: SparkSession, source: Source, deliveries: Source | None = None
) -> DataFrame:
    """Count added, repeated, changed and rejected records per export, and flag duplicate files.

    ``source`` is a folder of arbitrarily named exports, and ``deliveries`` is a manifest with the
    ``file_name``, ``file_id`` and ``delivered_at`` of each. An archive needs no manifest. Each
    record is compared with the previous record for the same message, in delivery order.
    """
    folder, manifest = _resolve_folder_and_deliveries(spark, source, deliveries)
    records = read_exports(spark, folder).withColumns(
        {name: parse_long(name) for name in FIELDS[:3]}
    )
    is_valid = (has_ids() & is_json_object(F.col("match_element"))).alias("usable")
    records = stage(
        records.select(file_name("file"), *FIELDS, is_valid).join(manifest, "file_name")
    )
    rejected_df = records.where("NOT usable").select(
        "file_id", F.lit("rejected").alias("fate")
    )
    counts = (
        rejected_df.union(_classify_records(records.where("usable")))
        .groupBy("file_id")
        .agg(
            *[
                F.count_if(F.col("fate") == status).alias(status)
                for status in _RECORD_STATUSES
            ]
        )
    )
    files = _mark_duplicate_files(
        manifest.join(compute_file_digests(spark, folder), "file_name", "left")
    )
    audit_df = files.join(counts, "file_id", "left").fillna(0, _RECORD_STATUSES)
    total = sum(map(F.col, _RECORD_STATUSES)).alias("records")
    return audit_df.select("file_id", "file_name", total, *_RECORD_STATUSES, "copy_of")


def corrected_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Report every declared field that differs between consecutive valid versions of a message.

    Values are compared after parsing, so changes in quoting, field order or whitespace are ignored.
    Completed sets are compared by array position.
    """
    new = F.col("match_element")
    old = F.col("previous.match_element")
    corrections = (
        group_by_match(read_log(spark, source).where(has_ids()))
        .transform(with_documents)
        .where(new.isNotNull())
        .scan(previous=previous_row("message_id", "row_id", "match_element"))
        .where((F.col("previous.message_id") == F.col("message_id")) & (new != old))
    )
    leaf_pairs = F.zip_with(
        F.array(old),
        F.array(new),
        lambda a, b: _pair_leaf_values(DOCUMENT_SCHEMA, F.lit(""), a, b),
    )
    previous_row_id = F.col("previous.row_id").alias("previous_row_id")
    comparison_df = corrections.rows().select(
        *MESSAGE_KEY, "row_id", previous_row_id, F.inline(leaf_pairs[0])
    )
    return comparison_df.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _resolve_folder_and_deliveries(
    spark: SparkSession, source: Source, deliveries: Source | None
) -> tuple[str, DataFrame]:
    columns = ("file_name", "file_id", "delivered_at")
    if (archive := find_archive(spark, source)) is not None:
        name_parts = F.lit("export"), "file_id", utc_date("delivered_at")
        named_files = archive.withColumn(
            "file_name", F.concat(F.concat_ws("-", *name_parts), F.lit(".csv"))
        )
        unpack_archive_by_name(named_files, folder := scratch_folder(spark))
        return folder, named_files.select(*columns)
    if deliveries is None:
        raise ValueError("a folder of exports needs the list of its deliveries")
    if not isinstance(deliveries, DataFrame):
        deliveries = spark.read.parquet(str(deliveries))
    return str(source), deliveries.select(*columns)


def _classify_records(records: DataFrame) -> DataFrame:
    sort_columns = (
        "message_id",
        "delivered_at",
        "file_id",
        "row_index",
        "match_element",
    )
    previous = previous_row("message_id", "match_element")
    status = (
        F.when(~F.col("previous.message_id").eqNullSafe(F.col("message_id")), "added")
        .when(F.col("previous.match_element") == F.col("match_element"), "repeated")
        .otherwise("changed")
    )
    with_previous = Sequences.of(records, "match_id", sort_columns).scan(
        previous=previous
    )
    return with_previous.rows().select("file_id", status)


def _mark_duplicate_files(files: DataFrame) -> DataFrame:
    """Add ``copy_of``, the id of the first file with equal content. Empty files have no digest."""
    files = stage(files.fillna({"digest": ""}))
    first_file_id = F.min(F.struct("delivered_at", "file_id"))["file_id"].alias(
        "original"
    )
    originals = files.groupBy("digest").agg(first_file_id)
    joined_df = Sequences.of(files, "digest", ["file_id"]).join(originals).rows()
    return joined_df.withColumn("copy_of", F.nullif("original", "file_id"))


def _pair_leaf_values(
    schema: StructType, prefix: Column, old: Column, new: Column
) -> Column:
    """Return an array of ``path``, ``old_value`` and ``new_value`` for each leaf of two structs."""
    scalar_pairs, array_pairs = [], []
    for steps, data_type in schema_paths(schema):
        path = F.concat(prefix, F.lit(".".join(steps))).alias("path")
        old_value, new_value = (reduce(getitem, steps, value) for value in (old, new))
        if isinstance(data_type, ArrayType):
            array_pairs.append(
                _pair_array_leaf_values(
                    data_type.elementType, path, old_value, new_value
                )
            )
        elif not isinstance(data_type, StructType):
            old_text = old_value.cast("string")
            new_text = new_value.cast("string")
            scalar_pairs.append(
                F.struct(path, old_text.alias("old_value"), new_text.alias("new_value"))
            )
    return F.concat(F.array(*scalar_pairs), *array_pairs)


def _pair_array_leaf_values(
    schema: StructType, path: Column, old: Column, new: Column
) -> Column:
    def pair_at_index(index: Column) -> Column:
        prefix = F.format_string("%s[%d].", path, index)
        return _pair_leaf_values(
            schema, prefix, F.try_element_at(old, index), F.try_element_at(new, index)
        )

    max_length = F.greatest(F.array_size(old), F.array_size(new), F.lit(1))
    return F.flatten(F.transform(F.sequence(F.lit(1), max_length), pair_at_index))
