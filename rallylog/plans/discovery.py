"""Schema inference and drift detection for the JSON documents that the consoles send."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylog.functions.json_text import is_json_object
from rallylog.operators import shapes
from rallylog.operators.flatten import schema_paths
from rallylog.operators.shapes import (
    ARRAY,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    NULL,
    OBJECT,
    STRING,
)
from rallylog.schema import DOCUMENT_SCHEMA, LOG_IDS, PLAY_TYPES
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, read_feed, read_log
from rallylog.sources.tables import replace_table


def infer_json_schema(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Infer the schema of all valid JSON documents and return it as dotted paths with types.

    The schema is also written to the ``document_schema`` table. Use :func:`load_inferred_schema`
    to load it as a ``StructType`` for ``parse_documents``.
    """
    segments = F.transform(
        "steps", lambda name: F.coalesce(F.concat(F.lit("."), name), F.lit("[]"))
    )
    paths = shapes.infer_paths(read_log(spark, source), "match_element")
    schema_df = paths.withColumn("path", F.substr(F.array_join(segments, ""), F.lit(2)))
    stored_df = replace_table(
        schema_df, f"{resolve_output_folder(spark, output)}/document_schema"
    )
    return stored_df.select("path", "data_type")


def load_inferred_schema(spark: SparkSession, output: str) -> StructType:
    """Load the schema that :func:`infer_json_schema` last wrote to ``output``."""
    return shapes.schema_from_paths(spark.read.parquet(f"{output}/document_schema"))


def json_schema_from_sample(
    spark: SparkSession, source: Source, event_types: Sequence[str] = PLAY_TYPES
) -> DataFrame:
    """Return the leaf paths and data types of one sample document per event type.

    The sample is the first valid JSON document whose raw text contains the type name anywhere.
    """
    samples = _select_samples(read_log(spark, source), event_types)
    schema_profile = shapes.take_census(samples, "match_element")
    return shapes.extract_leaves(samples, "match_element", schema_profile).select(
        "event_type",
        shapes.dotted_path().alias("path"),
        F.when(F.col("kind") == NULL, STRING)
        .otherwise(F.col("kind"))
        .alias("data_type"),
        F.col("row_id").alias("sample_row_id"),
    )


def infer_sample_schema(log: DataFrame, event_type: str) -> StructType:
    """Infer the schema of the ``event_type`` sample used by :func:`json_schema_from_sample`."""
    sample = _select_samples(log, [event_type])
    if sample.isEmpty():
        raise LookupError(f"no readable document mentions {event_type}")
    return shapes.infer_schema(sample, "match_element")


def flatten_seen_fields(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Flatten documents without a predefined schema, so that new fields are preserved.

    Returns one row per document and non-null leaf. The wide format, with one column per dotted
    path, is written to the ``wide_events`` table. Arrays are not flattened.
    """
    parsed_df = stage(shapes.pack_variants(read_log(spark, source), "match_element"))
    log, samples = shapes.unpack_variants(parsed_df, "match_element")
    schema_profile = shapes.take_census(samples, "match_element")
    wide_df = shapes.flatten_to_columns(log, "match_element", schema_profile)
    replace_table(wide_df, f"{resolve_output_folder(spark, output)}/wide_events")
    leaves = shapes.extract_leaves(log, "match_element", schema_profile).where(
        F.col("kind") != NULL
    )
    return leaves.select(
        *LOG_IDS,
        shapes.dotted_path().alias("path"),
        shapes.cast_if_kind((STRING,), "string").alias("text_value"),
        shapes.cast_if_kind((BIGINT, DOUBLE), "double").alias("number_value"),
        shapes.cast_if_kind((BOOLEAN,), "boolean").alias("bool_value"),
        F.array_size(shapes.cast_if_kind((ARRAY,), "array<variant>")).alias(
            "array_length"
        ),
    )


def schema_drift_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report undeclared or mistyped fields in the live feed, with counts and first/last seen times."""
    declared_types = {
        ".".join(path): shapes.kind_name(data_type)
        for path, data_type in schema_paths(DOCUMENT_SCHEMA)
    }
    path = shapes.dotted_path()
    actual_type = F.col("kind")

    def is_declared_as(type_name: str) -> Column:
        return path.isin(
            [name for name in declared_types if declared_types[name] == type_name]
        )

    feed = read_feed(spark, source).select(
        "record_id", "match_id", "arrived_at", "match_element"
    )
    fields = shapes.explode_nodes(
        shapes.root_nodes(feed, "match_element"),
        levels=max(len(segments) for segments, _ in schema_paths(DOCUMENT_SCHEMA)),
        only=(F.size("steps") == 0) | is_declared_as(OBJECT),
    )
    matches_schema = (
        (F.size("steps") == 0) | (actual_type == NULL) | is_declared_as(STRING)
    )
    for type_name in (BIGINT, ARRAY, OBJECT):
        matches_schema |= (actual_type == type_name) & is_declared_as(type_name)
    issues = fields.where(~matches_schema).select(
        "record_id",
        "match_id",
        "arrived_at",
        path.alias("path"),
        F.when(path.isin(*declared_types), "mistyped")
        .otherwise("undeclared")
        .alias("issue"),
    )
    distinct_issues = issues.distinct()
    return distinct_issues.groupBy("path", "issue").agg(
        F.count("*").alias("records"),
        F.count_distinct("match_id").alias("matches"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def _select_samples(log: DataFrame, event_types: Sequence[str]) -> DataFrame:
    is_valid_json = is_json_object(F.col("match_element"))
    # Fast path: the first matching row is almost always valid, so no other rows need parsing.
    samples = _find_first_mentions(log, event_types)
    if samples.where(~is_valid_json).isEmpty():
        return samples
    return _find_first_mentions(log.where(is_valid_json), event_types)


def _find_first_mentions(log: DataFrame, event_types: Sequence[str]) -> DataFrame:
    row = F.struct("row_id", "match_element")
    first_row_exprs = [
        F.min(F.when(F.col("match_element").contains(name), row))
        for name in event_types
    ]
    first_row_by_type = F.map_from_arrays(
        F.lit(list(event_types)), F.array(*first_row_exprs)
    )
    aggregated_df = log.agg(first_row_by_type.alias("firsts"))
    samples = aggregated_df.select(F.explode("firsts").alias("event_type", "row"))
    return stage(samples.dropna().select("event_type", "row.*"))
