"""Data contract enforcement: row validation, quarantine and field rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import has_ids
from rallylog.operators.documents import (
    inspect_documents,
    parse_documents,
    prune_schema,
)
from rallylog.operators.flatten import schema_paths
from rallylog.operators.projections import with_column_evaluated_once
from rallylog.operators.steps import next_non_null
from rallylog.plans.events import FIELD_PATHS, group_by_match
from rallylog.schema import DOCUMENT_SCHEMA, LOG_IDS, LONG, TEXT
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, read_log, read_rules
from rallylog.sources.tables import replace_table

ACCEPTED = "accepted"


def enforce_contract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate and deduplicate events, quarantine rejected rows, and return each row's verdict.

    The ``accepted`` table holds the latest valid row per message with its parsed document, and can
    be used as the source of other jobs. The ``quarantine`` table holds all other rows with their
    raw text, labelled ``unreadable``, ``null_key``, ``mistyped`` or ``duplicate_key``.
    """
    validated_df = stage(validate_documents(read_log(spark, source)))
    # Shuffle only the ids to find superseded duplicates, which are few and join on a unique id.
    valid_ids = group_by_match(
        validated_df.where(F.col("fault").isNull()).select(*LOG_IDS)
    )
    with_next_df = valid_ids.scan(next_message=next_non_null("message_id")).rows()
    duplicates_df = stage(
        with_next_df.where(F.col("next_message") == F.col("message_id")).select(
            "row_id", F.lit("duplicate_key").alias("repeat")
        )
    )
    classified_df = validated_df.join(duplicates_df, "row_id", "left").withColumn(
        "verdict", F.coalesce("fault", "repeat", F.lit(ACCEPTED))
    )
    folder = resolve_output_folder(spark, output)
    valid_df, rejected_df = split_by_verdict(classified_df, *LOG_IDS)
    accepted_df = replace_table(valid_df, f"{folder}/accepted")
    quarantine_df = replace_table(rejected_df, f"{folder}/quarantine")
    return union_verdicts(accepted_df, quarantine_df, *LOG_IDS)


def validate_documents(df: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and ``fault``, the first row-level validation error."""
    validation_error = (
        F.when(F.col("document").isNull(), "unreadable")
        .when(~has_ids(), "null_key")
        .when(F.col("mistyped"), "mistyped")
    )
    inspected_df = inspect_documents(df, "match_element", DOCUMENT_SCHEMA)
    return inspected_df.withColumn("fault", validation_error).drop("mistyped")


def split_by_verdict(df: DataFrame, *keep_cols: str) -> tuple[DataFrame, DataFrame]:
    """Split by ``verdict`` into accepted rows (parsed documents) and rejected rows (raw text)."""
    is_accepted = F.col("verdict") == ACCEPTED
    return (
        df.where(is_accepted).select(
            *keep_cols, F.col("document").alias("match_element")
        ),
        df.where(~is_accepted).select(*keep_cols, "verdict", "match_element"),
    )


def union_verdicts(
    accepted_df: DataFrame, quarantine_df: DataFrame, *id_cols: str
) -> DataFrame:
    accepted_verdicts_df = accepted_df.select(
        *id_cols, F.lit(ACCEPTED).alias("verdict")
    )
    return accepted_verdicts_df.unionByName(quarantine_df.select(*id_cols, "verdict"))


def field_rule_violations(
    spark: SparkSession, source: Source, rules: Source | None = None
) -> DataFrame:
    """Check every parseable document against the field rules and return one row per violation.

    A rule without an event type applies to all documents. Rules are ignored unless they target a
    declared string or integer field outside the array. A mistyped value counts as missing. The
    rules are configuration and do not grow with the log, so they are broadcast.
    """
    field_types = {
        ".".join(path): data_type for path, data_type in schema_paths(DOCUMENT_SCHEMA)
    }
    integer_paths = [path for path in field_types if field_types[path] == LONG]
    string_paths = [path for path in field_types if field_types[path] == TEXT]
    field_path = F.col("field_path")
    rules_df = read_rules(spark, source if rules is None else rules)
    rules_df = rules_df.where(field_path.isin(integer_paths + string_paths))
    rule_paths = [path for (path,) in rules_df.select(field_path).distinct().collect()]
    paths = [FIELD_PATHS["event_type"], *sorted(rule_paths)]
    rules_df = rules_df.withColumns(
        {
            "slot": F.array_position(F.lit(paths), field_path).cast("int"),
            "is_integer": field_path.isin(integer_paths),
        }
    )

    # Parse only the fields the rules reference. A rule's slot is its field's index in "values".
    log_df = read_log(spark, source).select("row_id", "match_element")
    parsed_df = parse_documents(
        log_df, "match_element", prune_schema(DOCUMENT_SCHEMA, paths)
    )
    values = F.array(*[F.col(f"match_element.{path}").cast("string") for path in paths])
    values_df = with_column_evaluated_once(
        parsed_df.dropna(subset="match_element"), "values", values
    )
    # Join each document to both the global rules (null scope) and the rules for its event type.
    scopes = F.array_distinct(F.array(F.lit(None).cast("string"), F.col("values")[0]))
    checks_df = values_df.select(
        "row_id", "values", F.explode(scopes).alias("scope")
    ).join(F.broadcast(rules_df), F.col("scope").eqNullSafe(F.col("event_type")))

    str_value = F.element_at("values", F.col("slot"))
    int_value = F.when(F.col("is_integer"), str_value).try_cast("bigint")
    is_allowed = F.array_contains("allowed_values", str_value).eqNullSafe(True)
    violation = (
        F.when(str_value.isNull(), F.when(F.col("is_required"), "missing"))
        .when(F.col("allowed_values").isNotNull() & ~is_allowed, "not_allowed")
        .when(
            (int_value < F.col("min_value")) | (int_value > F.col("max_value")),
            "out_of_range",
        )
    )
    return checks_df.where(violation.isNotNull()).select(
        "row_id",
        "rule_id",
        field_path,
        violation.alias("violation"),
        str_value.alias("found_value"),
    )
