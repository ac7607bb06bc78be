"""Tables with one row per outcome: a fault, a let, a scored point or a physio call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import has_ids, is_type, next_serve_number
from rallylog.operators.documents import prefilter_by_keywords
from rallylog.operators.indicators import (
    indicator_array,
    one_hot,
    collect_distinct_values,
)
from rallylog.operators.sequences import Sequences
from rallylog.operators.steps import row_number
from rallylog.plans.events import group_by_match, last_deciding_type, extract_fields
from rallylog.schema import MESSAGE_KEY, OUTCOME_TYPES, TEAMS
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.inputs import Source, read_log
from rallylog.sources.tables import replace_table

# Indicator columns are named after the document's fields.
_ONE_HOT_PREFIXES = {"event_type": "eventElementType", "scored_by": "details_scoredBy"}

SERVE_NUMBER_COLUMNS = (
    *MESSAGE_KEY,
    "server_team",
    "eventElementType_PhysioCalled",
    "serve_id",
    "serve_number",
    "eventElementType_PointFault",
    "eventElementType_PointLet",
    "details_scoredBy_TeamA",
    "details_scoredBy_TeamB",
)


def event_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per outcome, numbered within its match, with type and scorer one-hot encoded.

    Duplicate rows are kept, and a physio call gets a ``serve_id`` like any other outcome.
    """
    return serve_number(spark, source).drop("serve_number")


def serve_number(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outcomes with each serve marked first or second; a let keeps the serve number."""
    outcomes = extract_log_outcomes(read_log(spark, source), "server_team", "scored_by")
    return with_indicators(outcomes).select(*SERVE_NUMBER_COLUMNS)


def one_hot_seen_values(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """One-hot encode the outcome type and scorer using the distinct values in the data.

    Misspelled values are treated as separate categories. The indicators are returned as arrays in
    category order, and written as named columns to the ``indicators`` table.
    """
    parsed_df = _parse_outcome_rows(read_log(spark, source), "scored_by")
    outcomes = stage(
        parsed_df.select("row_id", *_ONE_HOT_PREFIXES).withColumnsRenamed(
            _ONE_HOT_PREFIXES
        )
    )
    categories = collect_distinct_values(outcomes, list(_ONE_HOT_PREFIXES.values()))
    replace_table(
        one_hot(outcomes, categories),
        f"{resolve_output_folder(spark, output)}/indicators",
    )
    indicator_cols = [
        indicator_array(column, values) for column, values in categories.items()
    ]
    return outcomes.select("row_id", *indicator_cols).toDF(
        "row_id", "type_flags", "scored_by_flags"
    )


def extract_log_outcomes(log: DataFrame, *fields: str) -> DataFrame:
    """Extract the outcome rows that have both ids and number them within each match."""
    matches = group_by_match(log.where(has_ids()))
    return number_outcomes(
        matches.transform(lambda rows: _parse_outcome_rows(rows, *fields))
    )


def number_outcomes(events: Sequences) -> DataFrame:
    """Filter ``events`` to outcomes and add ``serve_id`` and ``serve_number``."""
    outcomes = events.where(is_type(*OUTCOME_TYPES))
    numbered_df = outcomes.scan(
        serve_id=row_number(), decided_by=last_deciding_type()
    ).rows()
    return numbered_df.withColumn(
        "serve_number", next_serve_number(F.col("decided_by"))
    ).drop("decided_by")


def with_indicators(outcomes: DataFrame) -> DataFrame:
    """Add an indicator column for every outcome type and team, even if absent from the data."""
    categories = {
        _ONE_HOT_PREFIXES["event_type"]: OUTCOME_TYPES,
        _ONE_HOT_PREFIXES["scored_by"]: TEAMS,
    }
    return one_hot(outcomes.withColumnsRenamed(_ONE_HOT_PREFIXES), categories)


def _parse_outcome_rows(log: DataFrame, *fields: str) -> DataFrame:
    candidates = prefilter_by_keywords(log, "match_element", *OUTCOME_TYPES)
    return extract_fields(candidates, *fields).where(is_type(*OUTCOME_TYPES))
