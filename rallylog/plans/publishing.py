"""End-to-end batch pipelines that turn a folder of CSV exports into analytics tables.

Exports are read and parsed once per run. Each table is fully replaced, so runs are idempotent and
can be retried after an interruption without leaving duplicate rows or partially written tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import has_ids
from rallylog.plans import serves
from rallylog.plans.annotate import flatten_documents, with_running_aces
from rallylog.plans.events import with_documents
from rallylog.plans.outcomes import (
    SERVE_NUMBER_COLUMNS,
    extract_log_outcomes,
    with_indicators,
)
from rallylog.plans.set_scores import SET_FIELDS, overwrite_set_scores, with_fixed_score
from rallylog.schema import (
    MESSAGE_KEY,
    PHYSIO_CALLED,
    POINT_FAULT,
    POINT_LET,
    POINT_SCORED,
)
from rallylog.scratch import resolve_output_folder, stage
from rallylog.sources.exports import records_to_log, read_exports
from rallylog.sources.inputs import Source, export_folder
from rallylog.sources.tables import replace_table


def run_all(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ``serves`` (numbered outcomes) and ``scores`` (overwritten set scores) tables.

    Returns the two tables joined, with one row per outcome.
    """
    fields = (*serves.SERVE_FIELDS, *SET_FIELDS)
    log_df = _parse_exports(spark, source, "event_type", *fields)
    outcomes_df = stage(extract_log_outcomes(log_df, *fields).drop("row_id"))
    tables = _publish_tables(
        resolve_output_folder(spark, output),
        serves=with_indicators(outcomes_df).select(*SERVE_NUMBER_COLUMNS),
        scores=overwrite_set_scores(outcomes_df, *MESSAGE_KEY, "serve_id"),
    )
    flagged_types = [
        F.when(F.col(f"eventElementType_{name}") == 1, name)
        for name in (PHYSIO_CALLED, POINT_FAULT, POINT_LET)
    ]
    joined_df = tables["serves"].join(
        tables["scores"], [*MESSAGE_KEY, "serve_id"], "left"
    )
    return joined_df.select(
        *MESSAGE_KEY,
        "serve_id",
        F.coalesce(*flagged_types, F.lit(POINT_SCORED)).alias("event_type"),
        "serve_number",
        F.col("score_overallSetScore_setsA").alias("setsA"),
        F.col("score_overallSetScore_setsB").alias("setsB"),
    )


def publish_match_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the event, set score, ace, serve and second-serve tables; return totals per match."""
    log_df = _parse_exports(spark, source)
    flagged_serves = serves.flag_second_serves(serves.extract_log_serves(log_df))
    serves_df = stage(serves.with_server_names(flagged_serves, log_df))
    tables = _publish_tables(
        resolve_output_folder(spark, output),
        flat_events=flatten_documents(log_df),
        set_score_repair=with_fixed_score(log_df),
        running_aces=with_running_aces(log_df),
        serves_table=serves_df.select(*serves.SERVES_COLUMNS),
        second_serve_table=serves_df.select(*serves.SECOND_SERVE_COLUMNS),
    )

    def aggregate_by_match(table_name: str, **metrics: Column) -> DataFrame:
        agg_exprs = [column.alias(name) for name, column in metrics.items()]
        return tables[table_name].groupBy("match_id").agg(*agg_exprs)

    totals_dfs = [
        aggregate_by_match("flat_events", events=F.count("*")),
        aggregate_by_match(
            "set_score_repair",
            sets_a=F.max("fixedOverallScore.setsA"),
            sets_b=F.max("fixedOverallScore.setsB"),
        ),
        aggregate_by_match("running_aces", aces=F.max("TotalMatchAces")),
        aggregate_by_match("serves_table", serves=F.count("*")),
        aggregate_by_match("second_serve_table", second_serves=F.sum("SecondServe")),
    ]
    return reduce(
        lambda left, right: left.join(right, "match_id", "left"), totals_dfs
    ).fillna(0)


def _parse_exports(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    """Read export records with valid ids, parse their documents and stage the result."""
    log_df = records_to_log(read_exports(spark, export_folder(spark, source))).where(
        has_ids()
    )
    return stage(with_documents(log_df, *fields))


def _publish_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    return {name: replace_table(df, f"{folder}/{name}") for name, df in tables.items()}
