"""Repair and audit set scores, which many consoles report as stuck, swapped or one set behind.

The list of finished sets in the same document is reliable, so the score is recomputed from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import is_type, struct_with_message_id
from rallylog.functions.scores import (
    has_sets,
    corrected_set_score,
    recount_sets,
    set_winner,
)
from rallylog.operators.documents import prefilter_by_keywords
from rallylog.plans.events import (
    get_field,
    read_match_events,
    with_documents,
    extract_fields,
)
from rallylog.schema import LOG_IDS, POINT_SCORED, TEAMS
from rallylog.sources.inputs import Source, read_log

SET_FIELDS = ("sets", "reported_sets")


def set_score_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reported and recomputed set scores for every log row.

    Tied sets count for neither team, and the score is 0-0 if no set has finished. Use
    :func:`with_fixed_score` to get the same recomputed score with the full document.
    """
    return compare_set_scores(read_log(spark, source), *LOG_IDS)


def with_fixed_score(df: DataFrame, *fields: str) -> DataFrame:
    """Parse the documents, pruned to ``fields`` if given, and add ``fixedOverallScore``."""
    parsed_df = with_documents(df, *fields)
    return parsed_df.withColumn("fixedOverallScore", recount_sets(get_field("sets")))


def compare_set_scores(df: DataFrame, *id_cols: str) -> DataFrame:
    """Apply :func:`set_score_repair` logic to any batch or stream with a ``match_element``."""
    reported = get_field("reported_sets")
    return with_fixed_score(df, *SET_FIELDS).select(
        *id_cols,
        reported["setsA"].alias("reported_setsA"),
        reported["setsB"].alias("reported_setsB"),
        "fixedOverallScore",
    )


def set_score_overwrite(spark: SparkSession, source: Source) -> DataFrame:
    """Return scored points, recomputing the set score wherever finished sets are listed.

    Unlike :func:`set_score_repair`, this awards tied sets to team B and keeps the reported
    score until the first set ends. :func:`set_score_audit` shows where that matters.
    """
    candidates_df = prefilter_by_keywords(
        read_log(spark, source), "match_element", POINT_SCORED
    )
    return overwrite_set_scores(extract_fields(candidates_df, *SET_FIELDS), *LOG_IDS)


def overwrite_set_scores(df: DataFrame, *id_cols: str) -> DataFrame:
    """Apply :func:`set_score_overwrite` logic to a DataFrame that has :data:`SET_FIELDS`."""
    score = corrected_set_score(F.col("sets"), F.col("reported_sets"))
    return df.where(is_type(POINT_SCORED)).select(
        *id_cols,
        F.col("sets").alias("score_previousSetsScore"),
        score["setsA"].alias("score_overallSetScore_setsA"),
        score["setsB"].alias("score_overallSetScore_setsB"),
    )


def set_score_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing and incorrect set scores per match, and find the first incorrect message.

    ``with_level_set`` counts points that list a tied set, on which the two repair methods disagree.
    """
    reported = F.col("reported_sets")
    expected = recount_sets(F.col("sets"))
    is_missing = reported["setsA"].isNull() | reported["setsB"].isNull()
    is_mismatch = (reported["setsA"] != expected["setsA"]) | (
        reported["setsB"] != expected["setsB"]
    )
    has_tied_set = F.exists(
        "sets", lambda set_score: set_score["gamesA"] == set_score["gamesB"]
    )
    points = read_match_events(spark, source, *SET_FIELDS).where(is_type(POINT_SCORED))
    flagged_points = points.with_columns(is_wrong=~is_missing & is_mismatch)
    return flagged_points.aggregate(
        points=F.count("*"),
        unreported=F.count_if(is_missing),
        wrong=F.count_if("is_wrong"),
        first_wrong_message_id=F.min(F.when(F.col("is_wrong"), F.col("message_id"))),
        with_level_set=F.count_if(has_tied_set),
    ).rows()


def set_score_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Classify the defect in each match's reported set score, so that the console can be fixed.

    A point is ``checked`` if it reports a score and lists finished sets that all have a winner, by
    games or by tie-break. It counts towards every category it matches: ``correct``, ``stuck`` at
    0-0, ``swapped`` between the teams, or one set ``behind``. The diagnosis is the most frequent
    category. It is ``unexplained`` unless that covers over half of the checked points, and
    ``ambiguous`` if several categories tie, as stuck and behind do until a second set has ended.
    """
    winners = F.col("winners")
    reported = F.col("reported_sets")

    def count_sets_won(set_winners: Column) -> list[Column]:
        return [
            F.array_size(set_winners) - F.array_size(F.array_remove(set_winners, team))
            for team in TEAMS
        ]

    expected_scores = {
        "correct": count_sets_won(winners),
        "stuck": [0, 0],
        "swapped": count_sets_won(winners)[::-1],
        "behind": count_sets_won(F.slice(winners, 1, F.array_size(winners) - 1)),
    }
    category_counts = {
        name: F.count_if((reported["setsA"] == a) & (reported["setsB"] == b))
        for name, (a, b) in expected_scores.items()
    }
    is_reported = reported["setsA"].isNotNull() & reported["setsB"].isNotNull()
    matches = (
        read_match_events(spark, source, *SET_FIELDS)
        .where(is_type(POINT_SCORED) & has_sets(F.col("sets")) & is_reported)
        .with_columns(winners=F.transform("sets", set_winner))
        .where(F.forall(winners, F.isnotnull))
        .aggregate(checked=F.count("*"), **category_counts)
    )
    max_count = F.greatest(*category_counts)
    top_categories = F.array_compact(
        F.array(*[F.when(F.col(name) == max_count, name) for name in category_counts])
    )
    best_category = F.when(F.size(top_categories) == 1, top_categories[0]).otherwise(
        "ambiguous"
    )
    diagnosis = F.when(2 * max_count > F.col("checked"), best_category).otherwise(
        "unexplained"
    )
    return matches.rows().withColumn("diagnosis", diagnosis)


def finished_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per match and finished set. The tie-break decides sets tied on games."""
    matches_df = (
        read_match_events(spark, source, "sets").aggregate(sets=final_sets()).rows()
    )
    set_score = F.col("played")
    return matches_df.select(
        "match_id", F.posexplode("sets").alias("index", "played")
    ).select(
        "match_id",
        (F.col("index") + 1).alias("set_no"),
        set_score["gamesA"].alias("games_a"),
        set_score["gamesB"].alias("games_b"),
        set_score["tieBreakScore"]["pointsA"].alias("tie_break_a"),
        set_score["tieBreakScore"]["pointsB"].alias("tie_break_b"),
        set_winner(set_score).alias("winner"),
    )


def final_sets() -> Column:
    """Return an aggregate for the latest non-empty ``sets`` among a match's scored points."""
    return F.max(
        struct_with_message_id(is_type(POINT_SCORED) & has_sets(F.col("sets")), "sets")
    )["sets"]
