"""Test approximate aggregations and sampling against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rallylog.plans.summaries import (
    approx_active_players,
    approx_serve_durations,
    sample_whole_matches,
)
from rallylog.sources.inputs import read_log
from tests.support import (
    make_arrival,
    assert_same_rows,
    format_event_time,
    make_log,
    run_reference_sql,
)

SERVE_DURATIONS_SQL = """SELECT lead(event_type) OVER w AS outcome,
        lead(epoch_ms(event_time)) OVER w - epoch_ms(event_time) AS ms
    FROM result WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
    QUALIFY event_type = 'PointStarted' AND ms >= 0
        AND outcome IN ('PointFault', 'PointLet', 'PointScored')
    ORDER BY ms"""
ARRIVALS_SQL = """SELECT event_time::DATE AS day, [player_a_id, player_b_id] AS ids FROM result
    WHERE is_arrival AND event_time IS NOT NULL"""


def test_approx_percentiles_are_within_rank_tolerance(spark, data):
    durations = defaultdict(list)
    for row in run_reference_sql(data, "log_events", SERVE_DURATIONS_SQL).to_pylist():
        durations[row["outcome"]].append(row["ms"])
    actual = approx_serve_durations(spark, data).collect()
    assert len(actual) == 3 * len(durations) > 0
    for outcome, percentile, serve_count, duration in actual:
        sorted_durations = durations[outcome]
        min_rank = bisect_left(sorted_durations, duration) + 1
        max_rank = bisect_right(sorted_durations, duration)
        tolerance = 0.001 * serve_count + 1
        assert serve_count == len(sorted_durations)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= serve_count * percentile / 100
            <= max_rank + tolerance
        )


def test_active_player_counts_are_exact_at_low_cardinality(spark, data):
    ids_by_day = defaultdict(list)
    for row in run_reference_sql(data, "log_rows", ARRIVALS_SQL).to_pylist():
        ids_by_day[row["day"]] += row["ids"]

    def count_distinct_players(end_date, window_days: int) -> int:
        ids_in_window = [
            ids
            for day, ids in ids_by_day.items()
            if 0 <= (end_date - day).days < window_days
        ]
        return len(set().union(*ids_in_window) - {None})

    expected = [
        (
            day,
            len(ids) // 2,
            count_distinct_players(day, 1),
            count_distinct_players(day, 7),
        )
        for day, ids in ids_by_day.items()
    ]
    assert sorted(approx_active_players(spark, data).collect()) == sorted(expected)


def test_active_player_counts_are_within_tolerance_at_high_cardinality(spark):
    def make_daily_arrivals(day_offset: int) -> list[dict]:
        ids = range(day_offset * 2000, day_offset * 2000 + 6000, 2)
        return [
            make_arrival(
                str(n), str(n + 1), timestamp=format_event_time(day_offset * 86_400)
            )
            for n in ids
        ]

    log = make_log(spark, {0: make_daily_arrivals(0), 1: make_daily_arrivals(1)})
    _, second_day = sorted(approx_active_players(spark, log).collect())
    assert second_day[1:] == pytest.approx((3000, 6000, 8000), rel=0.03)


def test_sample_contains_complete_unmodified_matches(spark, data, tmp_path):
    report_df = sample_whole_matches(spark, data, tmp_path, fraction=0.4)
    log = read_log(spark, data).dropna(subset="match_id")
    row_counts_df = log.groupBy("match_id").agg(F.count("*").alias("total_rows"))
    assert_same_rows(report_df.select(row_counts_df.columns), row_counts_df)
    assert all(
        row.sampled_rows == row.total_rows * row.in_sample
        for row in report_df.collect()
    )
    expected_df = log.join(
        report_df.where("in_sample"), "match_id", "left_semi"
    ).select(log.columns)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/sample"), expected_df)


def test_default_sample_is_ten_percent_and_stable_as_log_grows(spark):
    def sample_match_ids(num_matches: int, seed: int = 0) -> set[int]:
        log = spark.range(num_matches).selectExpr("id AS row_id", "id * 10 AS match_id")
        report_df = sample_whole_matches(spark, log, seed=seed)
        return {row.match_id for row in report_df.where("in_sample").collect()}

    small_sample = sample_match_ids(1000)
    large_sample = sample_match_ids(40_000)
    assert len(large_sample) == pytest.approx(4000, abs=200)
    assert small_sample == {match_id for match_id in large_sample if match_id < 10_000}
    assert small_sample != sample_match_ids(1000, seed=1)
