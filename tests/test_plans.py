"""Physical plan regression tests for scalability: scans, shuffles, pruning and pushdown."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest

from rallylog.jobs import JOBS
from rallylog.operators.segments import SEGMENT_ROWS_SETTING
from tests.support import setting

ROW_WISE_JOBS = [
    "flat_events",
    "set_score_repair",
    "set_score_overwrite",
    "normalize_quotes",
]
PER_MATCH_JOBS = [
    "running_aces",
    "serve_number",
    "event_neighbours",
    "attach_players",
    "enriched_serves",
    "order_disagreements",
    "points_table",
    "games_table",
    "sets_table",
    "point_streaks",
    "physio_call_impact",
    "match_summary",
    "match_state_spans",
]


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain_job(job: str, source: Path = data_root / "sf0.01") -> str:
        with (
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
            setting(spark, "spark.sql.maxMetadataStringLength", 1000),
        ):
            JOBS[job](spark, str(source)).explain()
        return capsys.readouterr().out

    return explain_job


def count_scans_and_shuffles(plan_text: str) -> tuple[int, int]:
    for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan_text
    return plan_text.count("FileScan"), plan_text.count("- Exchange")


@pytest.mark.parametrize("job", ROW_WISE_JOBS)
def test_row_wise_jobs_do_not_shuffle(plan, job):
    assert count_scans_and_shuffles(plan(job)) == (1, 0)


@pytest.mark.parametrize("job", PER_MATCH_JOBS)
def test_deduplication_windows_and_aggregation_share_one_shuffle(plan, job):
    assert count_scans_and_shuffles(plan(job)) == (1, 1)


@pytest.mark.parametrize("job", ["serves_table", "second_serve_table"])
def test_arrivals_join_does_not_reshuffle_serves(plan, job):
    assert count_scans_and_shuffles(plan(job)) == (2, 2)


@pytest.mark.parametrize(
    "job, shuffles",
    [("match_results", 1), ("umpire_challenges", 2), ("ace_leaderboard", 3)],
)
def test_rare_event_jobs_use_one_scan_and_one_shuffle_by_match(plan, job, shuffles):
    assert count_scans_and_shuffles(plan(job)) == (1, shuffles)


@pytest.mark.parametrize("job", ["player_history", "elo_ratings", "player_strengths"])
def test_multi_pass_jobs_start_with_single_log_scan(spark, data_root, capsys, job):
    def explain_and_stop(df):
        df.explain()
        raise InterruptedError

    with patch(f"{JOBS[job].__module__}.stage", explain_and_stop), pytest.raises(
        InterruptedError
    ):
        JOBS[job](spark, str(data_root / "sf0.01"))
    assert count_scans_and_shuffles(capsys.readouterr().out) in [(1, 1), (1, 2)]


def test_plan_does_not_depend_on_file_size(plan, data_root):
    assert count_scans_and_shuffles(plan("flat_events", data_root / "sf0.1")) == (1, 0)


def test_only_referenced_fields_are_parsed(plan):
    assert "StructField(pointType" in plan("running_aces")
    assert "scoredBy" not in plan("running_aces")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    gaps_plan = plan("sequence_gaps")
    assert "match_element" not in gaps_plan
    assert "PushedFilters: [IsNotNull(match_id), IsNotNull(message_id)]" in gaps_plan
    assert "StringContains(match_element,PointScored)" in plan("set_score_overwrite")


def test_typed_table_scan_uses_nested_schema_pruning(spark, plan, data_root, tmp_path):
    JOBS["enforce_contract"](spark, str(data_root / "sf0.001"), str(tmp_path))
    plan_text = plan("break_points", tmp_path / "accepted")
    assert "details:struct<scoredBy:string>" in plan_text
    assert "from_json" not in plan_text
    assert "matchStatus" not in plan_text


def test_long_match_is_excluded_from_shuffle_by_match(spark, plan):
    with setting(spark, SEGMENT_ROWS_SETTING, 1500):
        plan_text = plan("running_aces")
    assert "Not(EqualTo(match_id,9999))" in plan_text
    assert "direct_shuffle_partition_id(_segment" in plan_text
