"""Tests for serve and set score logic, using small matches with hand-computed results."""

from __future__ import annotations

from collections import Counter

import pytest

from rallylog.plans.outcomes import serve_number
from rallylog.plans.physio import physio_stoppages
from rallylog.plans.points import sets_table
from rallylog.plans.serves import (
    SERVE_FLAGS,
    enriched_serves,
    recovered_serve_outcomes,
    second_serve_table,
    serve_rule_disagreements,
    serves_table,
)
from rallylog.plans.set_scores import (
    finished_sets,
    set_score_diagnosis,
    set_score_overwrite,
    set_score_repair,
)
from tests.support import (
    FAULT,
    LET,
    PHYSIO,
    make_arrival,
    collect_column,
    make_event,
    format_event_time,
    make_log,
    make_point,
    make_serve,
)

TIME_ANNOUNCEMENT_EVENT = make_event("TimeAnnouncement")

# (finished sets, expected repaired score, expected overwritten score), given a reported 9-9.
SET_CASES = [
    ([(3, 6), (2, 6)], (0, 2), (0, 2)),
    ([(6, 3), (4, 6), (7, 6)], (2, 1), (2, 1)),
    ([(6, 6)], (0, 0), (0, 1)),
    ([(None, 6)], (0, 0), (0, 0)),
    ([], (0, 0), (9, 9)),
    (None, (0, 0), (9, 9)),
]


def point_after(sets: list[tuple] | None, reported: tuple[int, int] = (9, 9)) -> dict:
    score = {
        "previousSetsScore": sets and [{"gamesA": a, "gamesB": b} for a, b in sets],
        "overallSetScore": dict(zip(("setsA", "setsB"), reported)),
    }
    return make_point("TeamA", score=score)


def test_repair_and_overwrite_recompute_set_score(spark):
    sets, repaired, overwritten = map(list, zip(*SET_CASES))
    log = make_log(spark, {1: list(map(point_after, sets))})
    assert (
        collect_column(set_score_repair(spark, log), "fixedOverallScore", "row_id")
        == repaired
    )
    scores = set_score_overwrite(spark, log).orderBy("row_id").collect()
    assert [row[-2:] for row in scores] == overwritten


def test_tie_break_determines_winner_of_tied_set(spark):
    tied_set = {"gamesA": 6, "gamesB": 6}
    sets = [{**tied_set, "tieBreakScore": {"pointsA": 7, "pointsB": 5}}, tied_set, None]
    log = make_log(
        spark,
        {1: [make_point("TeamA", score={"previousSetsScore": sets}), point_after([])]},
    )
    assert collect_column(finished_sets(spark, log), "winner", "set_no") == [
        "TeamA",
        None,
        None,
    ]


ONE = [(6, 1)]
TWO = [(6, 1), (4, 6)]
THREE = [(6, 1), (4, 6), (0, 6)]
# Input: finished sets at each point. Expected: (restarts, set number, first message, last message).
SET_LISTS = {
    "absent once": ([None, ONE, None, ONE, TWO], [(0, 1, 1, 2), (0, 2, 3, 5)]),
    "empty in mid-match": (
        [[], ONE, ONE, [], [], ONE, TWO],
        [(0, 1, 1, 2), (0, 2, 3, 7)],
    ),
    "shorter once": ([ONE, TWO, ONE, TWO, TWO, THREE], [(0, 2, 1, 2), (0, 3, 3, 6)]),
    "starts in the third set": ([TWO, TWO, THREE], [(0, 3, 1, 3)]),
    "starts anew": ([[], ONE, ONE, None, [], [], ONE], [(0, 1, 1, 2), (1, 1, 4, 7)]),
}


@pytest.mark.parametrize("case", SET_LISTS)
def test_set_ends_when_finished_set_count_exceeds_previous_max(spark, case):
    set_lists, expected = SET_LISTS[case]
    sets = sets_table(
        spark, make_log(spark, {1: list(map(point_after, set_lists))})
    ).collect()
    assert sorted(row[1:5] for row in sets) == expected
    assert all((row.games_a, row.games_b) == THREE[row.set_no - 1] for row in sets)


def test_regular_matches_have_no_duplicate_sets(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    columns = ("match_id", "set_no", "games_a", "games_b")
    sets = (
        sets_table(spark, data_dir).where("match_id != 9999").select(*columns).collect()
    )
    finished_keys = finished_sets(spark, data_dir).select(*columns[:2]).collect()
    assert Counter(row[:2] for row in sets) <= Counter(finished_keys)
    assert sorted(row[1:] for row in sets if row.match_id == 100013) == [
        (1, 6, 2),
        (2, 6, 3),
    ]


def test_stuck_and_behind_diagnoses_are_ambiguous_after_one_set(spark):
    log = make_log(spark, {1: [point_after(ONE, (0, 0))]})
    assert set_score_diagnosis(spark, log).first().diagnosis == "ambiguous"


def test_diagnosis_classifies_reported_score_errors(spark):
    reported_scores = {
        "correct": (2, 0),
        "stuck": (0, 0),
        "swapped": (0, 2),
        "behind": (1, 0),
        "unexplained": (5, 5),
    }
    sets = [(6, 1), (6, 2)]
    matches = {
        n: [point_after(sets, score)]
        for n, score in enumerate(reported_scores.values())
    }
    diagnosis_df = set_score_diagnosis(spark, make_log(spark, matches))
    assert collect_column(diagnosis_df, "diagnosis", "match_id") == list(
        reported_scores
    )


def test_serve_flags_are_derived_from_adjacent_events(spark):
    cases = [
        ([make_serve(), FAULT], {"PointFault"}),
        ([make_serve(), LET], {"PointLet"}),
        ([make_serve(), make_point("TeamA")], {"TeamA_scored"}),
        ([PHYSIO, make_serve(), make_point("TeamB")], {"PhysioCalled", "TeamB_scored"}),
        ([make_serve(), PHYSIO, make_point("TeamA")], set()),
        ([make_serve(), make_point(None)], set()),
        ([make_serve()], set()),
    ]
    all_events = [event for events, _ in cases for event in events]
    log = make_log(spark, {1: [make_arrival(), *all_events], 2: [FAULT]})
    serves = serves_table(spark, log).orderBy("serveid").collect()
    assert [row.serveid for row in serves] == [1, 2, 3, 4, 5, 6, 7]
    actual_flags = [{name for name in SERVE_FLAGS if row[name]} for row in serves]
    assert actual_flags == [flags for _, flags in cases]


def test_arrival_count_determines_rows_per_serve(spark):
    matches = {
        1: [make_serve()],
        2: [make_arrival(), make_serve("TeamB"), make_arrival("Cy", "Di")],
        3: [make_serve("teamb"), make_arrival()],
    }
    log = make_log(spark, matches)
    serves_df = serves_table(spark, log).select("match_id", "server")
    assert sorted(serves_df.collect()) == [(2, "Bea"), (2, "Di"), (3, "Ann")]
    assert collect_column(enriched_serves(spark, log), "server", "match_id") == [
        None,
        "Di",
        "Ann",
    ]


def test_serves_table_orders_by_console_sequence_number(spark):
    log = make_log(
        spark, {1: [make_arrival(), {**FAULT, "seqNum": 3}, make_serve(seqNum=2)]}
    )
    assert serves_table(spark, log).first().PointFault == 1
    assert enriched_serves(spark, log).first().PointFault == 0


def test_let_resets_second_serve_flag_but_preserves_serve_number(spark):
    log = make_log(
        spark,
        {
            1: [
                make_arrival(),
                make_serve(),
                FAULT,
                make_serve(),
                LET,
                make_serve(),
                make_point("TeamA"),
            ]
        },
    )
    assert collect_column(second_serve_table(spark, log), "SecondServe", "serveid") == [
        0,
        1,
        0,
    ]
    assert collect_column(serve_number(spark, log), "serve_number", "serve_id") == [
        1,
        2,
        2,
    ]
    assert serve_rule_disagreements(spark, log).collect() == [(1, 3, 1, 2, 1, 6)]


def test_serve_number_resets_after_physio_call_and_on_new_match(spark):
    matches = {1: [LET, LET, FAULT, LET, FAULT, FAULT], 2: [FAULT, PHYSIO, FAULT]}
    numbered_df = serve_number(spark, make_log(spark, matches))
    assert collect_column(numbered_df, "serve_number", "match_id", "serve_id") == [
        1,
        1,
        1,
        2,
        2,
        2,
        1,
        2,
        1,
    ]


def test_outcome_recovery_stops_at_next_serve(spark):
    events = [
        make_serve(),
        FAULT,
        make_serve(),
        TIME_ANNOUNCEMENT_EVENT,
        TIME_ANNOUNCEMENT_EVENT,
        make_point("TeamB"),
        make_serve(),
        TIME_ANNOUNCEMENT_EVENT,
        make_serve(),
        LET,
    ]
    outcomes = recovered_serve_outcomes(spark, make_log(spark, {1: events})).drop(
        "match_id"
    )
    assert outcomes.orderBy("message_id").collect() == [
        (1, "direct", 2, "PointFault", None, 0),
        (3, "recovered", 6, "PointScored", "TeamB", 2),
        (7, "lost", None, None, None, None),
        (9, "direct", 10, "PointLet", None, 0),
    ]


def test_treatment_is_attributed_to_latest_preceding_physio_call(spark):
    state = {"state": "MedicalTreatment", "treatmentLocation": "OffCourt"}
    treatment = make_event("MatchStatusUpdate", matchStatus={"matchState": state})
    events = [PHYSIO, PHYSIO, TIME_ANNOUNCEMENT_EVENT, treatment, make_serve(), PHYSIO]
    timestamped_events = [
        {**event, "timestamp": format_event_time(10 * n)}
        for n, event in enumerate(events)
    ]
    calls = physio_stoppages(spark, make_log(spark, {1: timestamped_events})).drop(
        "match_id", "team"
    )
    assert calls.orderBy("message_id").collect() == [
        (1, False, None, 5, 40_000),
        (2, True, "OffCourt", 5, 30_000),
        (6, False, None, None, None),
    ]
