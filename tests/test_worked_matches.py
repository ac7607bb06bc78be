"""Test point, game, match and player plans on small logs with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylog import schema
from rallylog.plans import (
    audits,
    matches,
    physio,
    players,
    points,
    serves,
    set_scores,
    validation,
)
from tests.support import (
    FAULT,
    LET,
    PHYSIO,
    START,
    make_arrival,
    make_event,
    make_df,
    format_event_time,
    make_log,
    make_log_from_texts,
    make_point,
    make_serve,
)

SECONDS_PER_DAY = 86_400
MONDAY = date(2025, 1, 6)


def rows(df: DataFrame) -> list[tuple]:
    """Collect sorted rows without ``match_id``, with timestamps as seconds since :data:`START`."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    relative_df = df.withColumns(
        {name: F.unix_seconds(name) - START.timestamp() for name in timestamp_cols}
    )
    return list(map(tuple, relative_df.orderBy(df.columns).drop("match_id").collect()))


def with_timestamp(seconds: float, event: dict) -> dict:
    return {**event, "timestamp": format_event_time(seconds)}


def make_point_with_score(
    winner: str, game_score: str, game_type: str = "StandardGame", server: str = "A"
) -> dict:
    points_a, points_b = game_score.split("-")
    score = {
        "currentGameScore": {
            "gameType": game_type,
            "pointsA": points_a,
            "pointsB": points_b,
        }
    }
    return make_point(f"Team{winner}", server=f"Team{server}", score=score)


def status(state: str | None, umpire_code: str | None = None, **state_fields) -> dict:
    match_status = {
        "matchState": {"state": state, **state_fields},
        "umpireCode": umpire_code,
    }
    return make_event("MatchStatusUpdate", matchStatus=match_status)


def finish(winner: str, reason: str = "Completed") -> dict:
    return make_event("MatchFinished", won=winner, reason=reason)


def make_point_with_sets(*sets: tuple, **score) -> dict:
    previous_sets = [
        {"gamesA": games_a, "gamesB": games_b} for games_a, games_b in sets
    ]
    return make_point("TeamA", score={"previousSetsScore": previous_sets, **score})


def test_points_table_aggregates_events_since_previous_point(spark):
    first_point_events = [
        with_timestamp(0, make_serve()),
        FAULT,
        with_timestamp(9, make_serve()),
        LET,
        make_serve(),
        with_timestamp(21.5, make_point("TeamB")),
    ]
    log = make_log(
        spark,
        {
            1: [
                *first_point_events,
                with_timestamp(40, make_point(None, "ACE")),
                make_serve(),
                FAULT,
            ]
        },
    )
    assert rows(points.points_table(spark, log)) == [
        (1, 6, "TeamA", "TeamB", "Rally", 3, 1, 1, 21_500),
        (2, 7, "TeamA", None, "ACE", 0, 0, 0, None),
    ]


def test_games_table_classifies_holds_breaks_and_tie_breaks_and_skips_unfinished_games(
    spark,
):
    service_hold = [
        make_point_with_score("A", "40-0"),
        make_point_with_score("A", "0-0"),
    ]
    service_break = [
        make_point_with_score("A", "40-0", server="B"),
        make_point_with_score("A", "0-0", "TieBreak", server="B"),
    ]
    tie_break = [
        make_point_with_score("B", "0-6", "TieBreak"),
        make_point_with_score("B", "0-0", server="B"),
    ]
    log = make_log(
        spark,
        {
            1: [
                *service_hold,
                *service_break,
                *tie_break,
                make_point_with_score("A", "15-0"),
            ]
        },
    )
    assert rows(points.games_table(spark, log)) == [
        (1, 2, 2, "TeamA", "TeamA", False, True),
        (2, 4, 2, "TeamB", "TeamA", False, False),
        (3, 6, 2, "TeamA", "TeamB", True, None),
    ]


def test_serve_stats_track_second_serves_across_lets_and_physio_calls(spark):
    earlier_events = [
        make_point("TeamA", "Ace"),
        FAULT,
        PHYSIO,
        make_point("TeamB"),
        make_point("teama", "Ace"),
    ]
    later_events = [
        FAULT,
        LET,
        make_point("TeamA"),
        FAULT,
        make_point("TeamB", "DoubleFault"),
    ]
    stats_df = points.match_serve_stats(
        spark, make_log(spark, {1: earlier_events + later_events})
    )
    assert rows(stats_df) == [("TeamA", 2, 1, 2, 1, 1, 1, 0.5)]


def test_break_points_exclude_deuce_and_tie_breaks(spark):
    game = [
        make_point_with_score("B", "30-40"),
        make_point_with_score("A", "40-40"),
        make_point_with_score("B", "40-AD"),
        make_point_with_score("B", "0-0"),
    ]
    log = make_log(
        spark,
        {
            1: [
                *game,
                make_point_with_score("B", "0-40", "TieBreak"),
                make_point_with_score("B", "0-0"),
            ]
        },
    )
    assert rows(points.break_points(spark, log)) == [("TeamA", 2, 1, 0.5)]


def test_point_streaks_select_earliest_streak_on_tie(spark):
    log = make_log(spark, {1: [make_point(f"Team{side}") for side in "A?ABAA"]})
    assert rows(points.point_streaks(spark, log)) == [
        ("TeamA", 2, 2, 1, 3),
        ("TeamB", 1, 1, 4, 4),
    ]


def test_game_score_audit_detects_missing_and_misattributed_points(spark):
    point_specs = [
        "A 15-0",
        "A 40-0",
        "B 40-15",
        "B 40-30",
        "B 40-40",
        "A 0-0",
        "B 15-0",
    ]
    log = make_log(
        spark, {1: [make_point_with_score(*spec.split()) for spec in point_specs]}
    )
    assert rows(audits.game_score_audit(spark, log)) == [
        (2, "15-0", "TeamA", "40-0"),
        (7, "0-0", "TeamB", "15-0"),
    ]


def test_match_summary_uses_latest_reported_values(spark):
    set_score_events = [
        make_point_with_sets((6, 4), (None, 3), (6, 6)),
        make_point_with_sets(),
    ]
    events = [
        with_timestamp(50, make_arrival()),
        make_arrival("Cy", "Di"),
        *set_score_events,
        with_timestamp(20, finish("TeamB", "Retired")),
    ]
    assert rows(
        matches.match_summary(spark, make_log(spark, {1: events, 2: [LET]}))
    ) == [
        ("Cy", "Di", "TeamB", "Retired", 1, 0, "6-4 ? 6-6", 2, 20, 50),
        (None, None, None, None, 0, 0, None, 0, None, None),
    ]


def test_state_spans_ignore_repeated_and_null_states(spark):
    in_progress_events = [
        with_timestamp(60, status("InProgress")),
        make_point("TeamA"),
        status(None),
        status("InProgress"),
    ]
    log = make_log(
        spark,
        {
            1: [
                *in_progress_events,
                make_point("TeamB"),
                with_timestamp(50, status("Suspended")),
                make_point("TeamA"),
            ]
        },
    )
    assert rows(matches.match_state_spans(spark, log)) == [
        (1, "InProgress", 6, 60, 50, -10_000, 2),
        (6, "Suspended", None, 50, None, None, 1),
    ]


def test_concurrent_matches_use_inclusive_bounds_and_span_midnight(spark):
    intervals = [
        (0, 100),
        (100, SECONDS_PER_DAY + 10),
        (200, 300),
        (SECONDS_PER_DAY + 20, SECONDS_PER_DAY + 10),
    ]
    events_by_match = {
        match_id: [with_timestamp(seconds, LET) for seconds in interval]
        for match_id, interval in enumerate(intervals)
    }
    assert rows(
        matches.concurrent_matches(
            spark, make_log(spark, {**events_by_match, 9: [LET]})
        )
    ) == [
        (MONDAY, 3, 2, 100),
        (date(2025, 1, 7), 1, 2, SECONDS_PER_DAY + 10),
    ]


def test_challenges_are_attributed_to_latest_non_null_umpire(spark):
    challenges = [
        status("ChallengeDecided", won=won) for won in ("Yes", "No", "yes", "Yes")
    ]
    umpire_change_events = [
        status(None, "U1"),
        status(None, "U2"),
        *challenges,
        make_event("UmpireOverrule"),
    ]
    log = make_log(
        spark, {1: umpire_change_events, 2: [status(None, "U1")], 3: challenges}
    )
    assert rows(matches.umpire_challenges(spark, log)) == [
        ("U1", 1, 0, 0, 0, None),
        ("U2", 1, 4, 2, 1, 0.5),
    ]


def test_head_to_head_groups_player_pairs_regardless_of_side(spark):
    events_by_match = {
        1: [
            make_arrival("Bea", "Ann"),
            make_point("TeamA"),
            make_point("TeamA"),
            make_point("TeamB"),
            finish("TeamB"),
        ],
        2: [make_arrival("Ann", "Bea"), finish("TeamB"), finish("TeamA", "Walkover")],
        3: [make_arrival("Ann", "Bea"), make_point("TeamA")],
        4: [make_arrival("Ann", "Ann"), finish("TeamA")],
    }
    assert rows(players.head_to_head(spark, make_log(spark, events_by_match))) == [
        ("Ann", "Bea", 2, 2, 0, 1, 2)
    ]


def test_player_history_creates_new_version_when_name_reverts(spark):
    def make_arrival_with_name(name: str) -> dict:
        event = make_arrival("id", None)
        event["matchStatus"]["teamAPlayer1"] = name
        return event

    names_by_time = {40: "Ann", 10: "Ann", 30: "ann", 20: "Ann"}
    events_by_match = {
        seconds: [with_timestamp(seconds, make_arrival_with_name(name))]
        for seconds, name in names_by_time.items()
    }
    assert rows(
        players.player_history(
            spark,
            make_log(spark, {**events_by_match, 1: [make_arrival_with_name("X")]}),
        )
    ) == [
        ("id", 1, "Ann", None, 10, 30, 2),
        ("id", 2, "ann", None, 30, 40, 1),
        ("id", 3, "Ann", None, 40, None, 1),
    ]


def test_time_between_points_only_counts_pauses_within_a_game(spark):
    def make_pause(
        seconds: int, game_score: str = "15-0", *intervening_events: dict
    ) -> list[dict]:
        return [
            with_timestamp(0, make_point_with_score("A", game_score)),
            *intervening_events,
            with_timestamp(seconds, make_serve()),
        ]

    valid_pauses = [*make_pause(10), *make_pause(25), *make_pause(26), *make_pause(39)]
    log = make_log(
        spark,
        {
            1: [
                make_arrival(),
                *valid_pauses,
                *make_pause(90, "0-0"),
                *make_pause(-1),
                *make_pause(5, "0-15", LET),
            ]
        },
    )
    assert rows(players.time_between_points(spark, log)) == [
        ("Ann", 4, 2, 25_000, 25_000, 39_000)
    ]


def test_ace_leaderboard_assigns_same_rank_to_tied_players(spark):
    aces = [
        with_timestamp(0, make_point("TeamA", "Ace", f"Team{side}")) for side in "AABB"
    ]
    log = make_log(
        spark, {1: [make_arrival(), *aces], 2: [make_arrival("Cy"), aces[0]], 3: aces}
    )
    assert rows(players.ace_leaderboard(spark, log, places=2)) == [
        (MONDAY, "Ann", 2, 1, 1),
        (MONDAY, "Bea", 2, 1, 1),
    ]


def test_serve_speed_stats_ignore_zero_and_null_readings(spark):
    first_serves = [make_serve(serveSpeedKph=speed) for speed in (180, 190.5, 0, None)]
    log = make_log(spark, {1: [make_arrival(), *first_serves, FAULT, make_serve()]})
    assert rows(players.serve_speed_stats(spark, log)) == [
        ("Ann", 1, 4, 2, 185.25, 190.5),
        ("Ann", 2, 1, 0, None, None),
    ]


def test_double_fault_counts_once_with_or_without_second_fault_event(spark):
    net_fault = make_serve(faultType="Net") | FAULT
    out_override = {"faultType": "Out"}
    double_fault = make_point("TeamB", "DoubleFault")
    with_second_fault = [
        make_serve(),
        net_fault,
        make_serve(),
        net_fault | out_override,
        PHYSIO,
        double_fault,
    ]
    without_second_fault = [make_serve(), net_fault, make_serve(), double_fault]
    log = make_log(
        spark,
        {
            1: [
                make_arrival(),
                *with_second_fault,
                *without_second_fault,
                make_serve(),
                net_fault,
                make_serve(),
                LET,
                make_serve(),
            ]
        },
    )
    assert rows(players.fault_breakdown(spark, log)) == [
        ("Ann", 1, 3, 3, 3, 0, 0, 0, 1.0),
        ("Ann", 2, 4, 2, 0, 1, 0, 1, 0.5),
    ]


def test_physio_call_impact_uses_up_to_ten_points_before_and_after(spark):
    points_before_call = [make_point(f"Team{side}") for side in "BB" + "A" * 7 + "BBB"]
    log = make_log(
        spark,
        {
            1: [
                *points_before_call,
                {**PHYSIO, "team": "TeamB"},
                PHYSIO,
                make_point("TeamB"),
            ]
        },
    )
    assert rows(physio.physio_call_impact(spark, log)) == [(13, "TeamB", 10, 3, 1, 1)]


def test_score_before_serve_uses_latest_reported_score(spark):
    point_with_score = make_point_with_sets(
        (6, 2), (6, 6), currentSetScore={"gamesA": 1, "gamesB": 3}
    )
    log = make_log(
        spark, {1: [make_serve(), point_with_score, make_point("TeamB"), make_serve()]}
    )
    assert rows(serves.score_before_serve(spark, log)) == [
        (1, None, "0", "0", 0, 0, 0, 0),
        (4, 2, None, None, 1, 3, 1, 0),
    ]


def test_set_score_audit_does_not_count_missing_score_as_mismatch(spark):
    overall_score = {"overallSetScore": {"setsA": 1, "setsB": 0}}
    events = [
        make_point_with_sets((6, 2), **overall_score),
        make_point_with_sets((6, 2)),
        make_point_with_sets((6, 6), **overall_score),
    ]
    assert rows(set_scores.set_score_audit(spark, make_log(spark, {1: events}))) == [
        (3, 1, 1, 3, 1)
    ]


def test_sequence_gaps_count_missing_and_recoverable_messages(spark):
    message_ids = [2, 2, 3, 6, None, 10**12]
    log = make_df(
        spark,
        [
            (row_id, 1, message_id, None)
            for row_id, message_id in enumerate(message_ids)
        ],
        schema.LOG_SCHEMA,
    )
    feed_rows = [
        (row_id, "s", START, 1, message_id, "")
        for row_id, message_id in enumerate([1, 3, 4, 4])
    ]
    assert rows(
        audits.sequence_gaps(spark, log, make_df(spark, feed_rows, schema.FEED_SCHEMA))
    ) == [
        (4, 5, 2, 1),
        (7, 10**12 - 1, 10**12 - 7, 0),
    ]


def test_duplicate_key_report_counts_null_payload_as_distinct_version(spark):
    messages = [
        (1, "{}"),
        (1, "{}"),
        (2, "{}"),
        (2, "{ }"),
        (2, None),
        (3, "{}"),
        (None, ""),
        (None, ""),
    ]
    log = make_df(
        spark,
        [(row_id, 1, *message) for row_id, message in enumerate(messages)],
        schema.LOG_SCHEMA,
    )
    assert rows(audits.duplicate_key_report(spark, log)) == [
        (1, 2, 1, False, 0, 1),
        (2, 3, 3, True, 2, 4),
    ]


def test_order_disagreements_only_report_relative_order_mismatches(spark):
    log = make_log(
        spark, {1: [make_serve(seqNum=seq_num) for seq_num in (10, None, 30, 20, 30)]}
    )
    assert rows(audits.order_disagreements(spark, log)) == [
        (3, 30, 2, 3),
        (4, 20, 3, 2),
    ]


def test_event_transitions_do_not_cross_match_boundaries(spark):
    log = make_log(spark, {1: [LET, {}, LET, LET, FAULT], 2: [LET, LET]})
    assert rows(audits.event_transitions(spark, log)) == [
        ("PointLet", "PointFault", 1, 1, 0.25),
        ("PointLet", "PointLet", 3, 2, 0.75),
    ]


def test_field_rule_violations_are_reported_per_rule(spark):
    rules = [
        (1, None, "seqNum", True, None, 1, 9),
        (2, "PointLet", "seqNum", False, ["5"], None, None),
        (3, None, "undeclared", True, None, None, None),
    ]
    events = [{**LET, "seqNum": 10}, {**LET, "seqNum": 5}, {**FAULT, "seqNum": "7"}]
    log = make_log_from_texts(spark, [*map(json.dumps, events), None])
    violations_df = validation.field_rule_violations(
        spark, log, make_df(spark, rules, schema.FIELD_RULES_SCHEMA)
    )
    assert rows(violations_df) == [
        (0, 1, "seqNum", "out_of_range", "10"),
        (0, 2, "seqNum", "not_allowed", "10"),
        (2, 1, "seqNum", "missing", None),
    ]
