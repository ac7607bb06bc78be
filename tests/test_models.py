"""Validate the models against NumPy references, holdout data and injected anomalies."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rallylog.jobs import JOBS
from rallylog.models import strengths
from rallylog.models.anomalies import suspicious_matches
from rallylog.models.hold import hold_probability
from rallylog.models.prediction import (
    load_model,
    match_winner_model,
    point_winner_model,
)
from rallylog.models.ratings import elo_ratings
from rallylog.models.styles import RATE_COLUMNS, player_style_clusters, with_styles
from rallylog.schema import GAME_POINTS
from tests.support import (
    FAULT,
    LET,
    make_arrival,
    assert_same_rows,
    collect_column,
    make_event,
    format_event_time,
    make_log,
    make_point,
    make_serve,
    run_reference_sql,
)

SERVICE_POINTS_SQL = """SELECT match_id, message_id, serve_number,
        if(scored_by = server_team, 1, 0) AS server_won
    FROM result WHERE event_type = 'PointScored'
        AND server_team IN ('TeamA', 'TeamB') AND scored_by IN ('TeamA', 'TeamB')"""


def make_game_score(points_a: str, points_b: str) -> dict:
    score = {"gameType": "StandardGame", "pointsA": points_a, "pointsB": points_b}
    return {"currentGameScore": score}


def test_elo_ratings(spark, data):
    results_by_week = defaultdict(list)
    for result in run_reference_sql(data, "match_results").to_pylist():
        if finished_at := result["finished_at"]:
            week_start = finished_at.date() - timedelta(days=finished_at.weekday())
            results_by_week[week_start].append(
                (result["winner_id"], result["loser_id"])
            )
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for week, results in sorted(results_by_week.items()):
        gains = [
            32 - 32 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400)) for a, b in results
        ]
        for (winner, loser), gain in zip(results, gains):
            ratings[winner] += gain
            ratings[loser] -= gain
        wins, losses = map(Counter, zip(*results))
        for player, match_count in (wins + losses).items():
            expected[player, week, match_count, wins[player]] = ratings[player]
    actual = elo_ratings(spark, data).collect()
    assert len(actual) == len(expected) > 0
    assert {row[:4]: row.rating for row in actual} == pytest.approx(expected, abs=1e-9)


def fit_strengths_newton(results: list[tuple[str, str]]) -> dict[tuple, float]:
    wins, losses = map(Counter, zip(*results))
    players = sorted(wins | losses)
    design_matrix = np.array(
        [[(p == winner) - (p == loser) for p in players] for winner, loser in results]
    )
    x = np.zeros(len(players))
    for _ in range(30):
        loss_prob = 1 / (1 + np.exp(design_matrix @ x))
        hessian = design_matrix.T @ (
            design_matrix * (loss_prob * (1 - loss_prob))[:, None]
        ) + np.eye(len(players))
        x -= np.linalg.solve(hessian, x - design_matrix.T @ loss_prob)
    return {
        (p, wins[p] + losses[p], wins[p]): np.exp(log_strength)
        for p, log_strength in zip(players, x)
    }


def test_player_strengths(spark, data):
    results = run_reference_sql(data, "match_results").to_pylist()
    expected = fit_strengths_newton(
        [(row["winner_id"], row["loser_id"]) for row in results]
    )
    actual = strengths.player_strengths(spark, data).collect()
    assert {row[:3]: row.strength for row in actual} == pytest.approx(
        expected, rel=2e-7
    )


def test_player_strengths_with_unbeaten_players_and_disconnected_groups(spark):
    results = [
        ("unbeaten", "b"),
        ("unbeaten", "b"),
        ("b", "c"),
        ("c", "b"),
        ("far", "away"),
    ]
    finish_event = make_event("MatchFinished", won="TeamA")
    log_df = make_log(
        spark,
        {
            n: [make_arrival(*players), finish_event]
            for n, players in enumerate(results)
        },
    )
    actual = {
        row[:3]: row.strength
        for row in strengths.player_strengths(spark, log_df).collect()
    }
    assert actual == pytest.approx(fit_strengths_newton(results), rel=2e-7)


def test_hold_probability(spark, data):
    transitions = defaultdict(Counter)
    for row in run_reference_sql(data, "service_moves").to_pylist():
        state = (row["server_points"], row["receiver_points"])
        next_state = (row["server_after"], row["receiver_after"])
        if set(state + next_state) <= set(GAME_POINTS):
            transitions[state][next_state, row["server_won"]] += 1
    hold_probs = defaultdict(float)
    for _, (state, counts) in product(range(500), transitions.items()):
        weighted_probs = [
            n * (won if dest == ("0", "0") else hold_probs[dest])
            for (dest, won), n in counts.items()
        ]
        hold_probs[state] = sum(weighted_probs) / counts.total()
    expected = {
        (*state, counts.total()): hold_probs[state]
        for state, counts in transitions.items()
    }
    actual = hold_probability(spark, data).collect()
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-9)


def test_endless_deuce_has_zero_hold_probability(spark):
    deuce = make_point("TeamB", score=make_game_score("40", "40"))
    advantage = make_point("TeamA", score=make_game_score("AD", "40"))
    probabilities_df = hold_probability(
        spark, make_log(spark, {1: [deuce, advantage, deuce]})
    )
    assert sorted(probabilities_df.collect()) == [
        ("40", "40", 1, 0.0),
        ("AD", "40", 1, 0.0),
    ]


def excess_error(predictions_df, labels_pdf, label_col: str, baseline_key) -> float:
    """Return the holdout MSE minus that of predicting each ``baseline_key`` group's training mean."""
    labels_pdf = labels_pdf.assign(group=baseline_key(labels_pdf))
    is_holdout = labels_pdf.match_id % 5 == 0
    train_means = labels_pdf[~is_holdout].groupby("group")[label_col].mean()
    joined_pdf = (
        predictions_df.toArrow()
        .to_pandas()
        .merge(labels_pdf[is_holdout], how="outer", indicator=True)
    )
    assert (joined_pdf["_merge"] == "both").all()
    assert joined_pdf.probability.between(0, 1).all()
    errors = [
        ((p - joined_pdf[label_col]) ** 2).mean()
        for p in (joined_pdf.probability, joined_pdf.group.map(train_means))
    ]
    return errors[0] - errors[1]


def test_point_model_beats_serve_number_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_pdf = run_reference_sql(
        data_dir, "log_events", SERVICE_POINTS_SQL
    ).to_pandas()
    predictions_df = point_winner_model(spark, data_dir)
    assert (
        excess_error(
            predictions_df, labels_pdf, "server_won", lambda pdf: pdf.serve_number
        )
        < 0
    )


def test_match_model_beats_lead_sign_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    winners_sql = """SELECT match_id, if(won = 'TeamA', 1, 0) AS a_won FROM result
        WHERE won IN ('TeamA', 'TeamB')"""
    leads_pdf = run_reference_sql(data_dir, "rolling_momentum").to_pandas()
    labels_pdf = leads_pdf.merge(
        run_reference_sql(data_dir, "last_finishes", winners_sql).to_pandas()
    )
    predictions_df = match_winner_model(spark, data_dir)
    assert (
        excess_error(
            predictions_df, labels_pdf, "a_won", lambda pdf: np.sign(pdf.lead_a)
        )
        < 0
    )


@pytest.mark.parametrize(
    "model, unaffected", [(point_winner_model, 3), (match_winner_model, 2)]
)
def test_future_events_do_not_leak_into_predictions(spark, tmp_path, model, unaffected):
    opening_events = [
        make_point("TeamA", score=make_game_score("15", "0")),
        FAULT,
        make_point("TeamB", score=make_game_score("15", "15")),
    ]

    def make_match(winner: str, point_type: str) -> list[dict]:
        score = make_game_score(*(("30", "15") if winner == "TeamA" else ("15", "30")))
        closing_events = [make_point(winner, point_type, score=score)] * 3
        return [
            *opening_events,
            *closing_events,
            make_event("MatchFinished", won=winner),
        ]

    a_wins = make_match("TeamA", "Ace")
    b_wins = make_match("TeamB", "DoubleFault")
    predictions_df = model(
        spark, make_log(spark, {1: a_wins, 2: b_wins, 5: a_wins, -10: b_wins}), tmp_path
    )
    distinct_counts_df = (
        predictions_df.groupBy("message_id")
        .agg(F.count_distinct("probability"))
        .orderBy("message_id")
    )
    expected = [1] * unaffected + [2] * (5 - unaffected)
    assert [count for _, count in distinct_counts_df.collect()] == expected
    assert load_model(spark, tmp_path).numClasses == 2


def test_style_clusters_are_near_optimal_and_deterministic(spark):
    rng, matches = Random(3), {}
    for match_id in range(9):
        aces, faults = rng.randrange(20), rng.randrange(30)
        points = [
            make_point("TeamA", "Ace" if n < aces else "Rally")
            for n in range(49 + match_id)
        ]
        matches[match_id] = [
            make_arrival(f"player {match_id}"),
            *points,
            *[{**make_serve(), **FAULT}] * faults,
        ]
    log_df = make_log(spark, matches)
    clusters_df = player_style_clusters(spark, log_df)
    assert_same_rows(clusters_df, player_style_clusters(spark, log_df.repartition(3)))

    rates = np.array(clusters_df.select(*RATE_COLUMNS, "cluster_id").collect())
    scaled_rates = rates[:, [0, 2]] / rates[:, [0, 2]].std(axis=0)

    def compute_inertia(labels: np.ndarray) -> float:
        clusters = [scaled_rates[labels == label] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert len(rates) == 8
    min_inertia = min(
        compute_inertia(np.array(labels)) for labels in product(range(3), repeat=8)
    )
    assert compute_inertia(rates[:, 3]) == pytest.approx(min_inertia)


def test_single_outlier_among_many_players_gets_its_own_cluster(spark):
    rates_df = spark.range(50_000).selectExpr(
        "string(id) AS player_id",
        "id / 1e6 AS ace_rate",
        "id / 2e6 AS double_fault_rate",
        "if(id = 20000, 9e0, 3e-1) AS fault_rate",
    )
    cluster_sizes = collect_column(
        with_styles(rates_df, 3).groupBy("cluster_id").count(), "count", "count"
    )
    assert cluster_sizes == pytest.approx([1, 25_000, 25_000], rel=0.05)


def test_serving_rates(spark, data):
    counts_sql = """SELECT match_id, server_team,
            count(*) FILTER (event_type = 'PointScored') AS points,
            count(*) FILTER (event_type = 'PointScored' AND point_type = 'Ace') AS aces,
            count(*) FILTER (event_type = 'PointScored' AND point_type = 'DoubleFault') AS doubles,
            count(*) FILTER (event_type = 'PointFault') AS faults
        FROM result GROUP BY ALL"""
    team_counts_pdf = run_reference_sql(data, "log_events", counts_sql).to_pandas()
    totals_pdf = (
        team_counts_pdf.merge(run_reference_sql(data, "serving_players").to_pandas())
        .groupby("player_id")
        .sum()
    )
    expected = {
        (player, t.points, t.aces / t.points, t.doubles / t.points, t.faults / t.points)
        for player, t in totals_pdf[totals_pdf.points >= 50].iterrows()
    }
    assert {row[:5] for row in player_style_clusters(spark, data).collect()} == expected


def test_injected_anomalies_rank_first_with_correct_cause(spark):
    def make_match(
        scores=("15", "30", "40", "0"),
        pre_point_events=(make_serve(),),
        interval_seconds=20,
    ) -> list[dict]:
        events = [
            e
            for a in scores * 10
            for e in (
                *pre_point_events,
                make_point("TeamA", score=make_game_score(a, "0")),
            )
        ]
        return [
            {**e, "timestamp": format_event_time(n * interval_seconds)}
            for n, e in enumerate(events)
        ]

    matches = {match_id: make_match() for match_id in range(30)}
    matches[100] = make_match(pre_point_events=(make_serve(), LET))
    matches[101] = make_match(interval_seconds=0.2)
    matches[102] = make_match(scores=("40", "15", "30", "0"))
    ranked_rows = (
        suspicious_matches(spark, make_log(spark, matches)).orderBy("rank").collect()
    )
    assert [row.rank for row in ranked_rows] == list(range(1, 34))
    causes = {row.match_id: row.main_cause for row in ranked_rows[:3]}
    assert causes == {100: "order", 101: "timing", 102: "scoring"}


@pytest.mark.parametrize(
    "job", [name for name in JOBS if ".models." in JOBS[name].__module__]
)
def test_model_results_are_unchanged_when_long_matches_are_segmented(
    spark, messy_data, job, request
):
    unsegmented_result = JOBS[job](spark, messy_data).toArrow()
    request.getfixturevalue("short_segments")
    assert unsegmented_result.num_rows > 0
    assert_same_rows(JOBS[job](spark, messy_data), unsegmented_result)
