"""Job registry, keyed by name. Each job is called as ``job(spark, source)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rallylog.models import anomalies, hold, prediction, ratings, strengths, styles
from rallylog.plans import (
    annotate,
    audits,
    corrections,
    deliveries,
    discovery,
    loading,
    matches,
    outcomes,
    physio,
    players,
    points,
    publishing,
    serves,
    set_scores,
    summaries,
    user_log,
    validation,
)
from rallylog.streaming import (
    append,
    compaction,
    monitoring,
    scoreboard,
    sequence_state,
)
from rallylog.streaming import serves as live_serves
from rallylog.streaming import validation as live_validation

_JOB_FUNCTIONS = (
    serves.serves_table,
    serves.second_serve_table,
    serves.score_before_serve,
    serves.enriched_serves,
    serves.recovered_serve_outcomes,
    serves.serve_rule_disagreements,
    annotate.flat_events,
    annotate.running_aces,
    annotate.normalize_quotes,
    annotate.event_neighbours,
    annotate.attach_players,
    set_scores.set_score_repair,
    set_scores.set_score_overwrite,
    set_scores.set_score_audit,
    set_scores.set_score_diagnosis,
    set_scores.finished_sets,
    outcomes.event_indicators,
    outcomes.serve_number,
    outcomes.one_hot_seen_values,
    publishing.run_all,
    publishing.publish_match_tables,
    loading.read_event_csv,
    loading.read_event_csv_typed,
    loading.write_event_csv,
    loading.ingest_new_exports,
    loading.land_raw_events,
    discovery.infer_json_schema,
    discovery.json_schema_from_sample,
    discovery.flatten_seen_fields,
    discovery.schema_drift_report,
    validation.enforce_contract,
    validation.field_rule_violations,
    audits.duplicate_key_report,
    audits.sequence_gaps,
    audits.order_disagreements,
    audits.game_score_audit,
    audits.event_type_pivot,
    audits.event_transitions,
    deliveries.audit_export_deliveries,
    deliveries.corrected_fields,
    corrections.merge_feed_into_log,
    corrections.refresh_serve_numbers,
    matches.match_state_spans,
    matches.match_summary,
    matches.match_results,
    matches.concurrent_matches,
    matches.umpire_challenges,
    user_log.user_log_sequence,
    points.points_table,
    points.games_table,
    points.sets_table,
    points.match_serve_stats,
    points.break_points,
    points.point_streaks,
    points.rolling_momentum,
    physio.physio_call_impact,
    physio.physio_stoppages,
    players.time_between_points,
    players.player_history,
    players.ace_leaderboard,
    players.head_to_head,
    players.serve_speed_stats,
    players.fault_breakdown,
    summaries.approx_serve_durations,
    summaries.approx_active_players,
    summaries.frequent_event_patterns,
    summaries.sample_whole_matches,
    ratings.elo_ratings,
    strengths.player_strengths,
    hold.hold_probability,
    prediction.point_winner_model,
    prediction.match_winner_model,
    styles.player_style_clusters,
    anomalies.suspicious_matches,
    append.stream_land_raw,
    compaction.compact_raw_lake,
    append.stream_flat_events,
    append.stream_set_score_repair,
    live_validation.stream_enforce_contract,
    scoreboard.stream_match_totals,
    scoreboard.stream_live_scoreboard,
    sequence_state.stream_sequence_state,
    live_serves.stream_serves_table,
    monitoring.stream_feed_latency,
    monitoring.stream_feed_sessions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _JOB_FUNCTIONS
}
