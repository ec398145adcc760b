"""Every job by name, each a function of (spark, root) returning a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``. Jobs
that store a view, a table or a stream's output write below the session's
shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import (
    catalog_views,
    club_results,
    fixture_history,
    models,
    poll_views,
    previews,
    reconciliation,
    result_messages,
    results_reports,
    results_views,
)
from touchline.streaming import documents, ingest, live, polls, scoreboard

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "total_goals": results_views.run_total_goals,
    "total_goals_full": results_views.run_total_goals_full,
    "home_away_games": results_views.run_home_away_games,
    "home_away_games_full": results_views.run_home_away_games_full,
    "total_hosts": results_views.run_total_hosts,
    "split_historical": results_views.run_split_historical,
    "old_vs_recent": results_views.run_old_vs_recent,
    "dedup_master": results_views.run_dedup_master,
    "results_quality": results_views.run_results_quality,
    "standings": results_reports.run_standings,
    "head_to_head": results_reports.run_head_to_head,
    "team_records": results_reports.run_team_records,
    "rolling_points": results_reports.run_rolling_points,
    "host_advantage": results_reports.run_host_advantage,
    "goals_by_year": results_reports.run_goals_by_year,
    "scoreline_distribution": results_reports.run_scoreline_distribution,
    "approx_frequent_scorelines": results_reports.run_approx_frequent_scorelines,
    "biggest_wins": results_reports.run_biggest_wins,
    "top_scoring_teams": results_reports.run_top_scoring_teams,
    "clean_sheets": results_reports.run_clean_sheets,
    "goal_difference_ranking": results_reports.run_goal_difference_ranking,
    "goals_rollup": results_reports.run_goals_rollup,
    "first_meetings": results_reports.run_first_meetings,
    "unbeaten_runs": results_reports.run_unbeaten_runs,
    "name_variants": results_reports.run_name_variants,
    "approx_distinct_opponents": results_reports.run_approx_distinct_opponents,
    "approx_distinct_teams_per_year": results_reports.run_approx_distinct_teams_per_year,
    "load_snapshots": poll_views.run_load_snapshots,
    "snapshot_status": poll_views.run_snapshot_status,
    "match_series": poll_views.run_match_series,
    "collect_series": poll_views.run_collect_series,
    "prepare_deltas": poll_views.run_prepare_deltas,
    "prepare_deltas_restart": poll_views.run_prepare_deltas_restart,
    "wide_stats": poll_views.run_wide_stats,
    "final_match_stats": poll_views.run_final_match_stats,
    "team_match_stats": poll_views.run_team_match_stats,
    "approx_stat_quantiles": poll_views.run_approx_stat_quantiles,
    "counter_corrections": poll_views.run_counter_corrections,
    "possession_check": poll_views.run_possession_check,
    "rolling_shots": poll_views.run_rolling_shots,
    "snapshot_gaps": poll_views.run_snapshot_gaps,
    "repoll_changes": poll_views.run_repoll_changes,
    "publish_stats": poll_views.run_publish_stats,
    "fixture_catalog": catalog_views.run_fixture_catalog,
    "catalog_upsert": catalog_views.run_catalog_upsert,
    "upcoming_fixtures": catalog_views.run_upcoming_fixtures,
    "catalog_round_summary": catalog_views.run_catalog_round_summary,
    "league_standings": catalog_views.run_league_standings,
    "catalog_with_final_stats": catalog_views.run_catalog_with_final_stats,
    "fixture_history": fixture_history.run_fixture_history,
    "club_results": club_results.run_club_results,
    "fixture_previews": previews.run_fixture_previews,
    "team_form_by_tournament": previews.run_team_form_by_tournament,
    "title_chances": previews.run_title_chances,
    "view_documents": documents.run_view_documents,
    "reconcile_results": reconciliation.run_reconcile_results,
    "live_scoreboard": scoreboard.run_live_scoreboard,
    "live_match_totals": live.run_live_match_totals,
    "live_match_totals_exclusive": live.run_live_match_totals_exclusive,
    "sequence_events": live.run_sequence_events,
    "late_message_audit": live.run_late_message_audit,
    "card_alerts": live.run_card_alerts,
    "hopping_totals": live.run_hopping_totals,
    "minute_bins": live.run_minute_bins,
    "tumbling_totals": live.run_tumbling_totals,
    "live_match_state": live.run_live_match_state,
    "dedup_stat_messages": live.run_dedup_stat_messages,
    "message_sessions": live.run_message_sessions,
    "stat_message_quarantine": live.run_stat_message_quarantine,
    "decode_results": result_messages.run_decode_results,
    "result_quarantine": result_messages.run_result_quarantine,
    "dedup_result_messages": result_messages.run_dedup_result_messages,
    "publish_results": result_messages.run_publish_results,
    "ingest_results": ingest.run_ingest_results,
    "live_total_goals": ingest.run_live_total_goals,
    "live_home_away_games": ingest.run_live_home_away_games,
    "live_total_hosts": ingest.run_live_total_hosts,
    "stream_polls_to_deltas": polls.run_stream_polls_to_deltas,
    "replay_match_statistics": polls.run_replay_match_statistics,
    "team_strength_fit": models.run_team_strength_fit,
    "outcome_from_stats": models.run_outcome_from_stats,
    "goals_forecast": models.run_goals_forecast,
    "possession_swings": poll_views.run_possession_swings,
}
