"""Each job against its DuckDB reference SQL, on the small folder and on the odd-rows folder."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same
from conftest import data_root

CASES = [
    ("plans.catalog", "league_dimension_job", "LEAGUE_DIMENSION_SQL", None),
    ("plans.catalog", "provider_league_list_job", "PROVIDER_LEAGUE_LIST_SQL", None),
    ("plans.catalog", "team_alias_map_job", "TEAM_ALIAS_MAP_SQL", None),
    ("plans.catalog", "team_name_resolution_job", "TEAM_NAME_RESOLUTION_SQL", None),
    ("plans.catalog", "unknown_league_report_job", "UNKNOWN_LEAGUE_REPORT_SQL", None),
    ("plans.seasons", "season_code_normalize_job", "SEASON_CODE_NORMALIZE_SQL", None),
    ("plans.seasons", "kickoff_normalize_job", "KICKOFF_NORMALIZE_SQL", None),
    ("plans.seasons", "season_completeness_job", "SEASON_COMPLETENESS_SQL", None),
    ("plans.results", "match_results_table_job", "MATCH_RESULTS_TABLE_SQL", None),
    ("plans.results", "home_advantage_job", "HOME_ADVANTAGE_SQL", None),
    ("plans.results", "home_advantage_by_league_season_job", "HOME_ADVANTAGE_BY_LEAGUE_SEASON_SQL", None),
    ("plans.results", "odds_margin_job", "ODDS_MARGIN_SQL", None),
    ("plans.elo", "elo_by_date_job", "ELO_BY_DATE_SQL", None),
    ("plans.elo", "elo_team_history_job", "ELO_TEAM_HISTORY_SQL", None),
    ("plans.elo", "elo_rolling_mean_job", "ELO_ROLLING_MEAN_SQL", None),
    ("plans.elo", "top_teams_elo_job", "TOP_TEAMS_ELO_SQL", None),
    ("plans.elo", "pre_match_elo_job", "PRE_MATCH_ELO_SQL", None),
    ("plans.schedules", "xg_schedule_job", "XG_SCHEDULE_SQL", None),
    ("plans.schedules", "scores_schedule_job", "SCORES_SCHEDULE_SQL", None),
    ("plans.schedules", "sports_schedule_job", "SPORTS_SCHEDULE_SQL", None),
    ("plans.schedules", "events_schedule_job", "EVENTS_SCHEDULE_SQL", None),
    ("plans.schedules", "reference_schedule_job", "REFERENCE_SCHEDULE_SQL", None),
    ("plans.schedules", "xg_seasons_job", "XG_SEASONS_SQL", None),
    ("plans.schedules", "scores_seasons_job", "SCORES_SEASONS_SQL", None),
    ("plans.schedules", "team_xg_table_job", "TEAM_XG_TABLE_SQL", None),
    ("plans.schedules", "cross_provider_games_job", "CROSS_PROVIDER_GAMES_SQL", None),
    ("plans.xg", "xg_shot_events_job", "XG_SHOT_EVENTS_SQL", None),
    ("plans.xg", "xg_team_match_stats_job", "XG_TEAM_MATCH_STATS_SQL", None),
    ("plans.xg", "player_season_minutes_job", "PLAYER_SEASON_MINUTES_SQL", None),
    ("plans.events", "raw_event_snapshots_job", "RAW_EVENT_SNAPSHOTS_SQL", None),
    ("plans.events", "team_event_summary_job", "TEAM_EVENT_SUMMARY_SQL", None),
    ("plans.events", "match_event_table_job", "MATCH_EVENT_TABLE_SQL", None),
    ("plans.events", "match_player_directory_job", "MATCH_PLAYER_DIRECTORY_SQL", None),
    ("plans.events", "event_poll_changes_job", "EVENT_POLL_CHANGES_SQL", None),
    ("plans.pressing", "event_pressing_stats_job", "EVENT_PRESSING_STATS_SQL", None),
    ("streaming.jobs", "live_event_feed", "LIVE_EVENT_FEED_SQL", None),
    ("streaming.jobs", "incremental_fixture_refresh", "INCREMENTAL_FIXTURE_REFRESH_SQL", None),
    ("plans.pages", "page_triage_job", "PAGE_TRIAGE_SQL", None),
    ("plans.pages", "stale_payloads_job", "STALE_PAYLOADS_SQL", None),
    ("plans.ratings", "rating_versions_job", "RATING_VERSIONS_SQL", None),
    ("plans.ratings", "squad_lists_job", "SQUAD_LISTS_SQL", None),
    ("plans.ratings", "player_ratings_job", "PLAYER_RATINGS_SQL", None),
    ("plans.ratings", "latest_version_ratings_job", "LATEST_VERSION_RATINGS_SQL", None),
    ("plans.ratings", "rating_transfers_job", "RATING_TRANSFERS_SQL", None),
    ("plans.ratings", "team_rating_summary_job", "TEAM_RATING_SUMMARY_SQL", None),
    ("plans.standings", "scores_league_table_job", "SCORES_LEAGUE_TABLE_SQL", None),
    ("plans.standings", "results_league_table_job", "RESULTS_LEAGUE_TABLE_SQL", None),
    ("plans.standings", "reference_team_season_stats_job", "REFERENCE_TEAM_SEASON_STATS_SQL", None),
    ("plans.standings", "reference_team_match_logs_job", "REFERENCE_TEAM_MATCH_LOGS_SQL", None),
    ("plans.standings", "reference_seasons_job", "REFERENCE_SEASONS_SQL", None),
    ("plans.standings", "reference_leagues_job", "REFERENCE_LEAGUES_SQL", None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql,columns", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, folder, module, job, sql, columns):
    root = os.path.join(data_root(), folder)
    mod = importlib.import_module("pitchframe." + module)
    assert_same(getattr(mod, job)(spark, root), getattr(mod, sql), root, columns)
