"""Cross-check every job expressible in SQL against its DuckDB reference query."""

import pytest

from courtledger.operators.joins import BROADCAST_BYTES_KEY
from courtledger.plans.ingest import (
    backfill,
    consolidation,
    extraction,
    files,
    pages,
    upserts,
)
from courtledger.plans.ingest import crosscheck_sql as ingest_sql
from courtledger.plans.players import crosscheck_sql as players_sql
from courtledger.plans.players import directory, distributions, history, totals
from courtledger.plans.quality import (
    consistency,
    deliveries,
    documents,
    report_audits,
    validation,
)
from courtledger.plans.quality import crosscheck_sql as quality_sql
from courtledger.plans.report import crosscheck_sql as report_sql
from courtledger.plans.report import publish, refresh, sql_views, tables
from courtledger.plans.teams import crosscheck_sql as teams_sql
from courtledger.plans.teams import elo, schedule, standings, summaries
from courtledger.streaming import crosscheck_sql as streaming_sql
from courtledger.streaming import live_health, live_pages, live_report, live_totals
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    tables.match_report: report_sql.FEATURED_REPORT,
    publish.match_report_csv: report_sql.REPORT_FROM_FILES,
    publish.match_report_sql_csv: report_sql.REPORT_FROM_FILES_WITH_STRICT_LABELS,
    publish.pages_to_match_report: report_sql.REPORT_FROM_PAGES,
    publish.all_teams_match_report: report_sql.ALL_TEAMS_REPORT,
    publish.match_report_csv_read_back: report_sql.FEATURED_REPORT_READ_BACK,
    publish.match_report_preview: report_sql.REPORT_PREVIEW,
    refresh.match_report_incremental_refresh: report_sql.REFRESHED_REPORT,
    refresh.match_report_changes: report_sql.REPORT_CHANGES,
    sql_views.sql_match_report: report_sql.ALL_TEAMS_REPORT_WITH_STRICT_LABELS,
    tables.corrected_match_report: report_sql.CORRECTED_REPORT,
    tables.game_sides: report_sql.GAME_SIDES,
    tables.team_game_totals: report_sql.TEAM_GAME_TOTALS,
    tables.player_game_ranks: report_sql.PLAYER_GAME_RANKS,
    tables.game_leaders: report_sql.GAME_LEADERS,
    tables.leader_board: report_sql.LEADER_BOARD,
    extraction.extract_season_feed: ingest_sql.EXTRACTED_ITEMS,
    extraction.featured_team_ids: ingest_sql.FEATURED_TEAM_IDS,
    extraction.season_games_of_teams: ingest_sql.SEASON_GAMES,
    extraction.stat_lines_of_selected_games: ingest_sql.SEASON_STAT_LINES,
    pages.game_pages_load: ingest_sql.PAGE_GAMES,
    pages.stat_pages_load: ingest_sql.PAGE_STAT_LINES,
    pages.page_chain_resume_points: ingest_sql.LISTING_PROGRESS,
    files.game_files_flatten: ingest_sql.FILE_GAMES,
    files.stat_files_flatten: ingest_sql.FILE_STAT_LINES,
    backfill.season_feed_backfill: ingest_sql.SEASON_CONTROL_TOTALS,
    consolidation.feed_consolidation: ingest_sql.CONSOLIDATED_GAMES,
    upserts.games_upsert: ingest_sql.CURRENT_GAMES,
    upserts.stat_lines_upsert: ingest_sql.CURRENT_STAT_LINES,
    documents.raw_document_audit: quality_sql.DOCUMENT_STATUSES,
    documents.page_field_inventory: quality_sql.FIELD_INVENTORY,
    validation.games_validation: quality_sql.GAME_RULE_VIOLATIONS,
    validation.stat_lines_validation: quality_sql.LINE_RULE_VIOLATIONS,
    report_audits.report_coverage_gaps: quality_sql.COVERAGE_GAPS,
    report_audits.report_fanout_audit: quality_sql.REPORT_FANOUT,
    report_audits.report_overcount: quality_sql.REPORT_OVERCOUNT,
    report_audits.leader_label_differences: quality_sql.LABEL_DIFFERENCES,
    consistency.score_reconciliation: quality_sql.SCORE_RECONCILIATION,
    consistency.stat_line_corrections: quality_sql.METRIC_REVISIONS,
    consistency.duplicate_player_lines: quality_sql.DUPLICATE_ENTRIES,
    deliveries.game_settling_delays: quality_sql.SETTLING_DELAYS,
    deliveries.game_result_changes: quality_sql.RESULT_CHANGES,
    deliveries.landed_run_coverage: quality_sql.RUN_COVERAGE,
    standings.season_standings: teams_sql.STANDINGS,
    standings.head_to_head_records: teams_sql.HEAD_TO_HEAD,
    standings.home_away_splits: teams_sql.VENUE_SPLITS,
    standings.team_streaks: teams_sql.STREAKS,
    summaries.team_name_history: teams_sql.NAME_HISTORY,
    summaries.game_matchup_sheet: teams_sql.MATCHUP_SHEET,
    summaries.team_season_report: teams_sql.SEASON_REPORT,
    schedule.schedule_groups: teams_sql.SCHEDULE_GROUPS,
    elo.team_elo_ratings: teams_sql.ELO_RATINGS,
    directory.player_directory: players_sql.DIRECTORY,
    totals.player_season_totals: players_sql.SEASON_TOTALS,
    totals.season_top_players: players_sql.TOP_PLAYERS,
    totals.player_leader_counts: players_sql.LEADER_COUNTS,
    history.player_recent_form: players_sql.RECENT_FORM,
    history.player_team_spells: players_sql.TEAM_SPELLS,
    distributions.approx_metric_quantiles: players_sql.METRIC_QUANTILES,
    live_pages.stream_stat_pages_ingest: streaming_sql.NEWEST_PAGE_LINES,
    live_totals.stream_team_game_totals: streaming_sql.LIVE_TEAM_TOTALS,
    live_totals.stream_season_standings: streaming_sql.LIVE_STANDINGS,
    live_report.stream_game_leaders: streaming_sql.LIVE_LEADERS,
    live_report.stream_match_report: streaming_sql.LIVE_REPORT,
    live_health.stream_hourly_feed_health: streaming_sql.HOURLY_HEALTH,
}

SKEW_HANDLING_JOBS = [
    tables.corrected_match_report,
    tables.player_game_ranks,
    tables.game_leaders,
    tables.leader_board,
    report_audits.report_fanout_audit,
    consistency.score_reconciliation,
    consistency.stat_line_corrections,
    deliveries.game_result_changes,
    pages.page_chain_resume_points,
    sql_views.sql_match_report,
    live_report.stream_match_report,
    standings.season_standings,
    standings.team_streaks,
    totals.player_leader_counts,
    history.player_recent_form,
    history.player_team_spells,
    distributions.approx_metric_quantiles,
    elo.team_elo_ratings,
]

BROADCAST_JOBS = [
    tables.leader_board,
    extraction.stat_lines_of_selected_games,
    validation.stat_lines_validation,
    live_totals.stream_team_game_totals,
]


@pytest.mark.parametrize(
    "archive", ["sample_archive", "awkward_archive", "empty_archive"]
)
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, archive):
    archive_dir = request.getfixturevalue(archive)
    assert_matches_sql(job(spark, archive_dir), SQL_BY_JOB[job], archive_dir)


@pytest.mark.parametrize("job", SKEW_HANDLING_JOBS)
def test_job_matches_reference_sql_with_skewed_keys(
    spark, crowded, awkward_archive, job
):
    assert_matches_sql(job(spark, awkward_archive), SQL_BY_JOB[job], awkward_archive)


@pytest.mark.parametrize("job", BROADCAST_JOBS)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, crowded, settings, awkward_archive, job
):
    with settings(
        {BROADCAST_BYTES_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_matches_sql(
            job(spark, awkward_archive), SQL_BY_JOB[job], awkward_archive
        )
