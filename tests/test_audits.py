"""Tests for the audits and reporting steps against hand-computed expected rows."""

import json

from courtledger.plans.ingest import pages
from courtledger.plans.quality import consistency, deliveries, report_audits
from courtledger.plans.report import refresh, tables
from tests.compare import to_multiset
from tests.feed import game, item, make_landed_file, line, make_page


def test_score_reconciliation_assigns_first_matching_status_per_side(result_of):
    games = [game(1, scores=(" 9", 8)), game(2, scores=("TBD", 5))]
    lines = [
        line(1, pts=4),
        line(2, pts=5),
        line(2, pts=1, hour=-1),
        line(3, team=14, pts=10),
    ]
    lines += [line(4, 2, pts=3), line(5, 2, team=14, pts=None), line(6, team=17)]
    assert result_of(
        consistency.score_reconciliation, games=games, stat_lines=lines
    ) == to_multiset(
        (1, "home", 1, 9, 9, 0, "match"),
        (1, "visitor", 14, 8, 10, -2, "mismatch"),
        (2, "home", 1, None, 3, None, "no_score"),
        (2, "visitor", 14, 5, None, None, "no_points"),
    )


def test_version_numbers_count_non_metric_changes_but_not_duplicates(result_of):
    lines = [line(1, pts=4)] * 2 + [line(1, pts=4, team=14, hour=1)]
    lines += [line(1, pts=6, reb=None, hour=2), line(1, pts=6, reb=None, hour=3)]
    assert result_of(
        consistency.stat_line_corrections, stat_lines=lines
    ) == to_multiset((1, 3, "pts", 4, 6, 7200), (1, 3, "reb", 0, None, 7200))


def test_versions_of_same_stat_line_are_not_flagged_as_duplicates(result_of):
    lines = [
        line(1, player=7, pts=4),
        line(2, player=7, pts=6),
        line(3),
        line(3, hour=1),
    ]
    lines += [line(4, player=8, pts=None), line(5, player=8, pts=None)]
    assert result_of(
        consistency.duplicate_player_lines, stat_lines=lines
    ) == to_multiset((1, 7, 2, 1, 6, False), (1, 8, 2, 4, 0, True))


def test_settling_delay_uses_utc_date_of_latest_version(result_of):
    games = [
        game(1, hour=11),
        game(2),
        game(2, hour=12),
        game(3, hour=35),
        game(4, hour=240),
    ]
    assert result_of(deliveries.game_settling_delays, games=games) == to_multiset(
        (2023, 0, 1, 0.25), (2023, 1, 2, 0.75), (2023, 10, 1, 1.0)
    )


def test_result_change_is_reported_only_when_existing_winner_changes(result_of):
    scores = [(0, 0), (9, 8), (12, 8), (12, 13), (0, 0)]
    games = [game(1, scores=pair, hour=i**2) for i, pair in enumerate(scores)]
    assert result_of(
        deliveries.game_result_changes, games=games + games[:2]
    ) == to_multiset((1, 4, 1, 14, 5 * 3600), (1, 5, 14, None, 7 * 3600))


def test_games_and_stat_lines_are_matched_per_run(result_of):
    def make_run_file(run_id, *records):
        return make_landed_file(
            run_id, json.dumps([item(record) for record in records])
        )

    game_files = [
        make_run_file(1, game(1), game(2), game(2)),
        make_landed_file(2, None),
    ]
    stat_files = [
        make_run_file(1, line(1), line(2, game_id=None)),
        make_run_file(2, line(3, game_id=2)),
    ]
    assert result_of(
        deliveries.landed_run_coverage, game_files=game_files, stat_files=stat_files
    ) == to_multiset((1, 3, 2, 2, 1), (2, 0, 1, 0, 1))


def test_coverage_gaps_report_every_missing_row_reason(result_of):
    lines = [
        line(1),
        *[line(2, team=17, pts=3)] * 2,
        line(3, 9, pts=None),
        line(4, None, pts=5),
    ]
    assert result_of(
        report_audits.report_coverage_gaps, games=[game(1)], stat_lines=lines
    ) == to_multiset(
        (1, 14, "no_lines", 0, None),
        (1, 17, "team_not_in_game", 2, 6),
        (9, 1, "unknown_game", 1, None),
        (None, 1, "no_game_id", 1, 5),
    )


def test_fanout_is_product_of_side_and_tied_leader_counts(result_of):
    games = [game(1), game(1, scores=(92, 80), hour=1)]
    lines = [line(1, pts=5, reb=1), line(2, ast=0), line(3, team=14), line(3, team=14)]
    actual = result_of(report_audits.report_fanout_audit, games=games, stat_lines=lines)
    assert actual == to_multiset((1, 1, 2, 1, 1, 2, 2, 8))


def test_overcount_includes_duplicates_and_superseded_versions(result_of):
    lines = [line(1, pts=4, reb=1), *[line(1, pts=6, hour=1)] * 2, line(2, team=14)]
    actual = result_of(report_audits.report_overcount, stat_lines=lines)
    assert actual == to_multiset((1, 1, 1, 2, 10, 1, 0, 0))


def test_leader_labels_differ_for_null_names_but_not_empty_names(result_of):
    lines = [line(1, name=(None, "Berg"), pts=1), line(2, name=(None, None), reb=1)]
    lines.append(line(3, name=("", "Roth"), ast=1, blk=1))
    assert result_of(
        report_audits.leader_label_differences, stat_lines=lines
    ) == to_multiset((1, 1, "pts", 1, "Berg"), (1, 1, "reb", 2, ""))


def test_ties_and_duplicates_leave_gaps_in_ranks(result_of):
    lines = [
        *[line(1, pts=9)] * 2,
        line(2, pts=9, reb=None),
        line(3, name=("Al", "berg"), pts=9),
    ]
    lines.append(line(4, name=("Zoe", None), ast=-1))
    assert result_of(tables.player_game_ranks, stat_lines=lines) == to_multiset(
        (1, 1, 1, "Berg", "Ada", 9, 0, 0, 0, 1, 2, 1, 2),
        (1, 1, 2, "Berg", "Ada", 9, None, 0, 0, 1, 5, 1, 2),
        (1, 1, 3, "berg", "Al", 9, 0, 0, 0, 4, 4, 4, 5),
        (1, 1, 4, None, "Zoe", 0, 0, -1, 0, 5, 1, 5, 1),
    )


def test_corrected_report_lists_ties_and_drops_superseded_versions(result_of):
    same_team_game = game(1, visitor_team={"id": "1", "full_name": "Guests"}, hour=1)
    lines = [line(1, pts=50, hour=-1), *[line(1, pts=5, reb=2)] * 2, line(3, team=14)]
    lines.append(line(2, name=(None, "Berg"), pts=5, ast=1, blk=1))
    actual = result_of(
        tables.corrected_match_report, games=[game(1), same_team_game], stat_lines=lines
    )
    leaders = ("Ada Berg", "Berg"), ("Ada Berg",), ("Berg",), ("Berg",)
    assert actual == to_multiset((1, 1, "Team 1", 10, 2, 1, 1, *leaders))


def test_incremental_load_adds_and_removes_rows(result_of):
    games = [game(1), game(1, scores=(90, 81), hour=5000), game(2)]
    lines = [line(1, pts=5), line(1, pts=7, hour=5000), line(2, team=14), line(3, 2)]
    leaders = ["Ada Berg"] * 4
    assert result_of(
        refresh.match_report_changes, games=games, stat_lines=lines
    ) == to_multiset(
        (1, 1, "Team 1", 5, 0, 0, 0, *leaders, -1),
        # The stat line's two versions tie on the other three metrics.
        (1, 1, "Team 1", 12, 0, 0, 0, *leaders, 2**3),
        (1, 14, "Team 14", 0, 0, 0, 0, *leaders, 1),
    )


def test_resume_points_detect_complete_stopped_and_looping_pagination(result_of):
    # The error body is a synthetic stand-in for a message from the feed.
    stat_pages = [
        make_page(1, [{}], next_cursor=9),
        make_page(2, [{}, {}], next_cursor=5, hour=1),
        make_page(3, cursor=5),
        make_page(4, [{}], cursor=9),
        make_page(5, [{}], next_cursor=5, listing=2),
        make_page(6, listing=2, cursor=5, body="Slow down."),
        make_page(7, [{}], next_cursor=5, listing=3),
        make_page(8, [{}, 1], next_cursor=0, listing=3, cursor=5),
        make_page(9, [{}], listing=4, cursor=5),
    ]
    assert result_of(
        pages.page_chain_resume_points, stat_pages=stat_pages
    ) == to_multiset(
        ("stat_pages", 1, "complete", 2, 2, None),
        ("stat_pages", 2, "stopped", 1, 1, 5),
        ("stat_pages", 3, "loop", 2, 2, None),
        ("stat_pages", 4, "stopped", 0, 0, 0),
    )
