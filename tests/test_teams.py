"""Test the team jobs against hand-computed expected rows."""

from datetime import date

import pytest

from courtledger.plans.teams import elo, schedule, standings, summaries
from tests.compare import to_multiset
from tests.feed import game, line, date_on_day

_GAMES_WITHOUT_WINNER = [
    game(90, scores=(80, 80)),
    game(91, scores=("88 (OT)", 80)),
    game(92, scores=(5, -1)),
    game(93, home=1, visitor=" 01"),
    game(94, hour=-1),
    game(94, scores=(0, 0)),
]


def test_teams_tied_on_win_rate_and_margin_share_a_rank(result_of):
    games = [game(1, 1, 2, (90, 80)), game(2, 3, 4, (50, 60)), game(3, 5, 6, (71, 70))]
    assert result_of(
        standings.season_standings, games=games + _GAMES_WITHOUT_WINNER
    ) == to_multiset(
        (2023, 1, 1, 0, 90, 80, 1.0, 1),
        (2023, 4, 1, 0, 60, 50, 1.0, 1),
        (2023, 5, 1, 0, 71, 70, 1.0, 3),
        (2023, 6, 0, 1, 70, 71, 0.0, 4),
        (2023, 2, 0, 1, 80, 90, 0.0, 5),
        (2023, 3, 0, 1, 50, 60, 0.0, 5),
    )


def test_head_to_head_orders_team_ids_numerically_and_null_dates_first(result_of):
    games = [
        game(1, 10, 9, (90, 80), day=5),
        game(2, 9, 10, (70, 68), day=5, season=None),
        game(3, 10, 9, (61, 60), game_date=None),
    ]
    actual = result_of(
        standings.head_to_head_records, games=games + _GAMES_WITHOUT_WINNER
    )
    assert actual == to_multiset((9, 10, 1, 2, -9, 2, 9))


def test_venue_subtotals_average_over_team_games(result_of):
    games = [game(1, 1, 2, (90, 80)), game(2, 1, 2, (70, 74)), game(3, 2, 1, (50, 47))]
    assert result_of(
        standings.home_away_splits, games=games + _GAMES_WITHOUT_WINNER
    ) == to_multiset(
        (2023, 1, "home", 2, 1, 80.0, 3.0),
        (2023, 2, "home", 1, 1, 50.0, 3.0),
        (2023, 1, "visitor", 1, 0, 47.0, -3.0),
        (2023, 2, "visitor", 2, 1, 77.0, -3.0),
        *((season, None, "home", 3, 2, 70.0, 3.0) for season in (2023, None)),
        *((season, None, "visitor", 3, 1, 67.0, -3.0) for season in (2023, None)),
    )


def test_game_without_winner_does_not_break_streak(result_of):
    games = [
        game(5, day=-1),
        game(2, 14, 1, (1, 2), day=1),
        game(3, scores=(1, 2), day=1),
    ]
    assert result_of(
        standings.team_streaks, games=games + _GAMES_WITHOUT_WINNER
    ) == to_multiset(
        (2023, 1, 5, 2, "win", 2),
        (2023, 1, 3, 3, "loss", 1),
        (2023, 14, 5, 2, "loss", 2),
        (2023, 14, 3, 3, "win", 1),
    )


def test_team_name_history_has_one_row_per_spelling(result_of):
    def make_game(game_id, team_name, **overrides):
        home_team = {"id": " 1", "full_name": team_name}
        return game(game_id, home_team=home_team, visitor_team=None, **overrides)

    games = [
        make_game(1, "Owls"),
        make_game(1, "Owls", hour=1),
        make_game(2, "Owls", day=4),
        make_game(3, None),
    ]
    games.append(make_game(2, "OWLS", game_date=None, hour=-1))
    teams = [{"id": 1, "full_name": "Owls"}]
    assert result_of(
        summaries.team_name_history, games=games, teams=teams
    ) == to_multiset(
        (1, "Owls", 2, date_on_day(0), date_on_day(4), True),
        (1, "OWLS", 1, None, None, False),
    )


def test_matchup_difference_is_null_unless_both_teams_have_values(result_of):
    lines = [
        line(1, pts=5, blk=2),
        line(2, pts=4),
        line(3, team=14, pts=7, reb=3, blk=None),
    ]
    lines.append(line(4, team=17, pts=50))
    games = [game(1), game(2, season=None), game(3, visitor=1)]
    assert result_of(
        summaries.game_matchup_sheet, games=games, stat_lines=lines
    ) == to_multiset(
        (1, 2023, 1, 14, 2, 1, 2, -3, 0, None),
        (2, None, 1, 14, 0, 0, None, None, None, None),
    )


def test_season_leaders_are_ranked_by_total_then_last_name_then_id(result_of):
    lines = [
        line(1, 1, player=7, name=("Zoe", "Roth"), pts=6, reb=2, blk=None),
        line(2, 2, player=7, name=("Zoe", "Roth"), pts=6, reb=2, blk=None),
        line(3, 1, player=9, pts=10, reb=4, blk=-1),
        line(4, 1, player=8, blk=None),
    ]
    actual = result_of(
        summaries.team_season_report, games=[game(1), game(2)], stat_lines=lines
    )
    assert actual == to_multiset((2023, 1, 2, 22, 8, 0, -1, 7, 9, 8, 9))


def test_schedule_groups_are_connected_components_per_season(result_of):
    games = [
        game(1, 30, 4),
        game(2, 4, 30),
        game(3, 30, 100, (0, 0)),
        game(4, 7, 8),
        game(5, 9, 9),
    ]
    assert result_of(
        schedule.schedule_groups, games=[*games, game(6, 8, 30, season=2022)]
    ) == to_multiset(
        (2023, 4, 4, 3, 1),
        (2023, 30, 4, 3, 2),
        (2023, 100, 4, 3, 1),
        (2023, 7, 7, 2, 1),
        (2023, 8, 7, 2, 1),
        (2022, 8, 8, 2, 1),
        (2022, 30, 8, 2, 1),
    )


def test_elo_ratings_carry_over_between_months(result_of):
    games = [
        game(1, 1, 2),
        game(2, 1, 2, day=20),
        game(3, 3, 1, day=21),
        game(4, 2, 3, day=90),
    ]
    actual = {
        row[:3]: row[3]
        for row in result_of(elo.team_elo_ratings, games=games + _GAMES_WITHOUT_WINNER)
    }
    # Rating differences of 64, 32 and 93.11 give win probabilities of 0.59108, 0.54592 and 0.63088.
    expected = {
        (1, date(2023, 10, 1), 1): 1532,
        (2, date(2023, 10, 1), 1): 1468,
        (1, date(2023, 11, 1), 2): 1527.616,
        (2, date(2023, 11, 1), 1): 1441.829,
        (3, date(2023, 11, 1), 1): 1534.939,
        (2, date(2024, 1, 1), 1): 1482.205,
        (3, date(2024, 1, 1), 1): 1494.563,
    }
    assert actual == pytest.approx(expected, abs=0.002)
