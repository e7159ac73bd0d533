"""Test the player jobs against hand-computed expected rows."""

from courtledger.plans.players import directory, distributions, history, totals
from tests.compare import to_multiset
from tests.feed import game, line, date_on_day

_ONLY_POINTS = {"reb": None, "ast": None, "blk": None}


def test_directory_picks_most_frequent_spelling_and_breaks_ties_by_sort_order(
    result_of,
):
    lines = [
        line(1, player=7, name=("ADA", "BERG")),
        line(2, player=7, team=14),
        line(3, player=7, team=None),
        line(3, player=7, name=("ADA", "BERG"), hour=-1),
        line(4, player=8, name=("Al", None)),
        line(5, player=8, name=("Zoe", "Roth")),
        line(6, player=9, name=(None, None)),
        line(7) | {"player": None},
    ]
    assert result_of(directory.player_directory, stat_lines=lines) == to_multiset(
        (7, "Ada", "Berg", 2, 3, 2),
        (8, "Zoe", "Roth", 2, 2, 1),
        (9, None, None, 0, 1, 1),
    )


def test_two_lines_in_same_game_count_as_one_appearance(result_of):
    games = [game(1), game(2), game(3), game(4, season=None)]
    lines = [
        line(1, 1, player=7, pts=6, reb=10),
        line(2, 1, player=7, team=14, pts=4, blk=None),
        line(3, 2, player=7, pts=15, reb=10, ast=10),
        line(4, 3, player=7, pts=None, **_ONLY_POINTS),
        line(5, 4, player=7, pts=99),
    ]
    assert result_of(
        totals.player_season_totals, games=games, stat_lines=lines
    ) == to_multiset((2023, 7, 2, 25, 20, 10, 0, 12.5, 15, 2, 1))


def test_top_players_include_ties_at_rank_ten(result_of):
    points = [30, 30, 28, 27, 26, 25, 24, 23, 22, 21, 21, 20, None]
    ranks = [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    lines = [line(player, pts=pts, **_ONLY_POINTS) for player, pts in enumerate(points)]
    assert result_of(
        totals.season_top_players, games=[game(1)], stat_lines=lines
    ) == to_multiset(
        *(
            (2023, "pts", player, points[player], rank)
            for player, rank in enumerate(ranks)
        )
    )


def test_null_player_id_can_rank_first_but_is_excluded_from_output(result_of):
    unknown_player = {"player": {"id": None, "last_name": "Zed", "first_name": None}}
    lines = [
        line(1, 1, player=7, pts=6),
        line(2, 1, player=8, name=("Zoe", "Roth"), pts=2, reb=1),
        line(3, 2, player=7, pts=4),
        line(4, 2, pts=8) | unknown_player,
        line(5, 2, team=14, player=9),
    ]
    assert result_of(totals.player_leader_counts, stat_lines=lines) == to_multiset(
        (1, 7, 2, 1, 1, 2, 2, 0.5),
        (1, 8, 1, 0, 1, 0, 0, 0.25),
        (14, 9, 1, 1, 1, 1, 1, None),
    )


def test_recent_form_uses_five_game_window_and_does_not_flag_tied_highs(result_of):
    games = [game(i, day=day) for i, day in enumerate([0, 0, 3, 4, 10, 11])]
    lines = [
        line(i, i, player=7, pts=pts) for i, pts in enumerate([10, 20, 0, 20, 5, 25])
    ]
    assert result_of(
        history.player_recent_form, games=games, stat_lines=lines
    ) == to_multiset(
        (7, 0, date_on_day(0), 10, 10.0, None, True),
        (7, 1, date_on_day(0), 20, 15.0, 0, True),
        (7, 2, date_on_day(3), 0, 10.0, 3, False),
        (7, 3, date_on_day(4), 20, 12.5, 1, False),
        (7, 4, date_on_day(10), 5, 11.0, 6, False),
        (7, 5, date_on_day(11), 25, 14.0, 1, True),
    )


def test_returning_to_former_team_starts_new_spell(result_of):
    games = [game(i, day=i) for i in range(4)] + [game(4, game_date=None)]
    lines = [line(i, i, team, player=7) for i, team in enumerate([1, 1, 14, 1, 17])]
    assert result_of(
        history.player_team_spells, games=games, stat_lines=lines
    ) == to_multiset(
        (7, 1, 1, date_on_day(0), date_on_day(1), 2, 14),
        (7, 2, 14, date_on_day(2), date_on_day(2), 1, 1),
        (7, 3, 1, date_on_day(3), date_on_day(3), 1, None),
    )


def test_quantiles_per_team_and_overall(result_of):
    lines = [line(pts, pts=pts, **_ONLY_POINTS) for pts in range(1, 101)]
    lines += [line(0, team=14, pts=0, **_ONLY_POINTS)] * 100 + [
        line(200, team=None, pts=999)
    ]
    assert result_of(
        distributions.approx_metric_quantiles, stat_lines=lines
    ) == to_multiset(
        (1, "pts", 100, 1, 50, 90, 99, 100),
        (14, "pts", 100, 0, 0, 0, 0, 0),
        (None, "pts", 200, 0, 0, 80, 98, 100),
    )


def test_player_is_counted_once_per_subtotal(result_of):
    games = [game(1, season=2022), game(2)]
    lines = [
        line(1, 1, player=7),
        line(2, 2, player=7),
        *[line(3, 2, player=8)] * 2,
        line(4, 99),
    ]
    assert result_of(
        distributions.approx_distinct_players, games=games, stat_lines=lines
    ) == to_multiset(
        *((2022, team, 1, 1) for team in (1, None)),
        *((2023, team, 3, 2) for team in (1, None)),
        *((None, team, 4, 2) for team in (1, None)),
    )
