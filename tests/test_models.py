"""Test jobs with no SQL equivalent using brute force, synthetic labels and held-out seasons."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from courtledger.plans.models import (
    anomalies,
    home_win,
    identities,
    points_forecast,
    styles,
)
from courtledger.plans.players import distributions
from courtledger.plans.players.crosscheck_sql import EXACT_DISTINCT_PLAYERS
from courtledger.plans.teams import strength
from courtledger.sources.crosscheck_sql import WITH_RECORDS
from tests.compare import to_multiset, rows, run_duckdb
from tests.feed import game, line, table, write_archive
from tests.league import ROLE_STAT_MEANS, TEAMS, generate_league, player_id

_EDGE_CASE_ID = 2**40


def _to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _run_reference_sql(sql: str, archive: str) -> pd.DataFrame:
    return run_duckdb(f"{WITH_RECORDS} {sql}", archive).to_pandas()


def _generate_league_with_edge_cases() -> tuple[list[dict], list[dict]]:
    games, lines = generate_league()
    games += games[-3:] + [
        game(_EDGE_CASE_ID, home=_EDGE_CASE_ID, visitor=-1, season=2024, day=400),
        game(_EDGE_CASE_ID, scores=(0, 0), season=2024, day=400, hour=-1),
        game(_EDGE_CASE_ID + 1, season=2024, game_date=None),
        game(_EDGE_CASE_ID + 2, scores=("88 (OT)", 2**31 - 1), season=2024, day=400),
        game(_EDGE_CASE_ID + 3, season=None, home_team=None),
    ]
    lines += lines[-3:] + [
        line(_EDGE_CASE_ID, _EDGE_CASE_ID, team=None, name=(None, None), pts=-2),
        line(_EDGE_CASE_ID + 1, _EDGE_CASE_ID, pts=None),
        line(_EDGE_CASE_ID + 2, game_id=None),
        line(_EDGE_CASE_ID + 3, _EDGE_CASE_ID) | {"player": None},
        line(_EDGE_CASE_ID + 4, 5, player=player_id(1, 4), pts=2**31 - 1, reb=None),
    ]
    return games, lines


@pytest.fixture(scope="module")
def league_archive(tmp_path_factory) -> str:
    games, lines = _generate_league_with_edge_cases()
    return write_archive(
        tmp_path_factory.mktemp("league"), games=games, stat_lines=lines
    )


@pytest.mark.parametrize("archive", ["league_archive", "sample_archive"])
def test_home_win_model_beats_base_rate_on_held_out_season(spark, request, archive):
    archive_path = request.getfixturevalue(archive)
    actual = _to_pandas(home_win.home_win_model(spark, archive_path))
    home_results = _run_reference_sql(
        "SELECT *, own > other AS won FROM results WHERE venue = 'home'", archive_path
    )
    expected = home_results[
        (home_results.season == 2024) & home_results.game_date.notna()
    ]
    assert sorted(zip(actual.game_id, actual.home_won)) == sorted(
        zip(expected.game_id, expected.won)
    )

    def log_loss(probability):
        return -np.log(np.where(actual.home_won, probability, 1 - probability)).mean()

    assert actual.home_win_probability.between(0, 1, inclusive="neither").all()
    home_win_rate = home_results[home_results.season < 2024].won.mean()
    assert log_loss(actual.home_win_probability) < 0.95 * log_loss(home_win_rate)


@pytest.mark.parametrize("archive", ["league_archive", "sample_archive"])
def test_points_forecast_beats_mean_baseline_on_held_out_season(
    spark, request, archive
):
    archive_path = request.getfixturevalue(archive)
    actual = _to_pandas(points_forecast.player_points_forecast(spark, archive_path))
    labeled = _run_reference_sql("FROM placed_lines", archive_path).dropna(
        subset=["player_id", "pts", "game_date"]
    )
    assert sorted(actual.stat_id) == sorted(labeled[labeled.season == 2024].stat_id)

    assert np.isfinite(actual.predicted_pts).all() and (actual.predicted_pts >= 0).all()
    baseline_mean = labeled[(labeled.season < 2024) & (labeled.pts < 1000)].pts.mean()
    mae = (actual.pts - actual.predicted_pts).abs().mean()
    assert mae < 0.8 * (actual.pts - baseline_mean).abs().mean()


@pytest.mark.parametrize(
    ("predict", "key", "prediction"),
    [
        (home_win.home_win_chances, "game_id", "home_win_probability"),
        (points_forecast.forecast_points, "stat_id", "predicted_pts"),
    ],
)
def test_predictions_have_no_same_day_leakage(spark, predict, key, prediction):
    def get_predictions(games, lines):
        predictions_df = predict(
            table(spark, "games", games), table(spark, "stat_lines", lines)
        )
        return dict(predictions_df.select(key, prediction).collect())

    def swap_scores(row):
        home = "home_team_score"
        visitor = "visitor_team_score"
        return row | {home: row[visitor], visitor: row[home]}

    games, lines = generate_league()
    last_day_ids = {
        row["id"] for row in games if row["game_date"] == games[-1]["game_date"]
    }
    modified_games = [
        swap_scores(row) if row["id"] in last_day_ids else row for row in games
    ]
    modified_lines = [
        row | {"pts": 40} if row["game"]["id"] in last_day_ids else row for row in lines
    ]
    assert get_predictions(modified_games, modified_lines) == pytest.approx(
        get_predictions(games, lines)
    )


def test_training_includes_undated_games_from_earlier_seasons(spark):
    def predict_probability(home_wins):
        scores = [(2, 1)] * home_wins + [(1, 2)] * (10 - home_wins)
        games = [
            game(i, 1, 2, pair, 2023, game_date=None) for i, pair in enumerate(scores)
        ]
        games.append(game(10, season=2024))
        input_dfs = table(spark, "games", games), table(spark, "stat_lines", [])
        return home_win.home_win_chances(*input_dfs).first().home_win_probability

    assert [predict_probability(2), predict_probability(9)] == pytest.approx(
        [0.2, 0.9], abs=0.01
    )


def test_forecasts_scale_linearly_with_points(spark):
    def get_forecasts(factor):
        scaled_lines = [row | {"pts": factor * row["pts"]} for row in lines]
        input_dfs = table(spark, "games", games), table(
            spark, "stat_lines", scaled_lines
        )
        return (
            _to_pandas(points_forecast.forecast_points(*input_dfs))
            .sort_values("stat_id")
            .predicted_pts
        )

    games, lines = generate_league()
    assert get_forecasts(1000).to_numpy() == pytest.approx(
        1000 * get_forecasts(1).to_numpy(), rel=0.01
    )


def test_style_clusters_recover_synthetic_roles(spark, league_archive):
    actual = _to_pandas(styles.player_style_clusters(spark, league_archive))
    expected = {
        tuple(player_id(team, role) for team in TEAMS)
        for role in range(len(ROLE_STAT_MEANS))
    }
    assert {
        tuple(sorted(ids)) for _, ids in actual.groupby("style").player_id
    } == expected


def test_style_clusters_are_compact_and_match_nearest_centroid(spark, sample_archive):
    actual = _to_pandas(
        styles.player_style_clusters(spark, sample_archive)
    ).sort_values("player_id")
    stats = _run_reference_sql(
        "SELECT player_id, pts, reb, ast, blk FROM current_lines", sample_archive
    )
    by_player = stats.dropna().groupby("player_id")
    means = actual.filter(like="mean_")
    assert means.to_numpy() == pytest.approx(
        by_player.mean()[by_player.size() >= 10].to_numpy()
    )

    z_scores = (means - means.mean()) / means.std(ddof=0)
    centroids = z_scores.groupby(actual["style"]).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == actual["style"]).mean() >= 0.95
    assert (
        squared_distances[range(len(actual)), actual["style"]].sum()
        <= 0.4 * (z_scores**2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_players_with_identical_stats_share_a_cluster(spark, kinds):
    lines = [line(i, player=i % 4, pts=i % kinds) for i in range(40)]
    actual = rows(
        styles.cluster_styles(table(spark, "stat_lines", lines)), "mean_pts", "style"
    )
    assert list(actual.values()) == [4 // kinds] * kinds
    assert len({style for _, style in actual}) == kinds


def test_flags_data_entry_errors_but_not_valid_outliers(spark):
    games, lines = generate_league()
    # Inject synthetic errors. Every tenth line belongs to a home team's star player.
    lines[0] |= {"reb": 111}
    lines[10] |= {"pts": 240}
    lines[24] |= {"blk": -1}
    lines.append(line(_EDGE_CASE_ID, game_id=None, ast=90) | {"player": None})
    lines.append(lines[40] | {"pts": 999, "fetched_at": line(0, hour=-1)["fetched_at"]})
    games[3]["home_team_score"] = str(
        int(games[3]["home_team_score"]) + 80 - lines[30]["pts"]
    )
    lines[30] |= {"pts": 80}

    input_dfs = table(spark, "games", games), table(spark, "stat_lines", lines)
    actual = anomalies.detect_anomalies(*input_dfs)
    assert rows(actual, "stat_id", "metric", "reason", "tops_team") == to_multiset(
        (0, "reb", "implausible", True),
        (10, "pts", "exceeds_score", True),
        (24, "blk", "negative", False),
        (_EDGE_CASE_ID, "ast", "implausible", False),
    )


def test_links_reregistered_players_but_not_siblings_or_namesakes(spark):
    games, lines = generate_league()
    star = {"pts": 25, "reb": 9, "ast": 6}
    substitute = {"pts": 1}
    # Player ID -> (expected person ID, name, team, start game ID, exclusive end game ID, stats).
    careers = {
        903: (901, ("Åsa", "Lind-Ek"), 1, 0, 500, star),
        901: (901, (" ASA", "LIND EK "), 1, 600, 1000, star),
        902: (901, ("Åsa", "Lind-Ek"), 1, 1100, 1600, star),
        905: (905, ("Ole", "Nystrom"), 7, 0, 500, star),
        906: (905, ("Ole", "Nystroem"), 7, 600, 1000, star),
        910: (910, ("Bo", "Holm"), 2, 0, 500, star),
        911: (911, ("Eva", "Holm"), 2, 600, 1000, star),
        912: (912, ("Ava", "Holm"), 2, 1100, 1600, star),
        920: (920, ("Kim", "Dahl"), 3, 0, 1000, star),
        921: (921, ("Kim", "Dahl"), 3, 600, 1600, star),
        930: (930, ("Noa", "Falk"), 4, 0, 500, star),
        931: (931, ("Noa", "Falk"), 5, 600, 1000, substitute),
        940: (940, (None, ""), 6, 0, 500, star),
        941: (941, (None, ""), 6, 600, 1000, star),
        950: (950, ("Bo", "Holm"), None, 9000, 9001, {"pts": None}),
    }
    for player, (_, name, team, start_id, end_id, stats) in careers.items():
        for game_id in range(start_id, end_id, 25):
            lines.append(line(len(lines), game_id, team, player, name, **stats))

    input_dfs = table(spark, "games", games), table(spark, "stat_lines", lines)
    league_player_ids = [
        player_id(team, role) for team in TEAMS for role in range(len(ROLE_STAT_MEANS))
    ]
    assert rows(
        identities.resolve_identities(*input_dfs), "player_id", "person_id"
    ) == to_multiset(
        *zip(league_player_ids, league_player_ids),
        *((player, career[0]) for player, career in careers.items()),
    )


def test_identity_resolution_handles_namesakes_misattributed_lines_and_typos(spark):
    games, lines = generate_league()
    games += [game(_EDGE_CASE_ID + day, day=day) for day in range(100)] + [
        game(2 * _EDGE_CASE_ID, day=20)
    ]
    star = {"pts": 25, "reb": 9, "ast": 6}
    substitute = {"pts": 1}
    # Player ID -> (expected person ID, name, team, game days, stats).
    careers = {
        901: (901, ("Ina", "Moe"), 1, range(20), star),
        902: (902, ("Ina", "Moe"), 1, range(25, 60), substitute),
        903: (901, ("Ina", "Moe"), 1, range(30, 50), star),
        911: (911, ("Per", "Aas"), 2, [*range(20), 90], star),
        912: (911, ("Per", "Aas"), 2, range(30, 50), star),
        921: (921, ("Liv", "Ruud"), 3, range(21), star),
        922: (921, ("Liv", "Ruud"), 3, [_EDGE_CASE_ID, *range(21, 40)], star),
        931: (931, ("Tor", "Holmberg"), 4, range(20), star),
        932: (931, ("Tor", "Holmbreg"), 4, range(30, 50), star),
        941: (941, ("Une", "Vik"), 5, range(21), star),
        942: (942, ("Une", "Vik"), 5, range(20, 40), star),
        951: (951, ("Jon", "Eide"), 6, range(0, 60, 2), star),
        952: (952, ("Jon", "Eide"), 6, range(1, 60, 2), star),
        961: (961, ("Siv", "Berge"), 7, range(20), star),
        962: (961, ("Siv", "Berge"), 7, range(30, 60), star),
        963: (963, ("Siv", "Berge"), 7, range(30, 35), star),
    }
    for player, (_, name, team, days, stats) in careers.items():
        for day in days:
            lines.append(
                line(len(lines), _EDGE_CASE_ID + day, team, player, name, **stats)
            )

    input_dfs = table(spark, "games", games), table(spark, "stat_lines", lines)
    actual = identities.resolve_identities(*input_dfs)
    assert rows(
        actual.where("player_id > 900"), "player_id", "person_id"
    ) == to_multiset(*((player, career[0]) for player, career in careers.items()))


def test_high_frequency_name_produces_no_links_or_candidate_pairs(spark):
    games, lines = generate_league()
    lines += [
        line(_EDGE_CASE_ID + i, i % 500, player=_EDGE_CASE_ID + i, pts=9)
        for i in range(50_000)
    ]
    input_dfs = table(spark, "games", games), table(spark, "stat_lines", lines)
    actual = identities.resolve_identities(*input_dfs)
    assert not rows(actual.where("player_id <> person_id"))


def test_strength_ratings_match_direct_linear_solve(spark, awkward_archive):
    results = run_duckdb(
        f"{WITH_RECORDS} FROM results WHERE season IS NOT NULL", awkward_archive
    )
    teams = sorted(set(rows(results, "season", "team_id")))
    matrix = 5.0 * np.eye(len(teams))
    margins = np.zeros(len(teams))
    for result in results.to_pylist():
        team_idx = teams.index((result["season"], result["team_id"]))
        matrix[team_idx, team_idx] += 1
        matrix[team_idx, teams.index((result["season"], result["opponent_id"]))] -= 1
        margins[team_idx] += result["own"] - result["other"]

    actual = sorted(strength.team_strength_ratings(spark, awkward_archive).collect())
    assert [row[:3] for row in actual] == [
        (*t, n - 5) for t, n in zip(teams, matrix.diagonal())
    ]
    expected = 100 + np.linalg.solve(matrix, margins)
    assert [row.rating for row in actual] == pytest.approx(
        expected, rel=1e-12, abs=1e-7
    )


@pytest.mark.parametrize("archive", ["awkward_archive", "sample_archive"])
def test_approx_distinct_players_is_close_to_exact_counts(spark, request, archive):
    archive_path = request.getfixturevalue(archive)
    approx_counts = {
        row[:3]: row[3]
        for row in rows(distributions.approx_distinct_players(spark, archive_path))
    }
    exact_counts = {
        row[:3]: row[3]
        for row in rows(run_duckdb(EXACT_DISTINCT_PLAYERS, archive_path))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize(
    "job",
    [
        home_win.home_win_model,
        points_forecast.player_points_forecast,
        styles.player_style_clusters,
        anomalies.stat_line_anomaly_model,
        identities.player_identity_resolution,
        strength.team_strength_ratings,
        distributions.approx_distinct_players,
    ],
)
def test_returns_no_rows_for_empty_input_and_finite_values_for_edge_cases(
    spark, empty_archive, awkward_archive, job
):
    assert not rows(job(spark, empty_archive))
    values = [value for row in rows(job(spark, awkward_archive)) for value in row]
    assert (
        values
        and np.isfinite([value for value in values if isinstance(value, float)]).all()
    )
