"""Generate a synthetic league with fixed team and player strengths that a model can learn."""

from itertools import count

import numpy as np

from tests.feed import game, line

TEAMS = range(1, 25)
SEASONS = (2022, 2023, 2024)
MATCH_DAYS = 45

# Mean points, rebounds, assists and blocks for each of a team's five player roles.
ROLE_STAT_MEANS = [
    (24, 3, 2, 0.1),
    (9, 2, 9, 0.1),
    (8, 13, 1, 0.6),
    (5, 5, 1, 3.5),
    (2, 1, 0.5, 0.1),
]


def player_id(team: int, role: int) -> int:
    """Return the id of the player with ``role`` on ``team``."""
    return 10 * team + role


def generate_league() -> tuple[list[dict], list[dict]]:
    """Generate game and stat line records for three seasons."""
    rng = np.random.default_rng(0)
    games, lines, line_ids = [], [], count()
    for season in SEASONS:
        for match_day in range(MATCH_DAYS):
            for teams in rng.permutation(TEAMS).reshape(-1, 2).tolist():
                game_id, day = len(games), 365 * (season - 2023) + 3 * match_day
                box_scores = [
                    list(_generate_team_stat_lines(rng, line_ids, game_id, team))
                    for team in teams
                ]
                scores = [
                    sum(row["pts"] for row in box_score) for box_score in box_scores
                ]
                games.append(game(game_id, *teams, scores, season, day))
                lines += box_scores[0] + box_scores[1]
    return games, lines


def _generate_team_stat_lines(rng, line_ids, game_id, team):
    for role, (mean_points, *other_means) in enumerate(ROLE_STAT_MEANS):
        values = rng.poisson([mean_points * (0.7 + team / 40), *other_means]).tolist()
        metrics = dict(zip(("pts", "reb", "ast", "blk"), values))
        name = f"Player{role}", f"Family{team}"
        yield line(
            next(line_ids), game_id, team, player_id(team, role), name, **metrics
        )
