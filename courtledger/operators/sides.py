"""Unpivot the home and visitor columns of games into one row per side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.text import score_from_text
from courtledger.operators.records import VENUES

SIDE_KEYS = ["game_id", "team_id"]
SIDE_COLUMNS = [*SIDE_KEYS, "team_name", "team_score"]

# A game has a winner if it has two different teams and two different, non-negative scores.
IS_DECIDED = """
    home_team_id <> visitor_team_id AND home_points <> visitor_points
    AND home_points >= 0 AND visitor_points >= 0
"""


def unpivot_sides(games: DataFrame, *keep: str) -> DataFrame:
    """Unpivot flattened games to each side's venue, team and raw score, dropping null team ids."""
    side_structs = [
        F.struct(
            F.lit(venue).alias("venue"),
            F.col(f"{venue}_team_id").alias("team_id"),
            F.col(f"{venue}_team_name").alias("team_name"),
            F.col(f"{venue}_team_score").alias("team_score"),
        )
        for venue in VENUES
    ]
    return games.select("game_id", *keep, F.inline(F.array(*side_structs))).filter(
        "team_id IS NOT NULL"
    )


def get_distinct_sides(games: DataFrame) -> DataFrame:
    """Return the distinct sides of flattened games, with a row per score or team name variant."""
    return unpivot_sides(games).select(*SIDE_COLUMNS).distinct()


def with_points(games: DataFrame) -> DataFrame:
    """Parse the scores of flattened games into numeric ``home_points`` and ``visitor_points``."""
    return games.withColumns(
        {
            f"{venue}_points": score_from_text(F.col(f"{venue}_team_score"))
            for venue in VENUES
        }
    )


def get_team_results(games: DataFrame, *keep: str) -> DataFrame:
    """Return each team's opponent, points, margin and win flag for every decided flattened game."""
    side_structs = [
        F.struct(
            F.lit(venue).alias("venue"),
            F.col(f"{venue}_team_id").alias("team_id"),
            F.col(f"{opponent_venue}_team_id").alias("opponent_id"),
            F.col(f"{venue}_points").alias("points_for"),
            F.col(f"{opponent_venue}_points").alias("points_against"),
        )
        for venue, opponent_venue in (VENUES, VENUES[::-1])
    ]
    rows = (
        with_points(games)
        .filter(IS_DECIDED)
        .select("game_id", *keep, F.inline(F.array(*side_structs)))
    )
    return rows.selectExpr(
        "*",
        "points_for - points_against AS margin",
        "points_for > points_against AS won",
    )
