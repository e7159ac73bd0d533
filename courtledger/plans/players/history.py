"""Game-by-game player history, ordered by date across seasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.records import (
    get_latest_lines_clustered,
    repartition_lines,
    join_game_attributes_bounded,
)
from courtledger.operators.timeline import PrecedingAggregate, Lag, OrderedWindow
from courtledger.sources.archive import read_tables

FORM_GAMES = 5

_PLAYER_KEYS = ["player_id"]


def recent_form(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Return points, five-game rolling mean, rest days and a career-high flag per player and game."""
    point_lines = (
        get_latest_lines_clustered(lines).select("player_id", "game_id", "pts").dropna()
    )
    dated_lines = join_game_attributes_bounded(
        point_lines, games, lines, "game_date"
    ).together()
    return repartition_lines(dated_lines, "player_id", lines).apply(_compute_form)


def team_spells(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Group a player's consecutive games for one team into spells; rejoining starts a new spell."""
    appearances = (
        get_latest_lines_clustered(lines)
        .select("player_id", "game_id", "team_id")
        .dropna()
    )
    dated_lines = join_game_attributes_bounded(
        appearances, games, lines, "game_date"
    ).together()
    return repartition_lines(dated_lines, "player_id", lines).apply(_compute_spells)


def player_recent_form(spark: SparkSession, archive: str) -> DataFrame:
    """Return each player's scoring form, rest days and career highs per game."""
    return recent_form(*read_tables(spark, archive, "games", "stat_lines"))


def player_team_spells(spark: SparkSession, archive: str) -> DataFrame:
    """Return roster history, with one row per continuous spell of a player with a team."""
    return team_spells(*read_tables(spark, archive, "games", "stat_lines"))


def _compute_form(lines: DataFrame, crowded: bool) -> DataFrame:
    career_window = OrderedWindow(_PLAYER_KEYS, ["game_date", "game_id"], crowded)
    by_game = lines.groupBy("player_id", "game_id", "game_date")
    lagged_points = {
        f"pts_{offset}": Lag("pts", offset) for offset in range(1, FORM_GAMES)
    }
    games = career_window.look_back(
        by_game.agg(F.sum("pts").alias("pts")),
        last_played=Lag("game_date"),
        best_before=PrecedingAggregate("max", "pts"),
        **lagged_points,
    )
    rolling_sum = sum(F.coalesce(name, F.lit(0)) for name in ("pts", *lagged_points))
    return games.select(
        "player_id",
        "game_id",
        "game_date",
        "pts",
        (rolling_sum / F.least("position", F.lit(FORM_GAMES))).alias("form_pts"),
        F.datediff("game_date", "last_played").alias("rest_days"),
        F.expr("best_before IS NULL OR pts > best_before").alias("career_high"),
    )


def _compute_spells(lines: DataFrame, crowded: bool) -> DataFrame:
    career_window = OrderedWindow(
        _PLAYER_KEYS, ["game_date", "game_id", "team_id"], crowded
    )
    numbered = career_window.number_runs(lines.distinct(), "team_id")
    spell = F.col("run").cast("int").alias("spell")
    spells = numbered.groupBy("player_id", spell, "team_id").agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count("*").alias("games"),
    )
    reverse_window = OrderedWindow(_PLAYER_KEYS, [F.desc("spell")], crowded)
    return reverse_window.look_back(spells, next_team_id=Lag("team_id")).drop(
        "position"
    )
