"""Team name history and team stat totals by game and season."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS, TOTAL_COLUMNS, metric_sums
from courtledger.operators.records import (
    VENUES,
    get_latest_games,
    get_latest_lines_clustered,
    flat_games,
    join_game_attributes,
)
from courtledger.operators.sides import SIDE_KEYS, unpivot_sides
from courtledger.sources.archive import read_tables


def name_history(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's exact names across all game versions, flagging the one in ``teams``."""
    named_sides = unpivot_sides(flat_games(games, "game_date"), "game_date").filter(
        "team_name IS NOT NULL"
    )
    history = named_sides.groupBy("team_id", "team_name").agg(
        F.count_distinct("game_id").alias("games"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )
    current_names = teams.selectExpr(
        "id AS team_id", "full_name AS team_name", "true AS is_current"
    )
    return history.join(current_names, ["team_id", "team_name"], "left").fillna(
        {"is_current": False}
    )


def matchup_sheet(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute home minus visitor totals per game between distinct teams, using latest records."""
    game_cols = ["season", "home_team_id", "visitor_team_id"]
    matchups = get_latest_games(games).filter("home_team_id <> visitor_team_id")
    by_side = get_latest_lines_clustered(lines).groupBy(*SIDE_KEYS)
    totals = by_side.agg(F.count("*").alias("lines"), *metric_sums())

    def get_venue_value(venue: str, column: str) -> Column:
        return F.max(F.when(F.col("venue") == venue, F.col(column)))

    side_totals = unpivot_sides(matchups, *game_cols).join(totals, SIDE_KEYS, "left")
    return side_totals.groupBy("game_id", *game_cols).agg(
        *(
            F.coalesce(get_venue_value(venue, "lines"), F.lit(0)).alias(
                f"{venue}_lines"
            )
            for venue in VENUES
        ),
        *(
            (
                get_venue_value("home", metric) - get_venue_value("visitor", metric)
            ).alias(f"{metric}_diff")
            for metric in METRICS
        ),
    )


def season_report(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each team's season totals and its leading player for each metric.

    Grouping sets aggregate the latest stat lines by game and by player in a single pass. The
    per-game sums provide the game count and team totals; the per-player sums determine the leaders.
    """
    team_keys = ["season", "team_id"]
    season_lines = join_game_attributes(
        get_latest_lines_clustered(lines).filter("team_id IS NOT NULL"), games, "season"
    )
    game_keys = ["game_id"]
    player_keys = ["player_id", "player_last_name"]
    grouped = season_lines.groupingSets(
        [team_keys + game_keys, team_keys + player_keys],
        *team_keys,
        *game_keys,
        *player_keys,
    )
    subtotals = grouped.agg(*metric_sums()).withColumn(
        "is_team", F.col("game_id").isNotNull()
    )
    # Aggregate names only now: a string aggregate in the first pass would sort all the stat lines.
    team_and_player_totals = subtotals.groupBy(*team_keys, "is_team", "player_id").agg(
        F.count("game_id").alias("games"),
        F.min("player_last_name").alias("last_name"),
        *metric_sums(),
    )
    return team_and_player_totals.groupBy(*team_keys).agg(
        F.sum("games").alias("games"),
        *(
            F.expr(f"sum({metric}) FILTER (WHERE is_team) AS {total_col}")
            for metric, total_col in TOTAL_COLUMNS.items()
        ),
        *(_best_player(metric).alias(f"{metric}_leader_id") for metric in METRICS),
    )


def team_name_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return every name each team has played under, with its date range."""
    return name_history(*read_tables(spark, archive, "games", "teams"))


def game_matchup_sheet(spark: SparkSession, archive: str) -> DataFrame:
    """Compare the home and visitor teams on all four metrics for each game."""
    return matchup_sheet(*read_tables(spark, archive, "games", "stat_lines"))


def team_season_report(spark: SparkSession, archive: str) -> DataFrame:
    """Return each team's totals and leading players per season."""
    return season_report(*read_tables(spark, archive, "games", "stat_lines"))


def _best_player(metric: str) -> Column:
    total = F.col(metric)
    sort_key = F.struct(total.isNull(), -total, "last_name", "player_id")
    return F.min(F.when(F.col("player_id").isNotNull(), sort_key))["player_id"]
