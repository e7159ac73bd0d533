"""Win-loss records computed from the latest version of each decided game."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtledger.operators.records import get_latest_games
from courtledger.operators.sides import get_team_results
from courtledger.operators.skew import split_skewed_groups
from courtledger.operators.timeline import OrderedWindow, rank_levels
from courtledger.sources.archive import read_table
from courtledger.workspace import checkpoint

SEASON_TEAM_KEYS = ["season", "team_id"]


def season_results(games: DataFrame, *extra_cols: str) -> DataFrame:
    """Return both teams' results for each game whose latest version is decided and has a season."""
    return get_team_results(
        get_latest_games(games).filter("season IS NOT NULL"), "season", *extra_cols
    )


def standings(games: DataFrame) -> DataFrame:
    """Compute each team's season record, ranked by win percentage and then point differential."""
    by_team = season_results(games).groupBy(*SEASON_TEAM_KEYS)
    records = by_team.agg(
        F.count_if("won").alias("wins"),
        F.count_if(~F.col("won")).alias("losses"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
        (F.count_if("won") / F.count("*")).alias("win_share"),
        F.sum("margin").alias("point_diff"),
    )
    return (
        split_skewed_groups(checkpoint(records), ["season"])
        .apply(_with_season_rank)
        .drop("point_diff")
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute all-time head-to-head records from the perspective of the team with the lower ID."""
    matchups = get_team_results(get_latest_games(games), "game_date").filter(
        "team_id < opponent_id"
    )
    winner = F.when(F.col("won"), F.col("team_id")).otherwise(F.col("opponent_id"))
    last_game = F.max(F.struct("game_date", "game_id", winner.alias("winner_id")))
    pair_keys = F.col("team_id").alias("team_a"), F.col("opponent_id").alias("team_b")
    return matchups.groupBy(*pair_keys).agg(
        F.count_if("won").alias("a_wins"),
        F.count_if(~F.col("won")).alias("b_wins"),
        F.sum("margin").alias("point_diff"),
        last_game["game_id"].alias("last_game_id"),
        last_game["winner_id"].alias("last_winner_id"),
    )


def venue_splits(games: DataFrame) -> DataFrame:
    """Aggregate home and away results by season and team, with season and overall subtotals."""
    grouping_sets = [["season", "team_id", "venue"], ["season", "venue"], ["venue"]]
    grouped = season_results(games).groupingSets(grouping_sets, *grouping_sets[0])
    return grouped.agg(
        F.count("*").alias("games"),
        F.count_if("won").alias("wins"),
        F.avg("points_for").alias("mean_points"),
        F.avg("margin").alias("mean_margin"),
    )


def streaks(games: DataFrame) -> DataFrame:
    """Find all maximal runs of wins or losses per season and team, taking games in date order."""
    dated_results = season_results(games, "game_date").filter("game_date IS NOT NULL")
    outcomes = checkpoint(
        dated_results.select(*SEASON_TEAM_KEYS, "game_date", "game_id", "won")
    )
    return split_skewed_groups(outcomes, SEASON_TEAM_KEYS).apply(_compute_streaks)


def season_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Return wins, losses, points and rank per season and team."""
    return standings(read_table(spark, archive, "games"))


def head_to_head_records(spark: SparkSession, archive: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return head_to_head(read_table(spark, archive, "games"))


def home_away_splits(spark: SparkSession, archive: str) -> DataFrame:
    """Return home and away performance, with subtotals that show home advantage."""
    return venue_splits(read_table(spark, archive, "games"))


def team_streaks(spark: SparkSession, archive: str) -> DataFrame:
    """Return all winning and losing streaks for each team."""
    return streaks(read_table(spark, archive, "games"))


def _with_season_rank(records: DataFrame, crowded: bool) -> DataFrame:
    rank_cols = ["win_share", "point_diff"]
    sort_order = [F.desc(name) for name in rank_cols]
    if crowded:
        ranks = rank_levels(
            records, OrderedWindow(["season"], sort_order, crowded), rank_cols
        )
        return records.join(
            ranks.withColumnRenamed("rank", "place"), ["season", *rank_cols]
        )
    return records.withColumn(
        "place", F.rank().over(Window.partitionBy("season").orderBy(*sort_order))
    )


def _compute_streaks(outcomes: DataFrame, crowded: bool) -> DataFrame:
    with_run_ids = OrderedWindow(
        SEASON_TEAM_KEYS, ["game_date", "game_id"], crowded
    ).number_runs(outcomes, "won")
    runs = with_run_ids.groupBy(*SEASON_TEAM_KEYS, "run").agg(
        F.min_by("game_id", "position").alias("first_game_id"),
        F.max_by("game_id", "position").alias("last_game_id"),
        F.when(F.bool_and("won"), "win").otherwise("loss").alias("outcome"),
        F.count("*").alias("games"),
    )
    return runs.drop("run")
