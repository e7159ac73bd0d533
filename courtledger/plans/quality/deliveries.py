"""Feed delivery audits: game latency, result revisions and stat line coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtledger.functions import json_text
from courtledger.functions.clock import utc_date, whole_seconds_between
from courtledger.operators.records import get_latest_games, flat_games
from courtledger.operators.sides import IS_DECIDED, with_points
from courtledger.operators.skew import repartition_groups
from courtledger.operators.timeline import Lag, OrderedWindow
from courtledger.sources import schemas
from courtledger.sources.archive import FILE_TABLES, read_repartitioned, read_table


def settling_delays(games: DataFrame) -> DataFrame:
    """Count games per season by the days between the game date and their latest version.

    ``settled_share`` is the cumulative fraction of the season's games whose latest version arrived
    within ``days_later`` days. It shows how long to delay a report or keep refreshing it.
    """
    latest_games = get_latest_games(games).dropna(subset=["season", "game_date"])
    days_later = F.datediff(utc_date("fetched_at"), "game_date").alias("days_later")
    delays = latest_games.groupBy("season", days_later).agg(F.count("*").alias("games"))
    # Window partitions stay small: one row per day of delay, regardless of the number of games.
    season_window = Window.partitionBy("season")
    running_total = F.sum("games").over(season_window.orderBy("days_later"))
    return delays.withColumn(
        "settled_share", running_total / F.sum("games").over(season_window)
    )


def result_changes(games: DataFrame) -> DataFrame:
    """Return the game versions that change or remove the previous version's winner.

    ``new_winner_id`` is null if the game no longer has a result. ``seconds_later`` is the time
    since the previous version.
    """
    winner_expr = "if(home_points > visitor_points, home_team_id, visitor_team_id)"
    versions = with_points(flat_games(games, "fetched_at")).selectExpr(
        "game_id",
        "fetched_at",
        f"if({IS_DECIDED}, {winner_expr}, NULL) AS new_winner_id",
    )
    lagged = repartition_groups(versions, ["game_id"]).apply(_with_previous_result)
    changed = lagged.filter(
        "old_winner_id IS NOT NULL AND NOT old_winner_id <=> new_winner_id"
    )
    return changed.select(
        "game_id",
        F.col("position").cast("int").alias("version"),
        "old_winner_id",
        "new_winner_id",
        whole_seconds_between("old_fetched_at", "fetched_at").alias("seconds_later"),
    )


def run_coverage(game_files: DataFrame, stat_files: DataFrame) -> DataFrame:
    """Count the parsed and unmatched items in each extraction run.

    A game is unmatched if the run has no stat line for it, and a line if the run lacks its game.
    A report built from that run alone would drop these items.
    """
    games = _extract_game_references(
        game_files, StructType([schemas.GAME["id"]]), "id", is_line=False
    )
    lines = _extract_game_references(
        stat_files, schemas.GAME_OF_LINE, "game.id", is_line=True
    )
    per_game = games.unionByName(lines).groupBy("run_id", "game_id")
    counts = per_game.agg(
        F.expr("count_if(is_item AND NOT is_line) AS games"),
        F.expr("count_if(is_item AND is_line) AS lines"),
    )
    return counts.groupBy("run_id").agg(
        F.sum("games").alias("game_items"),
        F.sum("lines").alias("stat_items"),
        F.expr(
            "sum(if(game_id IS NULL OR lines = 0, games, 0)) AS games_without_lines"
        ),
        F.expr("sum(if(game_id IS NULL OR games = 0, lines, 0)) AS lines_without_game"),
    )


def game_settling_delays(spark: SparkSession, archive: str) -> DataFrame:
    """Return each season's distribution of days from game date to latest version."""
    return settling_delays(read_table(spark, archive, "games"))


def game_result_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the results that a later version of the game overturned or withdrew."""
    return result_changes(read_table(spark, archive, "games"))


def landed_run_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile the games file with the stats file of each extraction run."""
    return run_coverage(
        *(read_repartitioned(spark, archive, name) for name in FILE_TABLES)
    )


def _with_previous_result(versions: DataFrame, crowded: bool) -> DataFrame:
    window = OrderedWindow(["game_id"], ["fetched_at"], crowded)
    return window.look_back(
        versions.distinct(),
        old_winner_id=Lag("new_winner_id"),
        old_fetched_at=Lag("fetched_at"),
    )


def _extract_game_references(
    files: DataFrame, schema: StructType, game_id_path: str, is_line: bool
) -> DataFrame:
    # explode_outer keeps one row for a file with no items, so its run still appears in the output.
    item = F.explode_outer(json_text.items(F.col("body"), schema)).alias("item")
    return files.select("run_id", item).select(
        "run_id",
        F.col(f"item.{game_id_path}").alias("game_id"),
        F.col("item").isNotNull().alias("is_item"),
        F.lit(is_line).alias("is_line"),
    )
