"""Player aggregates computed from the latest version of each stat line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtledger.functions.metrics import (
    METRICS,
    TOTAL_COLUMNS,
    metric_sums,
    unpivot_metrics,
)
from courtledger.operators.leaders import mark_leaders, drop_null_keys
from courtledger.operators.records import (
    get_latest_lines_clustered,
    flat_lines,
    repartition_lines,
    get_latest_lines,
    join_game_attributes_bounded,
)
from courtledger.operators.sides import SIDE_KEYS
from courtledger.operators.skew import SplitRows
from courtledger.sources.archive import read_table, read_tables

DOUBLE_FIGURES = 10
TOP_PLACES = 10


def season_totals(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate stats per player and season. Multiple lines in one game count as one appearance."""
    double_figure_count = sum(
        (F.col(metric) >= DOUBLE_FIGURES).cast("int") for metric in METRICS
    )
    agg_exprs = (
        F.count("*").alias("games"),
        *metric_sums(),
        (F.sum("pts") / F.count("*")).alias("pts_per_game"),
        F.max("pts").alias("best_pts"),
        F.count_if(double_figure_count >= 2).alias("double_doubles"),
        F.count_if(double_figure_count >= 3).alias("triple_doubles"),
    )

    def aggregate_seasons(df: DataFrame, _: bool) -> DataFrame:
        lines_with_stats = df.dropna(how="all", subset=METRICS).fillna(0, METRICS)
        appearances = lines_with_stats.groupBy("season", "player_id", "game_id").agg(
            *metric_sums()
        )
        return appearances.groupBy("season", "player_id").agg(*agg_exprs)

    return _partition_by_player(games, lines).apply(aggregate_seasons)


def top_players(
    games: DataFrame, lines: DataFrame, max_rank: int = TOP_PLACES
) -> DataFrame:
    """Return the players ranked in the top ``max_rank`` per season and metric; ties share a rank.

    Spark pushes the rank limit down to each task before the window's shuffle.
    """
    by_player = _partition_by_player(games, lines)
    sums = by_player.apply(
        lambda df, _: df.groupBy("season", "player_id").agg(*metric_sums())
    )
    totals = sums.select("season", "player_id", unpivot_metrics(total="{}")).filter(
        "total IS NOT NULL"
    )
    rank = F.rank().over(
        Window.partitionBy("season", "metric").orderBy(F.desc("total"))
    )
    ranked = totals.select(
        "season", "metric", "player_id", "total", rank.alias("place")
    )
    return ranked.filter(F.col("place") <= max_rank)


def leader_counts(lines: DataFrame) -> DataFrame:
    """Return games led in each metric and share of team points, per team and player."""
    flagged_lines = mark_leaders(
        drop_null_keys(get_latest_lines(lines)),
        sized_by=drop_null_keys(flat_lines(lines)),
    )
    by_appearance = flagged_lines.filter("player_id IS NOT NULL").groupBy(
        *SIDE_KEYS, "player_id"
    )
    appearances = by_appearance.agg(
        *(F.bool_or(f"leads_{metric}").alias(f"led_{metric}") for metric in METRICS),
        F.sum("pts").alias("pts"),
        F.max(TOTAL_COLUMNS["pts"]).alias("team_pts"),
    )
    return appearances.groupBy("team_id", "player_id").agg(
        F.count("*").alias("games"),
        *(F.count_if(f"led_{metric}").alias(f"led_{metric}") for metric in METRICS),
        F.try_divide(F.coalesce(F.sum("pts"), F.lit(0)), F.sum("team_pts")).alias(
            "pts_share"
        ),
    )


def player_season_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return each player's games, totals, best game and double-doubles per season."""
    return season_totals(*read_tables(spark, archive, "games", "stat_lines"))


def season_top_players(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten players per season and metric, including ties."""
    return top_players(*read_tables(spark, archive, "games", "stat_lines"))


def player_leader_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Return how often each player led their team, and their share of its points."""
    return leader_counts(read_table(spark, archive, "stat_lines"))


def _partition_by_player(games: DataFrame, lines: DataFrame) -> SplitRows:
    """Return the latest lines that have a player and a season, partitioned by player."""
    latest = get_latest_lines_clustered(lines).select("player_id", "game_id", *METRICS)
    with_season = join_game_attributes_bounded(
        latest.filter("player_id IS NOT NULL"), games, lines, "season"
    )
    return repartition_lines(with_season.together(), "player_id", lines)
