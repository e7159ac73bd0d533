"""Consistency checks on stat lines: score reconciliation, revisions and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.clock import whole_seconds_between
from courtledger.functions.metrics import METRICS, unpivot_metrics
from courtledger.functions.text import score_from_text
from courtledger.operators.records import (
    get_latest_games,
    get_latest_lines_clustered,
    repartition_lines,
)
from courtledger.operators.sides import SIDE_KEYS, unpivot_sides
from courtledger.operators.skew import repartition_groups
from courtledger.operators.timeline import PrecedingAggregate, Lag, OrderedWindow
from courtledger.sources.archive import read_table, read_tables


def reconcile_scores(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each side's latest score with the total points of its latest stat lines."""
    scores = unpivot_sides(get_latest_games(games)).select(
        *SIDE_KEYS, "venue", score_from_text(F.col("team_score")).alias("team_score")
    )
    points = (
        get_latest_lines_clustered(lines)
        .groupBy(*SIDE_KEYS)
        .agg(F.sum("pts").alias("line_points"))
    )
    difference = F.col("team_score") - F.col("line_points")
    status = (
        F.when(F.col("team_score").isNull(), "no_score")
        .when(F.col("line_points").isNull(), "no_points")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return scores.join(points, SIDE_KEYS, "left").select(
        "game_id",
        "venue",
        "team_id",
        "team_score",
        "line_points",
        difference.alias("difference"),
        status.alias("status"),
    )


def metric_revisions(lines: DataFrame) -> DataFrame:
    """Return one row per metric that changed between consecutive versions of a stat line."""
    versions = lines.selectExpr("id AS stat_id", "fetched_at", *METRICS)
    with_previous = repartition_groups(versions, ["stat_id"]).apply(
        _with_previous_version
    )
    changes = with_previous.filter("position > 1").select(
        "*", unpivot_metrics(old_value="old_{}", new_value="{}")
    )
    return changes.filter("NOT old_value <=> new_value").select(
        "stat_id",
        F.col("position").cast("int").alias("version"),
        "metric",
        "old_value",
        "new_value",
        whole_seconds_between("first_fetched_at", "fetched_at").alias("seconds_later"),
    )


def find_duplicate_entries(lines: DataFrame) -> DataFrame:
    """Find players with multiple current lines in one game, each with a different stat id.

    Deduplicating by stat id does not remove these. ``extra_pts`` is the sum of points in the lines
    after ``first_stat_id``, and ``same_metrics`` is true if all lines have identical metrics.
    """
    latest = get_latest_lines_clustered(lines).select(
        "game_id", "player_id", "stat_id", *METRICS
    )
    by_game = repartition_lines(
        latest.filter("player_id IS NOT NULL"), "game_id", lines
    )
    equality_checks = [
        f"min({m}) <=> max({m}) AND count({m}) IN (0, count(*))" for m in METRICS
    ]
    agg_exprs = (
        F.count("*").alias("lines"),
        F.min("stat_id").alias("first_stat_id"),
        F.expr("sum(nvl(pts, 0)) - min_by(nvl(pts, 0), stat_id) AS extra_pts"),
        F.expr(" AND ".join(equality_checks)).alias("same_metrics"),
    )
    entries = by_game.apply(
        lambda df, _: df.groupBy("game_id", "player_id").agg(*agg_exprs)
    )
    return entries.filter("lines > 1")


def score_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each side's recorded score with the sum of its players' points."""
    return reconcile_scores(*read_tables(spark, archive, "games", "stat_lines"))


def stat_line_corrections(spark: SparkSession, archive: str) -> DataFrame:
    """Return the metrics that the feed revised after a line was first fetched."""
    return metric_revisions(read_table(spark, archive, "stat_lines"))


def duplicate_player_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return the players with duplicate entries in a game."""
    return find_duplicate_entries(read_table(spark, archive, "stat_lines"))


def _with_previous_version(versions: DataFrame, crowded: bool) -> DataFrame:
    version_window = OrderedWindow(["stat_id"], ["fetched_at"], crowded)
    return version_window.look_back(
        versions.distinct(),
        first_fetched_at=PrecedingAggregate("min", "fetched_at"),
        **{f"old_{metric}": Lag(metric) for metric in METRICS},
    )
