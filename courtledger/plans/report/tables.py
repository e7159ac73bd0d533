"""The match report and its intermediate tables.

Unless stated otherwise, input is not deduplicated: duplicates and older versions count toward the
totals. A side with two different scores, or with tied leaders, yields several rows for that game
and team.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.defaults import FEATURED_TEAM_IDS
from courtledger.functions.metrics import LEADER_COLUMNS, TOTAL_COLUMNS
from courtledger.functions.text import player_label
from courtledger.operators import leaders
from courtledger.operators.joins import broadcast_if_small
from courtledger.operators.ranks import rank_players
from courtledger.operators.records import (
    get_latest_games,
    flat_games,
    flat_lines,
    get_latest_lines,
)
from courtledger.operators.selection import filter_by_team_ids
from courtledger.operators.sides import SIDE_KEYS, get_distinct_sides, unpivot_sides
from courtledger.operators.skew import SplitRows
from courtledger.sources.archive import read_table, read_tables

REPORT_SCHEMA = ", ".join(
    [
        "game_id bigint, team_id bigint, team_name string",
        *(f"{name} bigint" for name in TOTAL_COLUMNS.values()),
        *(f"{name} string" for name in LEADER_COLUMNS.values()),
    ]
)

PersistFn = Callable[[DataFrame], DataFrame]


class ReportTables(NamedTuple):
    """The game sides, the leaderboard and the report produced by joining them."""

    sides: DataFrame
    board: DataFrame
    report: DataFrame


def keep_lazy(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, without persisting them."""
    return rows


def build_report(
    games: DataFrame,
    lines: DataFrame,
    team_ids: Sequence[int] | None = None,
    keep: PersistFn = keep_lazy,
) -> ReportTables:
    """Join each side of the flattened games with its totals and leaders from the flattened lines.

    All teams are included if ``team_ids`` is None. ``keep`` is applied to the filtered lines and to
    each table; pass ``workspace.checkpoint`` to avoid recomputation when using several tables.
    """
    sides = keep(filter_by_team_ids(get_distinct_sides(games), team_ids))
    leaderboards = leaders.build_leaderboards(
        keep(filter_by_team_ids(lines, team_ids))
    ).map(lambda rows, _: keep(rows))
    return ReportTables(
        sides, leaderboards.together(), keep(join_report(sides, leaderboards))
    )


def join_report(sides: DataFrame, leaderboards: SplitRows) -> DataFrame:
    """Inner join the sides with the leaderboards on game and team."""
    return leaderboards.apply(
        lambda leaderboard, is_skewed: join_board(sides, leaderboard, is_skewed)
    )


def join_board(sides: DataFrame, leaderboard: DataFrame, is_skewed: bool) -> DataFrame:
    """Inner join the sides with a single leaderboard.

    For skewed groups, broadcast the matching sides if they are small enough, so the leaderboard
    rows stay distributed across partitions.
    """
    team_names = sides.drop("team_score")
    if is_skewed:
        skewed_keys = leaderboard.select(*SIDE_KEYS).distinct()
        team_names = broadcast_if_small(
            team_names.join(skewed_keys, SIDE_KEYS, "left_semi")
        )
    return team_names.join(leaderboard, SIDE_KEYS)


def build_corrected_report(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one report row per game and team from the latest records, with leaders as arrays."""
    dedup_filter = "venue = 'home' OR NOT team_id <=> home_team_id"
    sides = unpivot_sides(get_latest_games(games), "home_team_id").filter(dedup_filter)
    label = player_label("player_first_name", "player_last_name")
    leader_aggs = [
        F.sort_array(F.collect_set(leaders.when_leading(metric, label))).alias(name)
        for metric, name in LEADER_COLUMNS.items()
    ]
    leader_lines = leaders.get_leader_lines(
        leaders.drop_null_keys(get_latest_lines(lines)),
        sized_by=leaders.drop_null_keys(flat_lines(lines)),
    )
    leaderboard = leader_lines.groupBy(*SIDE_KEYS).agg(
        *leaders.passthrough_totals(), *leader_aggs
    )
    return sides.select(*SIDE_KEYS, "team_name").join(leaderboard, SIDE_KEYS)


def read_flat_feed(spark: SparkSession, archive: str) -> tuple[DataFrame, DataFrame]:
    """Read and flatten all fetched games and stat lines in the archive."""
    games, lines = read_tables(spark, archive, "games", "stat_lines")
    return flat_games(games), flat_lines(lines)


def match_report(spark: SparkSession, archive: str) -> DataFrame:
    """Return per-game totals and leading players for the featured teams."""
    return build_report(*read_flat_feed(spark, archive), FEATURED_TEAM_IDS).report


def corrected_match_report(spark: SparkSession, archive: str) -> DataFrame:
    """Build the report for all teams from the latest records, with one row per game and team."""
    return build_corrected_report(*read_tables(spark, archive, "games", "stat_lines"))


def game_sides(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per distinct game, team, name and score."""
    return get_distinct_sides(flat_games(read_table(spark, archive, "games")))


def team_game_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Sum the four metrics per game and team."""
    return leaders.compute_side_totals(_read_lines_with_team(spark, archive))


def player_game_ranks(spark: SparkSession, archive: str) -> DataFrame:
    """Rank players on each of the four metrics within their game and team."""
    return rank_players(_read_lines_with_team(spark, archive))


def game_leaders(spark: SparkSession, archive: str) -> DataFrame:
    """Return the leading players per game, team and metric, including ties."""
    leader_lines = leaders.get_leader_lines(
        _read_lines_with_team(spark, archive)
    ).distinct()
    metric_leaders = leaders.leaders_by_metric(leader_lines)
    return metric_leaders.select(
        *SIDE_KEYS, "metric", "player_id", "leader", "metric_value"
    )


def leader_board(spark: SparkSession, archive: str) -> DataFrame:
    """Return metric totals and leaders per game and team, using only the stat lines."""
    return leaders.totals_with_leaders(_read_lines_with_team(spark, archive))


def _read_lines_with_team(spark: SparkSession, archive: str) -> DataFrame:
    return filter_by_team_ids(
        flat_lines(read_table(spark, archive, "stat_lines")), None
    )
