"""The match report as a chain of temporary views for Spark SQL users.

====================  =========================================================================
``flat_games``        all games, flattened
``flat_stats``        all stat lines, flattened
``selected_sides``    distinct home and visitor sides of the selected teams
``selected_stats``    stat lines of the selected teams
``team_totals``       the four metric totals per game and team
``player_ranks``      distinct stat lines with their four metric ranks
``leading_stats``     distinct top-ranked stat lines, with totals and ``leads_pts`` etc.
``top_pts`` ...       leaders for one metric; also ``top_reb``, ``top_ast`` and ``top_blk``
``team_board``        leaderboard of team totals and leaders
``team_report``       the final report
====================  =========================================================================

The output matches ``tables.build_report`` with one exception: SQL concatenates first and last
names with ``||``, so a leader's label is null if either name is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS
from courtledger.operators import leaders
from courtledger.operators.ranks import rank_groups
from courtledger.plans.report.tables import (
    PersistFn,
    ReportTables,
    join_board,
    keep_lazy,
    read_flat_feed,
)

# The distinct union of home and visitor sides, from a single scan of the games.
_SELECTED_SIDES = """
    SELECT DISTINCT game_id, team_id, team_name, team_score
    FROM flat_games
    LATERAL VIEW stack(2,
        home_team_id, home_team_name, home_team_score,
        visitor_team_id, visitor_team_name, visitor_team_score) AS team_id, team_name, team_score
    WHERE {is_selected}
"""

_SELECTED_STATS = "SELECT * EXCEPT (stat_id) FROM flat_stats WHERE {is_selected}"

_TEAM_TOTALS = """
    SELECT game_id, team_id,
        sum(pts) AS pts_tot, sum(reb) AS pts_reb, sum(ast) AS pts_ast, sum(blk) AS pts_blk
    FROM selected_stats
    GROUP BY ALL
"""

_METRIC_LEADERS = """
    SELECT game_id, team_id, player_first_name || ' ' || player_last_name AS best_at_{metric}
    FROM leading_stats
    WHERE leads_{metric}
"""

# Equivalent to joining ``team_totals`` with the four ``top_`` views, without rescanning the lines.
_TEAM_BOARD = """
    WITH labelled AS (
        SELECT *, struct(player_first_name || ' ' || player_last_name AS label) AS leader
        FROM {leading_stats}
        WHERE game_id IS NOT NULL
    ), tied AS (
        SELECT game_id, team_id, pts_tot, pts_reb, pts_ast, pts_blk,
            collect_list(leader) FILTER (WHERE leads_pts) AS pts,
            collect_list(leader) FILTER (WHERE leads_reb) AS reb,
            collect_list(leader) FILTER (WHERE leads_ast) AS ast,
            collect_list(leader) FILTER (WHERE leads_blk) AS blk
        FROM labelled
        GROUP BY ALL
    )
    SELECT * EXCEPT (pts, reb, ast, blk)
    FROM tied
    LATERAL VIEW inline(pts) AS best_at_pts
    LATERAL VIEW inline(reb) AS best_at_reb
    LATERAL VIEW inline(ast) AS best_at_ast
    LATERAL VIEW inline(blk) AS best_at_blk
"""

_TEAM_REPORT = """
    SELECT * EXCEPT (team_score) FROM selected_sides JOIN {team_board} USING (game_id, team_id)
"""


def register_views(
    games: DataFrame,
    lines: DataFrame,
    team_ids: Sequence[int] | None = None,
    keep: PersistFn = keep_lazy,
) -> ReportTables:
    """Register the views over flattened games and lines. See ``build_report`` for the arguments."""
    spark = games.sparkSession
    team_filter = _team_condition(team_ids)

    def register_view(name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(name)
        return df

    def build_team_board(leaders_df: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            return keep(
                leaders.board(
                    leaders.drop_null_keys(leaders_df), is_skewed, _strict_label
                )
            )
        return keep(spark.sql(_TEAM_BOARD, leading_stats=leaders_df))

    def build_team_report(leaderboard: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            return join_board(sides, leaderboard, is_skewed)
        return spark.sql(_TEAM_REPORT, team_board=leaderboard)

    register_view("flat_games", games)
    register_view("flat_stats", lines)
    sides = register_view(
        "selected_sides",
        keep(spark.sql(_SELECTED_SIDES.format(is_selected=team_filter))),
    )
    stats = register_view(
        "selected_stats",
        keep(spark.sql(_SELECTED_STATS.format(is_selected=team_filter))),
    )
    register_view("team_totals", spark.sql(_TEAM_TOTALS))
    skew_split = leaders.split_leaderboard_skew(stats)
    register_view("player_ranks", skew_split.apply(rank_groups))
    # Finding only the top-ranked lines is much cheaper than ranking every line on all four metrics.
    leader_lines = skew_split.map(
        lambda df, is_skewed: leaders.leading_in_groups(df, is_skewed).distinct()
    )
    register_view("leading_stats", leader_lines.together())
    for metric in METRICS:
        register_view(f"top_{metric}", spark.sql(_METRIC_LEADERS.format(metric=metric)))
    leaderboards = leader_lines.map(build_team_board)
    team_board = register_view("team_board", leaderboards.together())
    return ReportTables(
        sides,
        team_board,
        register_view("team_report", keep(leaderboards.apply(build_team_report))),
    )


def sql_match_report(spark: SparkSession, archive: str) -> DataFrame:
    """Build the report for all teams using SQL views, which stay registered for later queries."""
    return register_views(*read_flat_feed(spark, archive)).report


def _strict_label(first_name: str, last_name: str) -> Column:
    return F.concat(first_name, F.lit(" "), last_name)


def _team_condition(team_ids: Sequence[int] | None) -> str:
    if team_ids is None:
        return "team_id IS NOT NULL"
    ids_sql = ", ".join(str(int(team_id)) for team_id in team_ids)
    return f"team_id IN ({ids_sql})" if ids_sql else "false"
