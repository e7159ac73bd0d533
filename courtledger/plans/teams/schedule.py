"""Connected components of each season's schedule graph, within which teams are comparable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.graphs import connected_components
from courtledger.operators.joins import prepare_for_skew_join
from courtledger.operators.records import get_latest_games
from courtledger.sources.archive import read_table
from courtledger.workspace import checkpoint

_BIDIRECTIONAL_EDGES = """
    stack(2, home_team_id, visitor_team_id, visitor_team_id, home_team_id) AS (node, neighbour)
"""


def find_connected_groups(games: DataFrame) -> DataFrame:
    """Return each team's connected component and opponent count per season.

    Each component is identified by its lowest team ID.
    """
    matchups = get_latest_games(games).filter(
        "season IS NOT NULL AND home_team_id <> visitor_team_id"
    )
    edges = checkpoint(matchups.selectExpr("season", _BIDIRECTIONAL_EDGES).distinct())
    opponent_counts = edges.groupBy("season", "node").agg(
        F.count("*").alias("opponents")
    )
    teams = checkpoint(
        connected_components(edges, ["season"]).join(
            opponent_counts, ["season", "node"]
        )
    )
    components = teams.groupBy("season", "component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return teams.join(
        prepare_for_skew_join(components), ["season", "component"]
    ).selectExpr("season", "node AS team_id", "group_id", "group_size", "opponents")


def schedule_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Return the groups of teams connected by games in each season."""
    return find_connected_groups(read_table(spark, archive, "games"))
