"""Season ratings based on point margins, adjusted for strength of schedule.

A team's strength is the sum of its margin plus its opponent's strength over all its games, divided
by its game count plus ``PRIOR_DRAWS`` pseudo-draws against an average team. This regularization
prevents extreme ratings in short seasons and guarantees a unique solution.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.linear_systems import solve_symmetric
from courtledger.plans.teams.standings import season_results
from courtledger.sources.archive import read_table
from courtledger.workspace import checkpoint

AVERAGE_RATING = 100.0
PRIOR_DRAWS = 5
RATING_TOLERANCE = 1e-7


def strength_ratings(
    games: DataFrame, tolerance: float = RATING_TOLERANCE
) -> DataFrame:
    """Compute each team's season rating to within ``tolerance`` of the exact solution."""
    pair_keys = F.col("team_id").alias("node"), F.col("opponent_id").alias("neighbour")
    by_pair = season_results(games).groupBy("season", *pair_keys)
    pair_totals = by_pair.agg(
        F.count("*").alias("games"), F.sum("margin").alias("margin")
    )
    # Co-locate each team's matchups so every iteration can pre-aggregate them before the shuffle.
    matchups = checkpoint(pair_totals.hint("rebalance", "season", "node"))
    equations = matchups.groupBy("season", "node").agg(
        F.sum("games").alias("games"),
        (F.sum("games") + PRIOR_DRAWS).alias("diagonal"),
        F.sum("margin").alias("constant"),
    )
    off_diagonal = matchups.selectExpr(
        "season", "node", "neighbour", "-games AS coefficient"
    )
    # The matrix is diagonally dominant by PRIOR_DRAWS, so error <= residual / PRIOR_DRAWS.
    strengths = solve_symmetric(
        equations, off_diagonal, ["season"], tolerance * PRIOR_DRAWS
    )
    return equations.join(strengths, ["season", "node"]).select(
        "season",
        F.col("node").alias("team_id"),
        "games",
        (AVERAGE_RATING + F.col("solution")).alias("rating"),
    )


def team_strength_ratings(spark: SparkSession, archive: str) -> DataFrame:
    """Return each team's season rating based on point margins and strength of schedule."""
    return strength_ratings(read_table(spark, archive, "games"))
