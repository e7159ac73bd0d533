"""Monthly Elo ratings.

All games in a month use the start-of-month ratings, so months are processed sequentially and the
games within a month in parallel. Games are pre-aggregated by month and team pair, and each
iteration reads only its own month. Every few months, the new ratings are appended to a single
table and the intermediate checkpoints are deleted.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.joins import apply_join_hint, estimate_size_bytes
from courtledger.operators.records import get_latest_games
from courtledger.operators.sides import get_team_results
from courtledger.operators.skew import get_skew_threshold
from courtledger.sources.archive import read_table
from courtledger.workspace import (
    checkpoint,
    measured,
    scratch_folder,
    scratch_scope,
    scratch_table,
)

INITIAL_RATING = 1500.0
# A rating advantage of this many points makes a win ten times as likely as a loss.
ELO_SCALE = 400.0
# The monthly rating change is this factor times the mean of actual minus expected results.
MONTHLY_K_FACTOR = 64.0

_MONTHS_PER_WRITE = 7
_RATINGS_SCHEMA = "team_id bigint, month_start date, games bigint, rating double"


def elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's rating at the end of every month in which it played a decided game."""
    results = get_team_results(
        get_latest_games(games).filter("game_date IS NOT NULL"), "game_date"
    )
    month_start = F.trunc("game_date", "month").alias("month_start")
    matchups = results.groupBy(month_start, "team_id", "opponent_id").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins")
    )
    matchups = scratch_table(matchups, "month_start")
    month_counts = sorted(matchups.groupBy("month_start").count().collect())

    spark = games.sparkSession
    ratings_path = scratch_folder(games.sparkSession, "ratings")
    ratings = spark.createDataFrame([], _RATINGS_SCHEMA).limit(0)
    team_count = 0
    if not month_counts:
        return ratings
    for batch in batched(month_counts, _MONTHS_PER_WRITE):
        snapshots, last_month = [], batch[-1].month_start
        with scratch_scope() as retain_checkpoint:
            for month, matchup_count in batch:
                monthly_matchups = matchups.filter(F.col("month_start") == month)
                updated = _update_monthly_ratings(
                    ratings,
                    monthly_matchups,
                    team_count + matchup_count <= get_skew_threshold(spark),
                )
                checkpoint_fn = retain_checkpoint if month == last_month else checkpoint
                updated, metrics = measured(
                    checkpoint_fn,
                    updated,
                    teams=F.count("*"),
                    size=estimate_size_bytes(updated),
                )
                ratings, team_count = (
                    apply_join_hint(updated, metrics["size"]),
                    metrics["teams"],
                )
                snapshots.append(
                    updated.dropna().withColumn("month_start", F.lit(month))
                )
            reduce(DataFrame.union, snapshots).write.mode("append").parquet(
                ratings_path
            )
    return spark.read.schema(_RATINGS_SCHEMA).parquet(ratings_path)


def team_elo_ratings(spark: SparkSession, archive: str) -> DataFrame:
    """Return each team's monthly Elo ratings, carried over between seasons."""
    return elo_ratings(read_table(spark, archive, "games"))


def _update_monthly_ratings(
    ratings: DataFrame, matchups: DataFrame, is_small: bool
) -> DataFrame:
    """Return updated ratings for all teams seen so far; ``games`` is null if a team did not play.

    If ``is_small``, the month fits in one task and is coalesced to one partition so that the
    aggregation needs no shuffle.
    """
    team_ratings = ratings.selectExpr("team_id", "rating AS own")
    opponent_ratings = ratings.selectExpr("team_id AS opponent_id", "rating AS other")
    rating_diff = f"nvl(other, {INITIAL_RATING}) - nvl(own, {INITIAL_RATING})"
    rated_matchups = matchups.join(team_ratings, "team_id", "left").join(
        opponent_ratings, "opponent_id", "left"
    )
    residuals = rated_matchups.selectExpr(
        "team_id",
        "games",
        f"wins - games / (1 + pow(10, ({rating_diff}) / {ELO_SCALE})) AS surprise",
    )
    combined = residuals.unionByName(
        ratings.select("team_id", "rating"), allowMissingColumns=True
    )
    rating_change = f"{MONTHLY_K_FACTOR} * sum(surprise) / sum(games)"
    by_team = (combined.coalesce(1) if is_small else combined).groupBy("team_id")
    return by_team.agg(
        F.expr("sum(games) AS games"),
        F.expr(
            f"nvl(max(rating), {INITIAL_RATING}) + nvl({rating_change}, 0) AS rating"
        ),
    )
