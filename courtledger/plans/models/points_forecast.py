"""Forecast a player's points in a game from their scoring on earlier dates."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.defaults import FORECAST_SEASON
from courtledger.operators.records import (
    get_latest_lines_clustered,
    join_game_attributes,
)
from courtledger.plans.models.features import (
    assemble_features,
    linear_score,
    shrunk_mean,
    compute_trailing_sums,
)
from courtledger.sources.archive import read_tables
from courtledger.workspace import checkpoint, measured

# Prior weights for shrinking career means to the league median and season means to the career mean.
_CAREER_PRIOR_GAMES = 1.0
_SEASON_PRIOR_GAMES = 5.0
# Distance from the median at which a line's weight is halved, in multiples of the p10-p90 range.
_HALF_WEIGHT_SPANS = 4.0
_FEATURES = ["career", "recent"]
_REGULARISATION = 0.001


def forecast_points(
    games: DataFrame, lines: DataFrame, season: int = FORECAST_SEASON
) -> DataFrame:
    """Train on earlier seasons and predict the points of each stat line in ``season``.

    Fits a linear regression on each player's career mean and recent mean. For new players, both
    default to the league median. The means and the regression are robust to outliers: a line's
    weight decays smoothly with its distance from the median, so entry errors have almost no effect.
    """
    point_lines = (
        get_latest_lines_clustered(lines)
        .select("stat_id", "game_id", "player_id", "pts")
        .dropna()
    )
    is_training = F.col("season") < season
    dated_lines, stats = measured(
        checkpoint,
        join_game_attributes(point_lines, games, "season", "game_date"),
        deciles=F.percentile_approx(F.when(is_training, F.col("pts")), [0.1, 0.5, 0.9]),
        spread=F.stddev_pop(F.when(is_training, F.col("pts"))),
    )
    p10, median, p90 = stats["deciles"] or (0, 0, math.inf)
    outlier_score = (F.col("pts") - float(median)) / (
        _HALF_WEIGHT_SPANS * max(p90 - p10, median, 1)
    )
    weight = 1 / (1 + outlier_score**4)
    dated_lines = dated_lines.withColumns(
        {"weight": weight, "weighted": weight * F.col("pts")}
    )

    career_mean = shrunk_mean(
        "weighted", "ever", float(median), _CAREER_PRIOR_GAMES, "weight"
    )
    recent_mean = shrunk_mean(
        "weighted", "recent", career_mean, _SEASON_PRIOR_GAMES, "weight"
    )
    features = compute_trailing_sums(
        dated_lines, "player_id", ["weighted", "weight"]
    ).select(
        "player_id",
        "game_date",
        career_mean.alias("career"),
        recent_mean.alias("recent"),
    )
    examples = checkpoint(dated_lines.join(features, ["player_id", "game_date"]))

    if stats["spread"]:
        training = examples.filter(is_training).withColumn(
            "features", assemble_features(_FEATURES)
        )
        regression = LinearRegression(
            labelCol="pts",
            weightCol="weight",
            regParam=_REGULARISATION,
            solver="normal",
        )
        forecast = linear_score(regression.fit(training), _FEATURES)
    else:
        forecast = F.col("recent")
    season_lines = examples.filter(F.col("season") == season)
    return season_lines.select(
        *point_lines.columns, F.greatest(forecast, F.lit(0.0)).alias("predicted_pts")
    )


def player_points_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Return predicted and actual points for each stat line in the forecast season."""
    return forecast_points(*read_tables(spark, archive, "games", "stat_lines"))
