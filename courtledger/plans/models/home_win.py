"""Predict the home team's win probability from both teams' performance on earlier days."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.defaults import FORECAST_SEASON
from courtledger.functions.metrics import METRICS
from courtledger.operators.records import get_latest_games
from courtledger.operators.sides import get_team_results
from courtledger.plans.models.features import (
    HORIZONS,
    assemble_features,
    linear_score,
    shrunk_mean,
    compute_trailing_sums,
)
from courtledger.plans.teams.summaries import matchup_sheet
from courtledger.sources.archive import read_tables
from courtledger.workspace import checkpoint, measured

# An edge is a per-game differential: a team's score or metric total minus the opponent's.
_EDGE_COLUMNS = ["score_edge", *(f"{metric}_edge" for metric in METRICS)]
_FEATURES = [f"{edge}_{horizon}_lead" for edge in _EDGE_COLUMNS for horizon in HORIZONS]
_VENUE_SIGN = "if(venue = 'home', 1, -1)"
# Soft clipping is roughly linear up to this multiple of the median absolute edge, then saturates.
_SOFT_CLIP_MEDIANS = 3.0
_PRIOR_GAMES = 3.0
_REGULARISATION = 0.01
_MIN_PROBABILITY = 0.001


def home_win_chances(
    games: DataFrame, lines: DataFrame, season: int = FORECAST_SEASON
) -> DataFrame:
    """Train on earlier seasons and predict the home win probability of each dated game in ``season``.

    The model is a logistic regression on the differences between the two teams' mean edges, over
    all earlier days and over the recent ones. Mean edges default to zero for a new team, and for
    both teams in an undated game, whose history is unknown.
    """
    is_training = F.col("season") < season
    examples, training_counts = measured(
        checkpoint,
        _build_examples(_soft_clip_edges(_compute_edges(games, lines), is_training)),
        games=F.count_if(is_training),
        home_wins=F.count_if(is_training & F.col("home_won")),
    )
    if 0 < training_counts["home_wins"] < training_counts["games"]:
        training_df = examples.filter(is_training).select(
            F.col("home_won").cast("int").alias("label"),
            assemble_features(_FEATURES).alias("features"),
        )
        model = LogisticRegression(regParam=_REGULARISATION).fit(training_df)
        probability = 1 / (1 + F.exp(-linear_score(model, _FEATURES)))
    else:
        probability = F.lit(
            (training_counts["home_wins"] + 1) / (training_counts["games"] + 2)
        )
    clipped_probability = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    forecast_df = examples.filter(
        (F.col("season") == season) & F.col("game_date").isNotNull()
    )
    return forecast_df.select(
        "game_id", "home_won", clipped_probability.alias("home_win_probability")
    )


def home_win_model(spark: SparkSession, archive: str) -> DataFrame:
    """Return the home win probability and actual outcome of each decided game in the forecast season."""
    return home_win_chances(*read_tables(spark, archive, "games", "stat_lines"))


def _compute_edges(games: DataFrame, lines: DataFrame) -> DataFrame:
    team_results = get_team_results(get_latest_games(games), "season", "game_date")
    matchups = matchup_sheet(games, lines).drop("season")
    edge_exprs = ["margin", *(f"{_VENUE_SIGN} * {metric}_diff" for metric in METRICS)]
    aliased_exprs = [
        f"double({expr}) AS {name}" for name, expr in zip(_EDGE_COLUMNS, edge_exprs)
    ]
    return team_results.join(matchups, "game_id", "left").selectExpr(
        *team_results.columns, *aliased_exprs
    )


def _soft_clip_edges(edges: DataFrame, is_training: Column) -> DataFrame:
    """Soft-clip the edges with an arctangent, so that no data entry error dominates a team's mean."""

    def median_abs(edge: str) -> Column:
        return F.percentile_approx(
            F.when(is_training & (F.col(edge) != 0), F.abs(edge)), 0.5
        )

    edges, medians = measured(
        checkpoint, edges, **{edge: median_abs(edge) for edge in _EDGE_COLUMNS}
    )
    return edges.withColumns(
        {
            edge: F.atan(F.col(edge) / (_SOFT_CLIP_MEDIANS * (medians[edge] or 1)))
            for edge in _EDGE_COLUMNS
        }
    )


def _build_examples(edges: DataFrame) -> DataFrame:
    means = [
        shrunk_mean(edge, horizon, 0.0, _PRIOR_GAMES)
        for edge in _EDGE_COLUMNS
        for horizon in HORIZONS
    ]
    trailing_sums = compute_trailing_sums(
        edges.filter("game_date IS NOT NULL"), "team_id", _EDGE_COLUMNS
    )
    team_features = trailing_sums.withColumns(dict(zip(_FEATURES, means)))
    side_features = edges.join(team_features, ["team_id", "game_date"], "left")
    return side_features.groupBy("game_id", "season", "game_date").agg(
        F.expr("bool_or(won AND venue = 'home') AS home_won"),
        *(
            F.expr(f"nvl(sum({_VENUE_SIGN} * {name}), 0) AS {name}")
            for name in _FEATURES
        ),
    )
