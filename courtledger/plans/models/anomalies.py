"""Detect stat line values that are likely data entry errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS, unpivot_metrics
from courtledger.functions.text import score_from_text
from courtledger.operators.joins import broadcast_if_small
from courtledger.operators.records import get_latest_games, get_latest_lines_clustered
from courtledger.operators.sides import SIDE_KEYS, unpivot_sides
from courtledger.plans.models.usual_output import (
    VarianceComponents,
    estimate_variance_components,
    to_level,
    level_sums,
    from_level,
)
from courtledger.sources.archive import read_tables
from courtledger.workspace import scratch_table

# Thresholds in standard deviations above the player's expected value. About one value in a billion
# exceeds the first by chance. The second is enough for points that the game's score contradicts.
IMPLAUSIBLE_Z_SCORE = 6.0
DOUBTFUL_Z_SCORE = 4.0


def detect_anomalies(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per latest stat line and metric with an anomalous ``value``.

    ``usual_value`` is the expected value given the player's other lines, shrunk towards the league
    mean for small samples, and ``deviation`` is the z-score. ``tops_team`` is true if no teammate
    has a higher value, in which case the error would appear in the report. The ``reason`` is:

    - ``negative``: the value is below zero, which is invalid for a count;
    - ``exceeds_score``: the points reach ``DOUBTFUL_Z_SCORE``, and replacing them with the expected
      value would bring the side's total closer to its recorded score;
    - ``implausible``: the value reaches ``IMPLAUSIBLE_Z_SCORE``. Points are exempt if the side's
      total matches its score.
    """
    id_columns = ["stat_id", *SIDE_KEYS, "player_id"]
    latest_lines = scratch_table(
        get_latest_lines_clustered(lines).select(*id_columns, *METRICS)
    )
    candidates = _with_z_scores(latest_lines).select(
        *id_columns,
        unpivot_metrics(value="{}", usual_value="{}_usual", deviation="{}_deviation"),
    )
    candidates = candidates.filter(
        (F.col("value") < 0) | (F.col("deviation") >= DOUBTFUL_Z_SCORE)
    )

    score_discrepancy = F.when(
        F.col("metric") == "pts", F.col("line_points") - F.col("score")
    )
    residual = F.col("value") - F.col("usual_value")
    reason = (
        F.when(F.col("value") < 0, "negative")
        .when(score_discrepancy > residual / 2, "exceeds_score")
        .when(
            (F.col("deviation") >= IMPLAUSIBLE_Z_SCORE)
            & ~score_discrepancy.eqNullSafe(0),
            "implausible",
        )
    )
    is_team_max = F.col("value").eqNullSafe(F.col("highest")[F.col("metric")])
    classified = candidates.join(
        _get_side_scores(games, latest_lines), SIDE_KEYS, "left"
    ).select(
        *candidates.columns, reason.alias("reason"), is_team_max.alias("tops_team")
    )
    return classified.filter("reason IS NOT NULL")


def stat_line_anomaly_model(spark: SparkSession, archive: str) -> DataFrame:
    """Return the values in the latest stat lines that are likely data entry errors."""
    return detect_anomalies(*read_tables(spark, archive, "games", "stat_lines"))


def _with_z_scores(lines: DataFrame) -> DataFrame:
    by_player = lines.filter("player_id IS NOT NULL").groupBy("player_id")
    player_totals = broadcast_if_small(by_player.agg(*level_sums()))
    columns = {}
    for metric, components in estimate_variance_components(player_totals).items():
        columns[f"{metric}_usual"], columns[f"{metric}_deviation"] = (
            _expected_value_and_z_score(metric, components)
        )
    return lines.join(player_totals, "player_id", "left").withColumns(columns)


def _expected_value_and_z_score(
    metric: str, components: VarianceComponents
) -> tuple[Column, Column]:
    # Use a leave-one-out estimate, so that an error cannot inflate its own baseline.
    observed = to_level(F.col(metric))
    other_count = F.coalesce(
        F.col(f"{metric}_lines") - observed.isNotNull().cast("int"), F.lit(0)
    )
    other_total = F.coalesce(
        F.col(f"{metric}_total") - F.coalesce(observed, F.lit(0.0)), F.lit(0.0)
    )
    mean, variance = components.expectation(other_count, other_total)
    return from_level(mean), (observed - mean) / F.sqrt(variance)


def _get_side_scores(games: DataFrame, lines: DataFrame) -> DataFrame:
    max_by_metric = F.create_map(
        *(expr for metric in METRICS for expr in (F.lit(metric), F.max(metric)))
    )
    side_stats = lines.groupBy(*SIDE_KEYS).agg(
        F.sum("pts").alias("line_points"), max_by_metric.alias("highest")
    )
    by_side = unpivot_sides(get_latest_games(games)).groupBy(*SIDE_KEYS)
    # Scheduled and cancelled games have a score of zero, which cannot validate their stat lines.
    score = F.max(score_from_text(F.col("team_score")))
    return side_stats.join(
        by_side.agg(F.when(score > 0, score).alias("score")), SIDE_KEYS, "left"
    )
