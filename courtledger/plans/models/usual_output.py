"""Within-player and between-player variance of each metric.

Metrics are counts, so their variance grows with their mean. The Anscombe transform maps them to
a square-root scale ("levels") where the variance is about the same for a star and a substitute.
One pooled variance per metric therefore applies to every player.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS

LEVEL_SUM_COLUMNS = [
    f"{metric}_{suffix}"
    for metric in METRICS
    for suffix in ("lines", "total", "squares")
]

_ANSCOMBE_OFFSET = 3 / 8
# Variance of pure Poisson noise, used as a floor. A rare metric falls below it only because most
# players stay at zero, which must not make the other players' normal games look like outliers.
_POISSON_VARIANCE = 0.25
_MIN_BETWEEN_VARIANCE = 0.025


@dataclass(frozen=True)
class VarianceComponents:
    """One metric's league ``mean``, and its variance ``within`` and ``between`` players."""

    mean: float
    within: float
    between: float

    def expectation(self, line_count: Column, total: Column) -> tuple[Column, Column]:
        """Return the predictive mean and variance, given ``line_count`` levels summing to ``total``."""
        precision = 1 / self.between + line_count / self.within
        mean = (self.mean / self.between + total / self.within) / precision
        return mean, self.within + 1 / precision


def to_level(value: Column) -> Column:
    """Apply the Anscombe transform, returning null for null or negative values."""
    return F.when(value >= 0, F.sqrt(value + _ANSCOMBE_OFFSET))


def from_level(level: Column) -> Column:
    """Convert a level back to the metric's original scale."""
    return F.greatest(level**2 - _ANSCOMBE_OFFSET, F.lit(0.0))


def level_sums() -> list[Column]:
    """Build ``LEVEL_SUM_COLUMNS``: the count, sum and sum of squares of each metric's levels."""
    agg_exprs = []
    for metric in METRICS:
        level = to_level(F.col(metric))
        agg_exprs += [
            F.count(level).alias(f"{metric}_lines"),
            F.coalesce(F.sum(level), F.lit(0.0)).alias(f"{metric}_total"),
            F.sum(level * level).alias(f"{metric}_squares"),
        ]
    return agg_exprs


def estimate_variance_components(players: DataFrame) -> dict[str, VarianceComponents]:
    """Estimate each metric's variance components from one row of ``level_sums`` per player."""
    estimates = []
    for metric in METRICS:
        line_count = F.col(f"{metric}_lines")
        total = F.col(f"{metric}_total")
        player_mean = F.try_divide(total, line_count)
        within_sum_squares = F.sum(F.col(f"{metric}_squares") - total * player_mean)
        degrees_of_freedom = F.sum(F.when(line_count > 0, line_count - 1))
        estimates.append(
            F.struct(
                F.coalesce(F.avg(player_mean), F.lit(0.0)),
                F.greatest(
                    F.try_divide(within_sum_squares, degrees_of_freedom),
                    F.lit(_POISSON_VARIANCE),
                ),
                F.greatest(F.var_pop(player_mean), F.lit(_MIN_BETWEEN_VARIANCE)),
            )
        )
    row = players.agg(*estimates).first()
    return {metric: VarianceComponents(*values) for metric, values in zip(METRICS, row)}
