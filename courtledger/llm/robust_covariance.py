"""Minimum covariance determinant (MCD) estimation for any number of groups at once.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), initialised from the
medians. Each step computes the mean and covariance of the points nearest under the previous estimate,
which lowers the determinant. As in Boudt, Rousseeuw, Vanduffel and Verdonck (2020), the covariance is
regularised with a fixed diagonal, so that a near-constant feature cannot make it singular.

Each step is one aggregation. Points are pre-aggregated into narrow distance bins before the shuffle,
so large groups do not cause skew, and estimates are never collected to the driver.
"""

import logging
import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.joins import (
    broadcast_if_small,
    apply_join_hint,
    estimate_size_bytes,
    join_null_safe,
)
from courtledger.workspace import get_lineage_truncator, measured

_BINS_PER_LOG_UNIT = 64
_LOG_DETERMINANT_TOLERANCE = 0.01
_MAX_ITERATIONS = 30

# In-place Gauss-Jordan elimination. A positive definite matrix needs no pivoting.
_MATRIX_INVERSE_EXPR = """
aggregate(
    sequence(0, size(scatter) - 1),
    named_struct('cells', scatter, 'log_determinant', 0D),
    (m, k) -> named_struct(
        'cells', transform(m.cells, (line, i) -> transform(line, (cell, j) -> CASE
            WHEN i = k AND j = k THEN 1 / cell
            WHEN i = k THEN cell / m.cells[k][k]
            WHEN j = k THEN -cell / m.cells[k][k]
            ELSE cell - line[k] * m.cells[k][j] / m.cells[k][k] END)),
        'log_determinant', m.log_determinant + ln(m.cells[k][k])))
"""

_log = logging.getLogger(__name__)


def fit_estimates(
    points: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float,
    min_points: int,
) -> DataFrame:
    """Fit the ``centre`` and ``precision`` matrix of each ``stratum`` with at least ``min_points``.

    ``points`` must have a ``stratum`` column and a ``vector`` array column. Each estimate is fitted
    on ``support_fraction`` of its stratum's points. ``std_floors`` sets the minimum standard
    deviation of each feature.
    """
    n_features = len(std_floors)
    medians = F.array(*(F.median(F.col("vector")[i]) for i in range(n_features))).alias(
        "centre"
    )
    initial_centres = points.groupBy("stratum").agg(
        medians, F.count("*").alias("points")
    )
    initial_precision = _build_matrix_expr(
        n_features, lambda i, j: f"{std_floors[i] ** -2 if i == j else 0}D"
    )
    estimates = broadcast_if_small(
        initial_centres.filter(F.col("points") >= min_points).selectExpr(
            "stratum",
            "centre",
            f"{initial_precision} AS precision",
            "double('inf') AS log_determinant",
        )
    )
    for step in range(_MAX_ITERATIONS):
        updated = _run_concentration_step(
            with_squared_distance(points, estimates, n_features),
            std_floors,
            support_fraction,
        )
        updated, metrics = measured(
            get_lineage_truncator(step),
            updated,
            gain=F.max("gain"),
            size=estimate_size_bytes(updated),
        )
        if (metrics["gain"] or 0) < _LOG_DETERMINANT_TOLERANCE:
            break
        estimates = apply_join_hint(updated, metrics["size"])
    else:
        _log.warning(
            "Some covariance estimates still shrank after %d steps", _MAX_ITERATIONS
        )
    return updated.drop("gain")


def with_squared_distance(
    points: DataFrame, estimates: DataFrame, n_features: int, how: str = "inner"
) -> DataFrame:
    """Add ``squared_distance``, the squared Mahalanobis distance under the stratum's estimate."""
    flattened = estimates.selectExpr(
        "stratum",
        "log_determinant",
        *(f"centre[{i}] AS centre_{i}" for i in range(n_features)),
        *(
            f"{2 - (i == j)} * precision[{i}][{j}] AS factor_{i}_{j}"
            for i, j in _upper_triangle_indices(n_features)
        ),
    )
    offsets = [f"vector[{i}] - centre_{i} AS offset_{i}" for i in range(n_features)]
    distance_expr = " + ".join(
        f"factor_{i}_{j} * offset_{i} * offset_{j}"
        for i, j in _upper_triangle_indices(n_features)
    )
    # The join key is never null, but a null-safe join stops the next step from reusing this join's
    # partitioning. Skewed partitions can then be split when the estimates are too large to broadcast.
    joined = join_null_safe(points, flattened, ["stratum"], how).selectExpr(
        "*", *offsets
    )
    return joined.selectExpr(
        *points.columns, "log_determinant", f"{distance_expr} AS squared_distance"
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(1000)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _run_concentration_step(
    points: DataFrame, std_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Refit the estimates on the nearest points; ``gain`` is the decrease in log-determinant."""
    n_features = len(std_floors)
    moments = {f"mean_{i}": f"vector[{i}]" for i in range(n_features)}
    moments |= {
        f"mean_{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(n_features)
    }

    distance_bin = F.expr(
        f"floor(log1p(squared_distance) * {_BINS_PER_LOG_UNIT}) AS ring"
    )
    binned = points.groupBy("stratum", distance_bin).agg(
        F.expr("count(*) AS points"),
        F.expr("max(log_determinant) AS before"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )
    # The bin at the support boundary is weighted by the fraction of its points within the support.
    support_size = f"{support_fraction}D * sum(points) OVER (PARTITION BY stratum)"
    preceding_count = "sum(points) OVER (PARTITION BY stratum ORDER BY ring) - points"
    weighted = binned.selectExpr(
        "*", f"least(1, ({support_size} - ({preceding_count})) / points) AS share"
    )
    means = (
        weighted.filter("share > 0")
        .groupBy("stratum", "before")
        .agg(
            *(
                F.expr(f"sum(share * {name}) / sum(share * points) AS {name}")
                for name in moments
            )
        )
    )

    # Using only the central points underestimates a normal covariance by a known factor.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )

    def build_scatter_entry(i: int, j: int) -> str:
        covariance = f"mean_{min(i, j)}_{max(i, j)} - mean_{i} * mean_{j}"
        return f"{consistency_factor}D * ({covariance}) + {std_floors[i] ** 2 if i == j else 0}D"

    centre = ", ".join(f"mean_{i}" for i in range(n_features))
    return (
        means.selectExpr(
            "*", f"{_build_matrix_expr(n_features, build_scatter_entry)} AS scatter"
        )
        .selectExpr("*", f"{_MATRIX_INVERSE_EXPR} AS inverse")
        .selectExpr(
            "stratum",
            f"array({centre}) AS centre",
            "inverse.cells AS precision",
            "inverse.log_determinant",
            "before - inverse.log_determinant AS gain",
        )
    )


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _build_matrix_expr(size: int, build_entry: Callable[[int, int], str]) -> str:
    rows = [", ".join(build_entry(i, j) for j in range(size)) for i in range(size)]
    return f"array({', '.join(f'array({row})' for row in rows)})"
