"""A distributed solver for large sparse linear systems, built on joins and aggregations."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.joins import estimate_size_bytes, can_broadcast, shuffled
from courtledger.workspace import get_lineage_truncator, measured

_MAX_ITERATIONS = 10_000
_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "direction_image")

_log = logging.getLogger(__name__)


def solve_symmetric(
    equations: DataFrame, off_diagonal: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the ``solution`` per key and node, with every residual within ``tolerance``.

    ``equations`` holds each ``node``'s ``diagonal`` entry and right-hand side ``constant``.
    ``off_diagonal`` holds the other entries as ``node``, ``neighbour`` and ``coefficient``. The
    matrix must be symmetric and positive definite.

    Uses the Jacobi-preconditioned conjugate gradient variant of Chronopoulos and Gear (1989). Each
    iteration needs one matrix-vector product and one reduction, so it is a single Spark action.
    The vector is broadcast only while its cumulative size across iterations is within the broadcast
    limit. After that it is shuffled, and only a few scalars are collected to the driver.
    """
    state = equations.selectExpr(
        *keys,
        "node",
        "double(diagonal) AS diagonal",
        "0d AS solution",
        "double(constant) AS residual",
        "0d AS direction",
        "0d AS direction_image",
    )
    aggregates = {
        "size": estimate_size_bytes(state.select(*keys, "node", "residual")),
        "worst": F.expr("nvl(max(abs(residual)), 0)"),
        "error": F.expr("sum(residual * residual / diagonal)"),
        "curvature": F.expr("sum(image * residual / diagonal)"),
    }
    prev_error = float("inf")
    step_size = 1.0
    join_hint = shuffled
    for iteration in range(_MAX_ITERATIONS):
        with_product = _with_matrix_vector_product(state, off_diagonal, keys, join_hint)
        state, stats = measured(
            get_lineage_truncator(iteration), with_product, **aggregates
        )
        _log.info(
            "After %d steps no equation is off by more than %g",
            iteration,
            stats["worst"],
        )
        if stats["worst"] <= tolerance:
            return state.select(*keys, "node", "solution")
        momentum = stats["error"] / prev_error
        step_size = stats["error"] / (
            stats["curvature"] - momentum * stats["error"] / step_size
        )
        prev_error = stats["error"]
        fits_broadcast = can_broadcast(
            state.sparkSession, stats["size"] * (iteration + 1)
        )
        join_hint = F.broadcast if fits_broadcast else shuffled
        state = _update_state(state, keys, momentum, step_size)
    raise ArithmeticError(
        f"No solution within {tolerance} after {_MAX_ITERATIONS} steps."
    )


def _with_matrix_vector_product(
    state: DataFrame,
    off_diagonal: DataFrame,
    keys: Sequence[str],
    join_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``image``, the product of the matrix and the preconditioned residual."""
    preconditioned = state.selectExpr(
        *keys, "node AS neighbour", "residual / diagonal AS scaled"
    )
    off_diagonal_terms = off_diagonal.join(
        join_hint(preconditioned), [*keys, "neighbour"]
    ).selectExpr(*keys, "node", "coefficient * scaled AS image")
    diagonal_terms = state.selectExpr("*", "residual AS image")
    terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
    sums = [F.expr(f"sum({name}) AS {name}") for name in (*_STATE_COLUMNS, "image")]
    return terms.groupBy(*keys, "node").agg(*sums)


def _update_state(
    state: DataFrame, keys: Sequence[str], momentum: float, step_size: float
) -> DataFrame:
    # A generator keeps the scalars out of the generated code, so all iterations can reuse it.
    scalars = (
        f"inline(array(struct({momentum!r}d AS momentum, {step_size!r}d AS stride)))"
    )
    direction = "(residual / diagonal + momentum * direction)"
    direction_image = "(image + momentum * direction_image)"
    return state.selectExpr("*", scalars).selectExpr(
        *keys,
        "node",
        "diagonal",
        f"solution + stride * {direction} AS solution",
        f"residual - stride * {direction_image} AS residual",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )
