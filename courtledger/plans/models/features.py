"""Historical team and player features that exclude the current day to avoid target leakage."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seasons and off-seasons each last about this long, so "recent" means "this season".
RECENT_DAYS = 183
HORIZONS = ("ever", "recent")


def compute_trailing_sums(
    df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` and ``game_date``, with sums and counts of ``value_columns``.

    Output columns are named ``<column>_sum_<window>`` and ``<column>_count_<window>``. The window
    ``today`` is that day; the ``HORIZONS`` cover only earlier days. Rows are pre-aggregated by day,
    so a window holds at most one row per calendar day, however many games the key has.
    """
    aggregations = [
        (column, agg) for column in value_columns for agg in ("sum", "count")
    ]
    daily = df.groupBy(key, "game_date").agg(
        *(
            F.expr(f"{agg}({column}) AS {column}_{agg}_today")
            for column, agg in aggregations
        )
    )
    date_window = Window.partitionBy(key).orderBy(F.unix_date("game_date"))
    windows = {
        "ever": date_window.rangeBetween(Window.unboundedPreceding, -1),
        "recent": date_window.rangeBetween(-RECENT_DAYS, -1),
    }
    return daily.withColumns(
        {
            f"{column}_{agg}_{horizon}": F.sum(f"{column}_{agg}_today").over(window)
            for horizon, window in windows.items()
            for column, agg in aggregations
        }
    )


def shrunk_mean(
    column: str,
    horizon: str,
    prior_mean: Column | float,
    prior_count: float,
    weight_column: str | None = None,
) -> Column:
    """Return the mean of ``column`` over ``horizon``, shrunk towards ``prior_mean``.

    The prior counts as ``prior_count`` pseudo-observations. For a weighted mean, pass
    ``weight_column``; ``column`` must already be multiplied by that weight.
    """
    total = F.expr(f"nvl({column}_sum_{horizon}, 0)")
    count_prefix = (
        f"{column}_count" if weight_column is None else f"{weight_column}_sum"
    )
    count = F.expr(f"nvl({count_prefix}_{horizon}, 0)")
    return (total + prior_mean * prior_count) / (count + prior_count)


def assemble_features(features: Sequence[Column | str]) -> Column:
    """Assemble ``features`` into an MLlib vector column."""
    return array_to_vector(F.array(*features))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Return a fitted model's linear predictor as a column, so scoring needs no vectors or model."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
