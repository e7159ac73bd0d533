"""Per-metric player rankings within each game and team."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS, unpivot_metrics
from courtledger.operators.joins import join_null_safe
from courtledger.operators.leaders import LINE_COLUMNS
from courtledger.operators.sides import SIDE_KEYS
from courtledger.operators.skew import split_skewed_groups
from courtledger.operators.timeline import OrderedWindow, rank_levels


def rank_order(value_col: str) -> list[Column]:
    """Return the sort order: value descending (nulls last), then last name (nulls first)."""
    return [F.desc_nulls_last(value_col), F.asc_nulls_first("player_last_name")]


def rank_players(lines: DataFrame) -> DataFrame:
    """Return distinct flattened stat lines per game and team, with a ``<metric>_rank`` per metric.

    A rank is 1 plus the number of rows strictly ahead, including duplicates, so ties leave gaps.
    """
    return split_skewed_groups(
        lines.select(*SIDE_KEYS, *LINE_COLUMNS), SIDE_KEYS
    ).apply(rank_groups)


def rank_groups(lines: DataFrame, crowded: bool) -> DataFrame:
    """Like ``rank_players``, for groups known to be all skewed or all non-skewed."""
    return _rank_skewed(lines) if crowded else _rank_unskewed(lines)


def _rank_unskewed(lines: DataFrame) -> DataFrame:
    window = Window.partitionBy(*SIDE_KEYS)
    ranks = {
        f"{metric}_rank": F.rank().over(window.orderBy(*rank_order(metric)))
        for metric in METRICS
    }
    # Sorting by all columns makes duplicates adjacent, and the first metric's rank reuses the sort.
    dedup_window = window.orderBy(*rank_order(METRICS[0]), *LINE_COLUMNS)
    flagged = lines.withColumn(
        "is_copy", F.row_number().over(dedup_window) > F.rank().over(dedup_window)
    )
    return flagged.withColumns(ranks).filter("NOT is_copy").drop("is_copy")


def _rank_skewed(lines: DataFrame) -> DataFrame:
    """Sort only the distinct (value, last name) pairs, then join their ranks back to the lines."""
    values = lines.select(*SIDE_KEYS, "player_last_name", unpivot_metrics(value="{}"))
    window = OrderedWindow([*SIDE_KEYS, "metric"], rank_order("value"), crowded=True)
    rank_lookup = rank_levels(values, window, ["value", "player_last_name"])
    ranked = lines.distinct()
    for metric in METRICS:
        metric_ranks = rank_lookup.filter(F.col("metric") == metric).drop("metric")
        metric_ranks = metric_ranks.withColumnsRenamed(
            {"value": metric, "rank": f"{metric}_rank"}
        )
        ranked = join_null_safe(
            ranked, metric_ranks, [*SIDE_KEYS, metric, "player_last_name"]
        )
    return ranked
